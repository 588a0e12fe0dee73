"""Inputs that once were skipped, refused or misread."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricehouse.functions.quantity import parse_quantity
from pricehouse.functions.text import fold_accents, parse_number
from pricehouse.operators.components import connected_components
from pricehouse.operators.ids import assign_ids
from pricehouse.plans.prices import place_lines


def test_a_chain_of_a_thousand_links_is_one_group(spark):
    held = spark.range(1000).select(F.col("id").alias("item"), F.explode(F.array("id", F.col("id") + 1)).alias("key"))
    groups = connected_components(spark.range(1001).toDF("item"), held, "item", "key").collect()
    assert {r.item: r.group for r in groups} == {i: 0 if i < 1000 else 1000 for i in range(1001)}


def test_only_decimal_numbers_are_numbers(spark):
    texts = ["12", " 1.5 ", "-.5e3", "12d", "12f", "0x1p3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.n for r in df.select(parse_number(F.col("t")).alias("n")).collect()] == [12, 1.5, -500, None, None, None, None, None]
    assert spark.range(1).select(parse_quantity(F.lit("5d kg")).alias("q")).first().q.qty is None
    assert spark.range(1).select(fold_accents(F.lit("Peñón")).alias("t")).first().t == "penon"


def test_ids_follow_the_order_over_many_partitions(spark):
    df = spark.range(500).select((F.lit(499) - F.col("id")).alias("v"))
    assert all(r.n == r.v + 1 for r in assign_ids(df, "n", ["v"], partitions=60).collect())


def test_numbering_by_a_known_range_computes_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(v):
        seen.add(1)
        return v

    df = spark.range(400).repartition(3).select("id", counted.asNondeterministic()("id").alias("v"))
    numbered = assign_ids(df, "n", ["id"], partitions=6, columnar=True, extent=400).collect()
    assert len(numbered) == 400 and all(r.n == r.v + 1 for r in numbered)
    assert seen.value == 400


def test_lines_are_placed_by_unit_and_line(spark):
    rows = [("b", None, 5, 1), ("a", "s", 2, 2), ("a", None, 9, 2), ("a", "s", 2, 2), ("a", "", 0, 2), ("b", None, 3, 1)]
    lines = spark.createDataFrame(rows, "file_name string, sheet string, line_no int, received_at int")
    placed, extent = place_lines(lines, [F.col("received_at"), F.col("file_name"), F.col("sheet")])
    assert sorted((r.place, r.file_name, r.sheet, r.line_no) for r in placed.collect()) == [
        (0, "b", None, 3), (2, "b", None, 5), (3, "a", None, 9), (4, "a", "", 0), (5, "a", "s", 2), (5, "a", "s", 2)
    ]
    assert extent == 6
