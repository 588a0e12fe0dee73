"""Profiling operators: shapes, null shares, modes, distinct counts and summaries.

Each returns a small DataFrame computed by one grouped aggregate, so the
work is spread over the tasks that scan the data and only per-group
results are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form ``(ids..., name, value)`` of ``cols``; ``stack`` keeps nulls."""
    return df.unpivot(list(ids), list(cols), name, value)


def null_percentage(df: DataFrame, by: Sequence[str], cols: Sequence[str], digits: int = 2) -> DataFrame:
    """``(by..., column, null_pct)``: 100 x share of null values, rounded half-to-even."""
    aggs = [
        F.bround(F.count_if(F.col(c).isNull()) * 100.0 / F.count("*"), digits).alias(c) for c in cols
    ]
    wide = df.groupBy(*by).agg(*aggs)
    return unpivot_columns(wide, by, cols, "column", "null_pct")


def distinct_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``(by..., column, distinct)``: exact distinct values, null counting as one value."""
    aggs = [
        (F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in cols
    ]
    wide = df.groupBy(*by).agg(*aggs)
    return unpivot_columns(wide, by, cols, "column", "distinct")


def column_mode(df: DataFrame, by: Sequence[str], value: Column, name: str = "mode") -> DataFrame:
    """``(by..., name, freq)``: most frequent non-null ``value`` per group, ties to the smallest.

    Two aggregates: counts per (group, value), then the best count per
    group as ``min(struct(-freq, value))``, both combined map-side.
    """
    counted = df.where(value.isNotNull()).groupBy(*by, value.alias("__v")).agg(F.count("*").alias("__n"))
    best = counted.groupBy(*by).agg(F.min(F.struct((-F.col("__n")).alias("neg"), F.col("__v").alias("v"))).alias("__b"))
    return best.select(*by, F.col("__b.v").alias(name), (-F.col("__b.neg")).alias("freq"))


def describe_numeric(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group.

    ``percentile`` is exact with linear interpolation at position
    p x (count - 1); it keeps one counter per distinct value of each group.
    """
    v = value.alias("__v")
    base = df.select(*by, v)
    q = F.percentile(F.col("__v"), [0.25, 0.5, 0.75])
    stats = base.groupBy(*by).agg(
        F.count("__v").alias("count"),
        F.avg("__v").alias("mean"),
        F.stddev_samp("__v").alias("std"),
        F.min("__v").alias("min"),
        q.alias("__q"),
        F.max("__v").alias("max"),
    )
    return stats.select(
        *by,
        "count",
        "mean",
        "std",
        "min",
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
        "max",
    )


def approx_quartiles(df: DataFrame, by: Sequence[str], value: Column, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy of the count) and exact counts."""
    v = value.alias("__v")
    stats = df.select(*by, v).groupBy(*by).agg(
        F.count("__v").alias("count"), F.percentile_approx("__v", [0.25, 0.5, 0.75], accuracy).alias("__q")
    )
    return stats.select(
        *by, "count", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3")
    )


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    spark = df.sparkSession
    longform = unpivot_columns(df.select(*cols), [], cols, "column", "value").where(F.col("value").isNotNull())
    counted = longform.groupBy("column", "value").agg(F.count("*").alias("n"))
    summary = counted.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count("*").alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("__b"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, __pos int")
    return (
        names.join(summary, "column", "left")
        .orderBy("__pos")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
            F.col("__b.v").alias("top"),
            (-F.col("__b.neg")).alias("freq"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """``(position, column, type, non_null)`` for every column, from one aggregate."""
    spark = df.sparkSession
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    long = unpivot_columns(counts, [], df.columns, "column", "non_null")
    meta = spark.createDataFrame(
        [(i + 1, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)], "position int, column string, type string"
    )
    return meta.join(long, "column").select("position", "column", "type", F.col("non_null").cast("long"))


def table_shape(df: DataFrame, by: Sequence[str], columns: int) -> DataFrame:
    """``(by..., rows, columns)`` with a fixed column count."""
    return df.groupBy(*by).agg(F.count("*").alias("rows")).withColumn("columns", F.lit(columns).cast("int"))
