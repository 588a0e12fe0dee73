"""Golden rows and property tests for the cleaning rules, ids and loads.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricehouse.functions.codes import (
    chain_from_store_id,
    extract_ean,
    last_week_in_name,
    mask_date_like,
    repair_product_code,
    week_for_sheet,
    week_of_row,
)
from pricehouse.functions.quantity import normalise_pack_size, python_float_text
from pricehouse.functions.text import fold_accents, strip_space, tidy
from pricehouse.operators.ids import assign_ids
from pricehouse.operators.joins import RepeatedKeyError, join_many_to_one
from pricehouse.operators.profile import column_mode, describe_numeric, distinct_counts, null_percentage
from pricehouse.plans.prices import load_rows, split_loaded
from pricehouse.plans.products import build_products
from pricehouse.plans.stores import build_stores
from pricehouse.schema import ORDER_COL


def _ordered(spark, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return df.withColumn(ORDER_COL, F.monotonically_increasing_id())


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


# -- text rules against Python's own string methods ---------------------------

texts = st.text(alphabet=st.sampled_from(list("aAbñÑÓó 1\t \n .-")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(texts)
def test_strip_and_tidy_match_python(spark, s):
    row = spark.createDataFrame([(s,)], "x string").select(
        strip_space(F.col("x")).alias("s"), tidy(F.col("x")).alias("t")
    ).first()
    assert row["s"] == s.strip()
    stripped = s.strip()
    assert row["t"] == (stripped[:1].upper() + stripped[1:].lower())


@settings(max_examples=60, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, width=64))
def test_float_text_matches_python_repr(spark, x):
    assert _one(spark, python_float_text, x, "double") == repr(x)


def test_fold_accents(spark):
    assert _one(spark, fold_accents, "PEÑÓN Über Çava") == "penon uber cava"


# -- pack sizes, codes, names -------------------------------------------------


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1.5 lt", "1500.0 ml"),
        ("1500 cc", "1500.0 ml"),
        ("1.0 kg", "1000.0 gr"),
        ("500.0 gr", "500.0 gr"),
        ("1.0 un", "1.0 un"),
        (" 2  KG extra", "2.0 KG"),
        ("1.005 kg", "1004.9999999999999 gr"),
        ("500", None),
        ("abc gr", None),
        (None, None),
    ],
)
def test_normalise_pack_size(spark, raw, expected):
    assert _one(spark, normalise_pack_size, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1663.0", "0000000001663"),
        ("7790001234567.0", "7790001234567"),
        ("10-1-0000000001663", "10-1-0000000001663"),
        ("12.05", "0000000000125"),
        (None, None),
    ],
)
def test_repair_product_code(spark, raw, expected):
    assert _one(spark, repair_product_code, raw) == expected


def test_identifier_rules(spark):
    assert _one(spark, mask_date_like, "2009-01-05 00:00:00") == "Sin dato"
    assert _one(spark, mask_date_like, "9-1-688") == "9-1-688"
    assert _one(spark, extract_ean, "10-1-7790000000011") == "7790000000011"
    assert _one(spark, extract_ean, "12345") is None
    assert _one(spark, chain_from_store_id, "9-1-688") == "9-1"
    assert _one(spark, chain_from_store_id, "9-1-688 ") is None
    assert _one(spark, chain_from_store_id, "Sin dato") is None
    df = spark.createDataFrame(
        [("precios_semanas_20210104_20210111_b0000.xlsx", "precios_20210111_20210111"),
         ("precios_semana_20210118_b0000.csv", None)],
        "f string, s string",
    )
    rows = df.select(week_of_row(F.col("f"), F.col("s")).alias("w"), week_for_sheet(F.col("f"), F.col("s")).alias("p"),
                     last_week_in_name(F.col("f")).cast("string").alias("l")).collect()
    assert [(r["w"], r["p"], r["l"]) for r in rows] == [
        ("20210111", "20210111", "2021-01-11"), ("20210118", None, "2021-01-18")
    ]


# -- ids ------------------------------------------------------------------------


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ids_are_gap_free_in_order_under_any_partitioning(spark, partitions):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    ided = assign_ids(df.repartition(5), "n", ["g", "k"], start=11, partitions=partitions).collect()
    ordered = sorted(ided, key=lambda r: (r["g"], r["k"]))
    assert [r["n"] for r in ordered] == list(range(11, 1011))


# -- golden rows of the product build ---------------------------------------------

PRODUCT_SCHEMA = "id string, marca string, nombre string, presentacion string, categoria1 string, categoria2 string, categoria3 string"
PRODUCT_ROWS = [
    ("0000000001663", " PEÑÓN ", "Aceite Penon 1.5 Lt", "1.5 lt", None, None, None),
    ("10-1-0000000001663", "peñón", "ACEITE PENON 1500 Cc", "1500 cc", None, None, None),
    ("7790000000011", "PEÑÓN", "Harina Peñón 000 1 Kg", "1.0 kg", None, None, None),
    ("7790000000028", "SOL", "Sol Girasol 500 Gr", "500.0 gr", "Almacén", None, None),
    ("12345", "SOL", "7 Semillas", "1.0 un", None, None, None),
    ("7790000000035", None, None, None, None, None, None),
]


@pytest.fixture()
def product_tables(spark):
    return build_products(_ordered(spark, PRODUCT_ROWS, PRODUCT_SCHEMA))


def test_golden_products(product_tables):
    got = sorted(tuple(r) for r in product_tables.producto.collect())
    assert got == [
        (1, "Aceite ", "1500.0 ml", 1, "0000000001663"),
        (2, "Harina peñón", "1000.0 gr", 1, "7790000000011"),
        (3, "Sol gira", "500.0 gr", 2, "7790000000028"),
        (4, "", "1.0 un", 2, None),
    ]
    assert sorted(tuple(r) for r in product_tables.marca.collect()) == [(1, "Peñón"), (2, "Sol")]
    assert sorted(tuple(r) for r in product_tables.producto_auxiliar.collect()) == [
        (1, "0000000001663"), (1, "10-1-0000000001663"), (2, "7790000000011"), (3, "7790000000028"), (4, "12345")
    ]
    errors = product_tables.producto_error.collect()
    assert [(r["antiguoId"], r["nombre"], r["tipoError"]) for r in errors] == [("7790000000028", "Sol girasol", 0)]


# -- golden rows of the weekly load ---------------------------------------------------


def test_golden_weekly_load(spark, product_tables):
    # Made-up lines of one weekly JSON file.
    lines = spark.createDataFrame(
        [
            ("10.0", "1663.0", "9-1-688", 1),
            ("30.0", "10-1-0000000001663", "9-1-688", 2),
            ("5.0", None, "9-1-688", 3),
            ("", "7790000000011", "9-1-688", 4),
            ("10.0", "7790000000028", "2009-01-05 00:00:00", 5),
            ("7.0", "12345", "9-1-688", 6),
            (None, "9999999999999", "9-1-688", 7),
        ],
        "precio string, producto_id string, sucursal_id string, line_no int",
    ).select(
        F.lit("precios_semana_20200503.json").alias("file_name"), F.lit(None).cast("string").alias("sheet"), "*",
        F.lit("20200503").alias("semanaId"), F.current_timestamp().alias("file_received"),
    )
    loaded = load_rows(lines, product_tables.producto_auxiliar, first_week=None, start=101)
    facts = sorted(tuple(r) for r in loaded.facts.collect())
    assert facts == [
        (101, 10.0, 1, "9-1-688", "20200503"),
        (102, 30.0, 1, "9-1-688", "20200503"),
        (104, 10.0, 3, "Sin dato", "20200503"),
    ]
    rejects = sorted((r["precioId"], r["productoId"], r["tipoError"]) for r in loaded.rejects.collect())
    assert rejects == [(103, 2, 0), (105, None, 1), (106, None, 1), (106, None, 1)]
    assert loaded.numbered.agg(F.max("precioId")).first()[0] + 1 == 107


def test_facts_of_the_first_and_later_weeks_come_from_one_pass(spark):
    rows = [("f", 1, "", None, True), ("f", 2, "2.5", 7, False), ("f", 3, "", None, False), ("f", 4, "1", None, False), ("f", 5, "3", 7, None)]
    staged = spark.createDataFrame(rows, "file_name string, line_no int, precio string, productoId long, initial boolean")
    staged = staged.withColumns({"sucursalId": F.lit("1-1-1"), "semanaId": F.lit("20210111"), "producto_id": F.lit("x")})
    facts, rejects = split_loaded(staged, keep=("line_no",))
    assert sorted((r.line_no, r.precio) for r in facts.collect()) == [(1, None), (2, 2.5)]
    assert sorted((r.line_no, r.tipoError) for r in rejects.collect()) == [(3, 1), (3, 1), (4, 1)]
    assert "Union" not in facts._jdf.queryExecution().optimizedPlan().toString()


def test_non_numeric_price_fails_the_load(spark, product_tables):
    # A made-up corrupted price.
    lines = spark.createDataFrame(
        [("12,50 pesos", "0000000001663", "9-1-688", 1)], "precio string, producto_id string, sucursal_id string, line_no int"
    ).select(
        F.lit("f.csv").alias("file_name"), F.lit(None).cast("string").alias("sheet"), "*",
        F.lit("20200503").alias("semanaId"), F.current_timestamp().alias("file_received"),
    )
    with pytest.raises(Exception, match="non-numeric price"):
        load_rows(lines, product_tables.producto_auxiliar, first_week=None).facts.collect()


# -- golden rows of the store build ------------------------------------------------

STORE_SCHEMA = (
    "id string, comercioId long, banderaId long, banderaDescripcion string, comercioRazonSocial string, "
    "provincia string, localidad string, direccion string, lat double, lng double, sucursalNombre string, "
    "sucursalTipo string"
)


def test_golden_stores(spark):
    base = (9, 1, "Cadena", "Empresa S.A.")
    rows = [
        ("9-1-688", *base, "AR-B", " SAN MARTÍN ", "Av 1", -34.0, float("nan"), "SUC A", "Supermercado"),
        ("9-1-689", *base, "AR-B", "san martín", "Av 2", -34.0, -58.0, "SUC B", "Supermercado"),
        ("9-1-690", *base, "AR-M", "San Martín", "Av 3", -34.0, -58.0, "SUC C", "Hipermercado"),
        ("9-1-691", *base, "AR-M", "San Martin", "Av 4", None, -58.0, "SUC D", None),
    ]
    tables = build_stores(_ordered(spark, rows, STORE_SCHEMA))
    got = sorted(
        (r["sucursalId"], r["tipoSucursalId"], r["localidadId"], r["longitud"]) for r in tables.sucursal.collect()
    )
    assert got == [("9-1-688", 1, 1, None), ("9-1-689", 1, 1, -58.0), ("9-1-690", 2, 2, -58.0), ("9-1-691", 3, 3, -58.0)]
    localities = sorted(tuple(r) for r in tables.localidad.collect())
    assert localities == [(1, "San martín", 1), (2, "San martín", 2), (3, "San martin", 2)]


def test_repeated_lookup_key_fails(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(RepeatedKeyError):
        join_many_to_one(df, dim, ["k"])


# -- statistics ------------------------------------------------------------------------


def test_golden_statistics(spark):
    values = [3, 3, 1, 1, None, None, None, 8, 9]
    df = spark.createDataFrame([("w", None if v is None else float(v)) for v in values], "g string, v double")
    assert distinct_counts(df, ["g"], ["v"]).first()["distinct"] == 5
    assert null_percentage(df, ["g"], ["v"]).first()["null_pct"] == 33.33
    assert column_mode(df, ["g"], F.col("v")).first()["mode"] == 1.0
    stats = describe_numeric(df, ["g"], F.col("v")).first()
    assert (stats["q1"], stats["median"], stats["q3"]) == (1.5, 3.0, 6.75)
