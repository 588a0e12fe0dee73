"""Approximate profiles stay within their stated error against exact answers computed in DuckDB."""

from __future__ import annotations

from pricehouse.plans import reports
from pricehouse.plans.profiles import approx_price_quartiles_by_week
from pricehouse.plans.reference_sql import WEEK_CTES, _with

from .compare import duck


def test_quartiles_are_actual_prices_within_rank_error(spark, sf_mid):
    got = {r["semanaId"]: r for r in approx_price_quartiles_by_week(spark, sf_mid).collect()}
    con = duck(sf_mid)
    prices = con.execute(
        _with(WEEK_CTES)
        + "SELECT semanaId, list(CAST(precio AS DOUBLE) ORDER BY CAST(precio AS DOUBLE)) FROM weeks "
        "WHERE coalesce(precio, '') <> '' GROUP BY semanaId"
    ).fetchall()
    assert len(got) == len(prices)
    for week, values in prices:
        row = got[week]
        n = len(values)
        assert row["count"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            value = row[name]
            assert value in values
            lo, hi = values.index(value), n - 1 - values[::-1].index(value)
            target = p * n
            assert lo - 1 - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_distinct_products_within_tolerance(spark, sf_mid):
    approx = {r["sucursalId"]: r for r in reports.approx_distinct_products_by_store(spark, sf_mid).collect()}
    exact = {
        r["sucursalId"]: r
        for r in reports.fact_values(spark, sf_mid)
        .where("productoId IS NOT NULL")
        .groupBy("sucursalId")
        .agg({"productoId": "count", "*": "count"})
        .withColumnRenamed("count(1)", "facts")
        .collect()
    }
    exact_distinct = {
        r[0]: r[1]
        for r in reports.fact_values(spark, sf_mid).where("productoId IS NOT NULL")
        .selectExpr("sucursalId", "productoId").distinct().groupBy("sucursalId").count().collect()
    }
    assert set(approx) == set(exact_distinct)
    within_5 = 0
    for store, row in approx.items():
        assert row["facts"] == exact[store]["facts"]
        err = abs(row["products"] - exact_distinct[store]) / exact_distinct[store]
        assert err <= 0.15
        within_5 += err <= 0.05
    assert within_5 >= 0.95 * len(approx)
