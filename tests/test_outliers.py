"""Price outliers agree with a brute-force pandas computation over the same facts."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO

import numpy as np
import pandas as pd

from pricehouse.plans import reports
from pricehouse.plans.prices import loaded_prices


def test_outliers_match_brute_force(spark, data_root):
    sf = f"{data_root}/odd"
    facts = loaded_prices(spark, sf).facts
    got = {r["precioId"]: r["reason"] for r in reports.flag_price_outliers(facts).collect()}
    pdf = facts.where("precio IS NOT NULL AND productoId IS NOT NULL").toPandas()
    expected = {}
    for _, group in pdf.groupby(["productoId", "semanaId"]):
        prices = group["precio"].to_numpy()
        median = float(np.median(prices))
        mad = float(np.median(np.abs(prices - median)))
        scale = max(1.4826 * mad, 0.01 * abs(median))
        for pid, p in zip(group["precioId"], prices):
            if p <= 0:
                expected[int(pid)] = "not_positive"
            elif abs(p - median) > 5.0 * scale:
                expected[int(pid)] = "far_from_median"
    assert got == expected
    assert isinstance(pdf, pd.DataFrame) and len(expected) > 0


def test_facts_are_shuffled_once_for_both_medians(spark):
    facts = spark.createDataFrame(
        [(n, price, 1, "1-1-1", "20210104") for n, price in enumerate([10.0, 10.0, 11.0, 9.0, 900.0, -1.0])],
        "precioId long, precio double, productoId long, sucursalId string, semanaId string",
    )
    flagged = reports.flag_price_outliers(facts)
    with redirect_stdout(StringIO()) as plan:
        flagged.explain()
    assert plan.getvalue().count("Exchange") == 1
    assert {r["precioId"]: (r["median_precio"], r["mad"], r["reason"]) for r in flagged.collect()} == {
        4: (10.0, 1.0, "far_from_median"), 5: (10.0, 1.0, "not_positive")
    }
