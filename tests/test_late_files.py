"""The effect of late files on store averages agrees with a brute-force pandas computation."""

from __future__ import annotations

import math

import pandas as pd

from pricehouse.plans import reports
from pricehouse.plans.prices import fact_values


def test_late_file_effect_matches_brute_force(spark, data_root):
    sf = f"{data_root}/sf0.001"
    facts = fact_values(spark, sf, keep=("file_received",))
    got = {(r["sucursalId"], r["semanaId"]): r for r in reports.late_file_effect(facts).collect()}
    pdf = facts.where("precio IS NOT NULL").toPandas()
    received = pd.to_datetime(pdf["file_received"])
    if received.dt.tz is not None:
        received = received.dt.tz_convert("UTC").dt.tz_localize(None)
    week = pd.to_datetime(pdf["semanaId"], format="%Y%m%d")
    pdf["on_time"] = ((received - week).dt.total_seconds() // 86_400) <= 7
    assert not pdf["on_time"].all(), "the tables hold late files"
    for (store, semana), group in pdf.groupby(["sucursalId", "semanaId"]):
        row = got[(store, semana)]
        on_time = group[group["on_time"]]
        assert row["n_all"] == len(group) and row["n_on_time"] == len(on_time)
        assert math.isclose(row["avg_all"], group["precio"].mean(), rel_tol=1e-9)
        if len(on_time):
            assert math.isclose(row["late_effect"], group["precio"].mean() - on_time["precio"].mean(),
                                rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert row["late_effect"] is None
    assert len(got) == pdf.groupby(["sucursalId", "semanaId"]).ngroups
