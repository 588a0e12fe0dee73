"""The chained store price index agrees with a brute-force pandas computation."""

from __future__ import annotations

import math

from pricehouse.plans import reports
from pricehouse.plans.prices import fact_values


def test_index_matches_brute_force(spark, data_root):
    sf = f"{data_root}/odd"
    facts = fact_values(spark, sf)
    got = {(r["sucursalId"], r["semanaId"]): (r["matched_products"], r["price_index"])
           for r in reports.chained_price_index(facts).collect()}
    pdf = facts.where("precio > 0 AND productoId IS NOT NULL AND sucursalId <> 'Sin dato'").toPandas()
    means = pdf.groupby(["sucursalId", "semanaId", "productoId"])["precio"].mean()
    expected = {}
    for store, per_store in means.groupby(level=0):
        weeks = sorted(per_store.index.get_level_values(1).unique())
        last_seen: dict = {}
        level, prev = 100.0, None
        for week in weeks:
            current = per_store.loc[(store, week)]
            logs = [math.log(v / last_seen[p][1]) for p, v in current.items()
                    if p in last_seen and last_seen[p][0] == prev]
            if logs:
                level *= math.exp(sum(logs) / len(logs))
            expected[(store, week)] = (len(logs), level)
            for p, v in current.items():
                last_seen[p] = (week, v)
            prev = week
    assert set(got) == set(expected)
    assert sum(n for n, _ in expected.values()) > 0
    for key, (n, level) in expected.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], level, rel_tol=1e-9)
