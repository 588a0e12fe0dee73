"""Nearby stores and price periods on rows made up for the test, against plain versions."""

from __future__ import annotations

import math
import random

from pricehouse.plans.comparisons import EARTH_KM, cheapest_nearby, nearby_stores, price_periods


def distance(a, b) -> float:
    p, q = math.radians(a[1]), math.radians(b[1])
    half = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(half)))


def test_nearby_stores_equal_all_pairs_also_at_the_date_line_and_the_poles(spark):
    draw = random.Random(5)
    centres = [(0, 180), (90, 0), (-90, 50), (-34.6, -58.4), (0, 0)]
    places = [(f"{i}-1-1", lat + draw.uniform(-0.15, 0.15), lng + draw.uniform(-0.15, 0.15)) for i, (lat, lng) in enumerate(centres * 30)]
    places = [(i, max(-90.0, min(90.0, lat)), (lng + 180) % 360 - 180) for i, lat, lng in places]
    places += [(f"pole-{lng}", 89.99, float(lng)) for lng in range(-180, 180, 45)]
    stores = spark.createDataFrame(places + [("none", None, 1.0)], "sucursalId string, latitud double, longitud double")
    want = {(a[0], b[0]) for a in places for b in places if distance(a, b) <= 10}
    got = [(r.sucursalId, r.other) for r in nearby_stores(stores, 10).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_a_price_that_returns_opens_a_new_period(spark):
    weeks = ["20210104", "20210111", "20210125", "20210201", "20210208"]
    prices = [1.0, 1.0, 1.0, 2.0, 1.0]
    rows = [(i, p, 7, "1-1-1", w) for i, (p, w) in enumerate(zip(prices, weeks))]
    rows += [(-1, 9.0, 7, "1-1-1", weeks[0]), (20, None, 7, "1-1-1", weeks[1]), (21, 3.0, 7, "Sin dato", weeks[0]), (22, 3.0, None, "1-1-1", weeks[0])]
    facts = spark.createDataFrame(rows, "precioId long, precio double, productoId long, sucursalId string, semanaId string")
    got = sorted(tuple(r)[2:] for r in price_periods(facts).collect())
    assert got == [("20210104", "20210201", 1.0, 3), ("20210201", "20210208", 2.0, 1), ("20210208", None, 1.0, 1)]


def test_cheapest_nearby_equals_all_pairs_and_shuffles_only_the_offers(spark):
    draw = random.Random(9)
    centres = [(0, 180), (90, 0), (-34.6, -58.4)]
    places = [(f"{i}-1-1", max(-90.0, min(90.0, lat + draw.uniform(-0.2, 0.2))), lng + draw.uniform(-0.2, 0.2)) for i, (lat, lng) in enumerate(centres * 15)]
    places.append((*places[2][:1], places[2][1] + 0.3, places[2][2]))  # one id at two places
    rows = [(week, product, p[0], float(draw.randint(1, 4))) for week in ("20210104", "20210111") for product in (1, 2) for p in places if draw.random() < 0.7]
    stores = spark.createDataFrame(places, "sucursalId string, latitud double, longitud double")
    facts = spark.createDataFrame(rows, "semanaId string, productoId long, sucursalId string, precio double")

    cheapest = {}
    for *key, price in rows:
        cheapest[tuple(key)] = min(price, cheapest.get(tuple(key), price))
    want = set()
    for (week, product, store), price in cheapest.items():
        near = [
            (cheapest[week, product, b[0]], b[0] != store, distance(a, b), b[0])
            for a in places for b in places if a[0] == store and (week, product, b[0]) in cheapest and distance(a, b) <= 10
        ]
        best = min(near)
        want.add((week, product, store, price, best[0], best[3], round(best[2], 6)))
    found = cheapest_nearby(facts, stores, 10)
    got = [(*r[:6], round(r[6], 6)) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
