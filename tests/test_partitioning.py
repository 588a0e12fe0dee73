"""The whole load gives the same ids and rows however many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from pricehouse.plans.prices import loaded_prices
from pricehouse.plans.reference_sql import BUILD_PRICE_FACTS

from .compare import assert_same, duck


@pytest.mark.parametrize("partitions", ["3", "13"])
def test_build_facts_do_not_depend_on_partitioning(spark, data_root, partitions):
    sf = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert_same(loaded_prices(spark, sf).facts, duck(sf), BUILD_PRICE_FACTS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
