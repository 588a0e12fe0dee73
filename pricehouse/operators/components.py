"""Connected components of linked items, in a number of rounds that grows with the logarithm of the longest chain.

Each round has two steps.  First every item links its larger neighbours to
the smallest item it knows; then every item links its smaller neighbours,
and itself, to the smallest of them.  Both are a grouped minimum and a join,
so no pairs of items are formed, and a well-connected item costs one row
per link.  The links end as one star per component around its smallest
item.  Every round is checkpointed to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.session import materialise


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of distinct links."""
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed.cast("decimal(38,0)"))).first())


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(a, b)``: for every item in ``links`` but the smallest of its component, that smallest item.

    ``links`` has two columns of one orderable type; direction, repeats and
    links of an item with itself make no difference, nor do nulls.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(links)
    while True:
        either = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = either.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = either.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = materialise(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        now = _signature(links)
        if now == before:
            return links
        before = now


def connected_components(items: DataFrame, membership: DataFrame, item_col: str, key_col: str) -> DataFrame:
    """``(item_col, group)``: the smallest item id of each item's component.

    ``items`` lists every item id (items with no key are their own group);
    ``membership`` holds ``(item_col, key_col)`` pairs, and items that share a
    key are linked.
    """
    held = membership.select(item_col, key_col).distinct()
    first = held.groupBy(key_col).agg(F.min(item_col).alias("__first"))
    roots = smallest_linked(held.join(first, key_col).select(item_col, "__first")).toDF(item_col, "__root")
    joined = items.select(item_col).distinct().join(roots, item_col, "left")
    return joined.select(item_col, F.coalesce("__root", item_col).alias("group"))
