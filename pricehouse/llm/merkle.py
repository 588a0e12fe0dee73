"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, in key order within their group.  Every run of eight
neighbours is hashed into a parent until one node is left, the group's
subroot; the subroots, in group order, are hashed the same way into the root.

Trees are stored in aligned blocks of 512 leaves, one row each.  A block keeps
its nodes in van Emde Boas order: the levels are split at half their number,
the upper part comes first and then each lower subtree, every one stored by
the same rule.  ``addresses`` computes where a node lies, for writing a block
and for reading the siblings of a proof.  Block roots are the leaves of the
next level of blocks, so a tree of any size takes a few steps, and no task
holds more than a few blocks of a group, however large it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from pricehouse.llm.staging import stored
from pricehouse.operators.joins import join_null_safe

ARITY = 8
#: Edges between a full block's root and its leaves.
HEIGHT = 3
BLOCK = ARITY**HEIGHT
_STEPS = ArrayType(StructType().add("before", StringType()).add("after", StringType()))
_CHECKS = ArrayType(StructType().add("proof", StringType()).add("folded", StringType()))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each ``-`` if null, else its UTF-8 length, a colon and itself."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@cache
def addresses(levels: int, depth: int) -> np.ndarray:
    """Where the nodes of one depth lie in a tree of ``levels`` levels, left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(upper, depth)
    lower = levels - upper
    trees = tree_size(upper) + tree_size(lower) * np.arange(ARITY**upper)
    return (trees[:, None] + addresses(lower, depth - upper)).ravel()


def tree_size(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


def height_of(leaves: int, total: int) -> int:
    """Edges above the leaves of a block: all if its group has further blocks, else up to where one node is left."""
    if total > BLOCK:
        return HEIGHT
    return next(h for h in range(HEIGHT + 1) if ARITY**h >= leaves)


def plant(leaves: list[str], total: int) -> bytes:
    """A block's nodes, 32 bytes each, in van Emde Boas order."""
    height = height_of(len(leaves), total)
    nodes = np.zeros((tree_size(height + 1), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[addresses(height + 1, depth)[: len(leaves)]] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, 32)
        leaves = [digest("".join(leaves[i : i + ARITY])) for i in range(0, len(leaves), ARITY)]
    return nodes.tobytes()


def climb(nodes: bytes, leaves: int, total: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a block, the siblings before and after its path at every level below the block's root."""
    height, tree = height_of(leaves, total), np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    levels, count = [], leaves
    for depth in range(height, 0, -1):
        text = tree[addresses(height + 1, depth)[:count]].tobytes().hex()
        level = []
        for i in range(count):
            run = i - i % ARITY
            level.append((text[64 * run : 64 * i], text[64 * (i + 1) : 64 * min(run + ARITY, count)]))
        levels.append(level)
        count = -(-count // ARITY)
    return [[level[i // ARITY**up] for up, level in enumerate(levels)] for i in range(leaves)]


@F.arrow_udf(BinaryType())
def _plant(leaves: pa.Array, totals: pa.Array) -> pa.Array:
    return pa.array([plant(some.as_py(), total.as_py()) for some, total in zip(leaves, totals)], pa.binary())


@F.arrow_udf(ArrayType(_STEPS))
def _climb(nodes: pa.Array, leaves: pa.Array, totals: pa.Array, above: pa.Array) -> pa.Array:
    """Each leaf's way to the root of all."""
    out = []
    for tree, n, total, rest in zip(nodes, leaves, totals, above):
        rest = [(s["before"], s["after"]) for s in rest.as_py()]
        out.append([[{"before": b, "after": a} for b, a in path + rest] for path in climb(tree.as_py(), n.as_py(), total.as_py())])
    return pa.array(out, pa.list_(pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))


@F.arrow_udf(_CHECKS)
def _check(nodes: pa.Array, claims: pa.Array, totals: pa.Array, above: pa.Array) -> pa.Array:
    """Each leaf's proof as one digest, and the root that its claimed digest leads to."""
    out = []
    for tree, claimed, total, rest in zip(nodes, claims, totals, above):
        rest = [(s["before"], s["after"]) for s in rest.as_py()]
        siblings = "".join(b + a for b, a in rest)
        claimed, checks = claimed.as_py(), []
        for path, node in zip(climb(tree.as_py(), len(claimed), total.as_py()), claimed):
            proof = digest("".join([b + a for b, a in path]) + siblings)
            for before, after in path + rest:
                node = digest(before + node + after)
            checks.append({"proof": proof, "folded": node})
        out.append(checks)
    return pa.array(out, pa.list_(pa.struct([("proof", pa.string()), ("folded", pa.string())])))


def in_group_order(leaves: DataFrame) -> DataFrame:
    """``leaves`` with each one's ``place`` in its ``group``, from 0, and the group's ``total``.

    Rows are sorted by ``group``, ``key`` and ``leaf`` into ranges; the places
    where each group starts in each range are added up.
    """
    order = ["group", "key", "leaf"]
    spark = leaves.sparkSession
    sorted_rows = leaves.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    rows = stored(sorted_rows.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")), "leaves")
    parts = rows.groupBy("group", "range").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    by_group = Window.partitionBy("group")
    earlier = by_group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("group").alias("of"), F.col("range").alias("in"), "first",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"), F.sum("rows").over(by_group).alias("total"),
    )
    placed = rows.join(parts, F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    return placed.select(*leaves.columns, (F.col("row") - F.col("first") + F.col("before")).alias("place"), "total")


@dataclass
class Forest:
    """One tree per group.

    ``levels`` are tables of blocks, leaves first: ``group``, ``block``,
    ``total`` (leaves of the group at this level), ``members`` and ``nodes``.
    """

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """``group`` and its tree's ``root``."""
        tops = [b.where(F.col("total") <= BLOCK).select("group", root_of_block()) for b in self.levels]
        roots = tops[0]
        for more in tops[1:]:
            roots = roots.unionByName(more)
        return roots


def root_of_block() -> Column:
    """A block's root comes first in van Emde Boas order."""
    return F.lower(F.hex(F.substring("nodes", 1, 32))).alias("root")


def grow(leaves: DataFrame) -> Forest:
    """The trees over ``leaves``: ``group``, ``key``, ``leaf``, and any further columns of the leaves."""
    levels, nodes = [], in_group_order(leaves)
    while True:
        member = F.struct("place", *[c for c in nodes.columns if c not in ("group", "place", "total")])
        blocks = nodes.groupBy("group", "total", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(member)).alias("members"))
        blocks = stored(blocks.withColumn("nodes", _plant("members.leaf", "total")), "blocks")
        levels.append(blocks)
        unfinished = blocks.where(F.col("total") > BLOCK)
        if unfinished.isEmpty():
            return Forest(levels)
        nodes = unfinished.select("group", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), root_of_block().alias("leaf"))


def ways_up(forest: Forest, above: DataFrame) -> DataFrame:
    """The lowest blocks with ``above``: what stands beside the way from their root to the root of all.

    ``above`` has that of each ``group``'s root, and may have further columns to hand down.
    """
    blocks, below = None, None
    handed = [c for c in above.columns if c not in ("group", "above")]
    for level in reversed(forest.levels):
        tops = join_null_safe(level.where(F.col("total") <= BLOCK), above, ["group"], "inner")
        blocks = tops if below is None else tops.unionByName(join_null_safe(level.where(F.col("total") > BLOCK), below, ["group", "block"], "inner"))
        steps = F.posexplode(_climb("nodes", F.size("members"), "total", "above")).alias("i", "above")
        below = blocks.select("group", F.col("block").alias("upper"), *handed, steps)
        below = below.select("group", (F.col("upper") * BLOCK + F.col("i")).alias("block"), *handed, "above")
    return blocks


def verify(leaves: DataFrame) -> DataFrame:
    """Prove every leaf's claimed digest against the root of all leaves.

    ``leaves`` has ``group``, ``key``, ``leaf`` (the digest the tree is built
    from) and ``claimed`` (the digest to verify).  Per leaf: ``group``, ``key``,
    ``leaf``, its group's ``subroot``, the ``root``, ``proof`` (the digest of all
    siblings on its way, level by level), ``folded`` (the root that ``claimed``
    and these siblings give) and ``verified``.  Groups and keys may be null, and
    come first then; rows with equal keys are ordered by their digest.  No rows
    give no rows.
    """
    trees = grow(leaves.select("group", "key", "leaf", "claimed"))
    subroots = stored(trees.roots(), "subroots")
    top = grow(subroots.select(F.lit(0).alias("group"), F.col("group").alias("key"), F.col("root").alias("leaf")))
    found = top.roots().first()
    root = F.lit(found["root"] if found else None).cast("string")

    start = leaves.sparkSession.range(1).select(F.lit(0).alias("group"), F.array().cast(_STEPS).alias("above"))
    ways = _climb("nodes", F.size("members"), "total", "above").alias("above")
    groups = ways_up(top, start).select(F.explode(F.arrays_zip("members", ways)).alias("m"))
    groups = stored(groups.select(F.col("m.members.key").alias("group"), F.col("m.members.leaf").alias("subroot"), "m.above"), "groups")

    checks = _check("nodes", "members.claimed", "total", "above").alias("checks")
    proved = ways_up(trees, groups).select("group", "subroot", F.explode(F.arrays_zip("members", checks)).alias("m"))
    return proved.select(
        "group", "m.members.key", "m.members.leaf", "subroot", root.alias("root"), "m.checks.proof", "m.checks.folded",
        (F.col("m.checks.folded") == root).alias("verified"),
    )
