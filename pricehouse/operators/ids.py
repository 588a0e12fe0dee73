"""Surrogate keys: gap-free sequential ids that do not depend on partitioning.

A global ``row_number()`` window runs in one task.  Instead the rows are
range-partitioned on the order key (equal keys land in one partition and
partitions follow key order), sorted within each partition, and numbered as
``offset of the partition + position inside it``.  Only one row per
partition, its row count, is gathered and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.session import materialise, stored

_PID = "__pid"
_POS = "__pos"
_BEFORE = "__before"


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    partitions: int | None = None,
    explode: str | None = None,
    columnar: bool = False,
    extent: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order (nulls first).

    ``order_by`` should be a total order; rows that tie get consecutive ids
    in an unspecified order.  ``explode`` names an array column to turn into
    one row per element (one null row if it has none) after the ordering, so
    that the rows made from one input row are numbered together.
    ``columnar`` keeps the ordered rows as Parquet: slower for a small table,
    but readers of a large one then decode only the columns they use.
    ``extent`` says that ``order_by`` is one whole number from 0 to below it,
    fairly evenly spread.  Partitions are then cut by it, not at sampled
    bounds, for which Spark would compute the whole of ``df`` once more.
    """
    spark = df.sparkSession
    order = _order_columns(order_by)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if extent is None:
        ranged = df.repartitionByRange(n, *order)
    else:
        ranged = df.repartitionById(n, F.floor(order[0] * n / extent).cast("int"))
    ranged = ranged.sortWithinPartitions(*order)
    if explode:
        ranged = ranged.withColumn(explode, F.explode_outer(explode))
    # monotonically_increasing_id = (partition index << 33) + position in the
    # partition's iteration order, which is the sorted order here.
    staged = ranged.select(
        "*",
        F.spark_partition_id().alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    # Range bounds are sampled, so fix the partitioning once for both uses.
    staged = stored(staged, "ordered") if columnar else materialise(staged)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged.groupBy(_PID).count().select(_PID, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(_BEFORE))
    ids = (F.lit(int(start)) + F.col(_BEFORE) + F.col(_POS)).cast("long")
    numbered = staged.join(F.broadcast(offsets), _PID)  # one row per partition
    return numbered.select(*(c for c in df.columns if c != id_col), ids.alias(id_col))


def continue_ids(df: DataFrame, id_col: str, order_by: Sequence[str | Column], last: int) -> DataFrame:
    """Ids from ``last + 1``: the next batch after a load whose highest id is ``last``."""
    return assign_ids(df, id_col, order_by, start=last + 1)


def first_appearance_ids(
    df: DataFrame, keys: Sequence[str], order_col: str, id_col: str
) -> DataFrame:
    """One row per distinct ``keys`` tuple (nulls equal), numbered by first appearance.

    Returns ``id_col`` plus ``keys`` and the ``order_col`` of the first row.
    The distinct step aggregates map-side before the shuffle.
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    return assign_ids(firsts, id_col, [order_col]).select(id_col, *keys, order_col)


def last_issued_id(tables: Sequence[DataFrame], id_col: str) -> DataFrame:
    """One row ``last_id``: the highest ``id_col`` over all tables, 0 when all are empty."""
    maxima = [t.agg(F.max(id_col).alias("m")) for t in tables]
    union = maxima[0]
    for m in maxima[1:]:
        union = union.unionByName(m)
    return union.agg(F.coalesce(F.max("m"), F.lit(0)).cast("long").alias("last_id"))
