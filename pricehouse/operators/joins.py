"""Joins with dimension and lookup tables.

Lookup tables here (crosswalk, dimensions, per-file summaries) are much
smaller than the price facts, but some grow with the data.  A lookup is
broadcast only after its row count has been measured under a limit;
otherwise the join shuffles both sides and adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.session import materialise

# Lookups up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


class RepeatedKeyError(ValueError):
    """A lookup that must be many-to-one holds a key more than once."""


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` unchanged.

    ``small`` should be materialised (checkpointed or read from a written
    table) so the count is cheap and the join sees the same rows.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``on`` where nulls match nulls; the key columns appear once."""
    l_alias, r_alias = left.alias("l"), right.alias("r")
    cond = None
    for c in on:
        term = F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = term if cond is None else cond & term
    keys = [F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}")).alias(c) if how in ("right", "full") else F.col(f"l.{c}")
            for c in on]
    others_l = [F.col(f"l.{c}") for c in left.columns if c not in on]
    others_r = [F.col(f"r.{c}") for c in right.columns if c not in on]
    return l_alias.join(r_alias, cond, how).select(*keys, *others_l, *others_r)


def assert_unique_keys(dim: DataFrame, on: Sequence[str], what: str = "lookup") -> None:
    """Raise ``RepeatedKeyError`` if any ``on`` tuple (nulls equal) occurs twice in ``dim``."""
    repeated = dim.groupBy(*on).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        keys = ", ".join(str(tuple(r[c] for c in on)) for r in repeated)
        raise RepeatedKeyError(f"{what} is not many-to-one; repeated keys: {keys}")


def join_many_to_one(df: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Left join that fails when the right-hand key repeats, matched or not."""
    assert_unique_keys(dim, on)
    return join_null_safe(df, dim, on, how)


def match_codes(
    df: DataFrame,
    code_col: str,
    lookup: DataFrame,
    lookup_key: str,
    lookup_value: str,
    out_col: str,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach ``out_col``: the sorted distinct ``lookup_value`` whose ``lookup_key`` equals ``code_col``, or null.

    The matches are materialised, one row per code, and broadcast only when
    few enough.  ``explode_outer`` turns them into one row per match.
    """
    matches = (
        lookup.where(F.col(lookup_key).isNotNull())
        .groupBy(F.col(lookup_key).alias("__code"))
        .agg(F.sort_array(F.collect_set(lookup_value)).alias(out_col))
    )
    matches = sized_broadcast(materialise(matches), broadcast_max_rows)
    return df.join(matches, df[code_col] == matches["__code"], "left").drop("__code")


def remove_rows(df: DataFrame, bad: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``bad``'s (a left anti-join)."""
    return df.join(bad.select(*key), list(key), "left_anti")
