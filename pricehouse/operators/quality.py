"""Data quality: quarantine, reject routing and key audits of stored tables.

The audits restate database constraints (primary keys, foreign keys with
``RESTRICT``) as Spark jobs that report offending keys instead of refusing
writes.  All of them aggregate before they shuffle, so a hot key costs one
partial-aggregate row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class IntegrityError(ValueError):
    """A stored table breaks a key constraint that must hold."""


def quarantine(df: DataFrame, cond: Column, code: int, code_col: str = "tipoError") -> DataFrame:
    """Rows meeting ``cond``, tagged with an error code; ``df`` itself is not changed."""
    return df.where(cond).withColumn(code_col, F.lit(code).cast("int"))


def split_rejects(
    df: DataFrame,
    rules: Sequence[tuple[Column, int]],
    code_col: str = "tipoError",
    once: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Route rows out of a batch by rules ``(failed_condition, code)``.

    ``good`` holds rows that fail no rule.  ``bad`` holds one row per failed
    rule per row, each tagged with the code of the *last* rule the row fails
    (so a row failing two rules appears twice with the later code); with
    ``once=True`` each failing row appears once.
    """
    failed = [(F.coalesce(cond, F.lit(False)), code) for cond, code in rules]
    faults = reduce(Column.__add__, (cond.cast("int") for cond, _ in failed))
    tagged = df.withColumn("__faults", faults)
    good = tagged.where("__faults = 0").drop("__faults")
    bad = tagged.where("__faults > 0")
    last_code = F.coalesce(*(F.when(cond, F.lit(code)) for cond, code in reversed(failed))).cast("int")
    if once:
        bad = bad.withColumn(code_col, last_code)
    else:
        bad = bad.withColumn("__n", F.explode(F.sequence(F.lit(1), F.col("__faults")))).withColumn(
            code_col, last_code
        ).drop("__n")
    return good, bad.drop("__faults")


def audit_primary_key(table: str, df: DataFrame, key: str) -> DataFrame:
    """``(table, value, rows)`` for key values that are null or held by several rows."""
    counts = df.groupBy(key).count()
    bad = counts.where(F.col(key).isNull() | (F.col("count") > 1))
    return bad.select(
        F.lit(table).alias("table"), F.col(key).cast("string").alias("value"), F.col("count").alias("rows")
    )


def audit_foreign_key(link: str, child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``(link, value, rows)`` for non-null child values with no parent key; nulls pass."""
    held = child.where(F.col(column).isNotNull()).groupBy(column).count()
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    orphans = held.join(keys, column, "left_anti")
    return orphans.select(
        F.lit(link).alias("link"), F.col(column).cast("string").alias("value"), F.col("count").alias("rows")
    )


def blocked_changes(parent: str, parent_keys: DataFrame, key: str, child: DataFrame, child_col: str) -> DataFrame:
    """``(parent, id)`` for parent keys some child row holds: they may not change or go."""
    held = child.where(F.col(child_col).isNotNull()).select(F.col(child_col).alias(key)).distinct()
    blocked = parent_keys.select(key).join(held, key, "left_semi")
    return blocked.select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("id"))


def fail_on_rows(report: DataFrame, what: str) -> None:
    """Raise ``IntegrityError`` listing a few rows if ``report`` is not empty."""
    sample = report.limit(5).collect()
    if sample:
        raise IntegrityError(f"{what}: {[r.asDict() for r in sample]}")
