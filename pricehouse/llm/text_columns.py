"""Counting words with Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_runs(text: Column | str, inside: str, outside: str) -> Column:
    """Runs of ``inside`` characters, 0 for null; the two classes are each other's complement and hold ``x`` and space.

    Each run becomes one letter along with what comes before it, and a run
    added at the end leaves nothing behind it.  This costs one pass, where
    ``regexp_count`` would build a string for every match.
    """
    text = F.concat(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), F.lit(" x"))
    return (F.octet_length(F.regexp_replace(text, f"{outside}*+{inside}++", "x")) - 1).cast("long")


def word_count(text: Column | str) -> Column:
    """Runs of characters other than space, tab and line breaks."""
    return count_runs(text, r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]")
