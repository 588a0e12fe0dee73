"""Remove later copies of line runs that repeat within or across documents.

A document is a sequence of line ids.  Lines that occur once split it into
runs of repeated lines; only runs with enough words can hold a repeat worth
removing, and runs that are copies of an earlier one go as a whole.

The suffixes of the remaining runs are ranked by prefix doubling: from ranks by
the first ``h`` lines, the pair (rank here, rank ``h`` lines on), sorted over the
whole cluster, gives ranks by the first ``2h`` lines.  Suffixes of equal rank are
neighbours in the suffix array and form one longest-common-prefix
interval.  The interval of any length between ``h`` and ``2h`` is named by two
overlapping ranks, so as soon as ``h`` is large enough, every shortest
stretch with enough words is looked up in its interval and removed unless it is
the interval's first.  The stretches that end or begin at each line together
cover every maximal repeated run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from pricehouse.llm.staging import stored
from pricehouse.llm.text_columns import word_count
from pricehouse.operators.ids import assign_ids
from pricehouse.operators.joins import sized_broadcast

MIN_WORDS = 50
BROADCAST_ROWS = 200_000
_STRETCHES = ArrayType(StructType([StructField("a", IntegerType()), StructField("b", IntegerType())]))


def _two_hashes(value: Column | str) -> list[Column]:
    return [F.xxhash64(F.lit(seed), value).alias(name) for seed, name in ((1, "x"), (2, "y"))]


def shortest_stretches(words: np.ndarray, min_words: int) -> np.ndarray:
    """``(a, b)`` rows: for each line, the fewest lines from it on, and the fewest up to it, with enough words."""
    total = np.concatenate([[0], np.cumsum(words)])
    places = np.arange(len(total))
    end = np.searchsorted(total, total + min_words, "left")
    begin = np.searchsorted(total, total - min_words, "right") - 1
    both = np.concatenate([np.stack([places, end], 1)[end < len(total)], np.stack([begin, places], 1)[begin >= 0]])
    return np.unique(both, axis=0)


def _stretches(words: Column | str, min_words: int) -> Column:
    @F.arrow_udf(_STRETCHES)
    def find(column: pa.Array) -> pa.Array:
        rows = [shortest_stretches(np.array(w), min_words).tolist() for w in column.to_pylist()]
        return pa.array([[{"a": a, "b": b} for a, b in r] for r in rows], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))

    return find(words)


def _later_copies(found: DataFrame, keys: list[str]) -> DataFrame:
    """``(row, a, b)`` of all but the first place of each ``keys`` group of ``found``."""
    firsts = found.groupBy(*keys).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = found.join(firsts, keys).where("place > first")
    return later.select(F.col("place.row").alias("row"), F.col("place.line").alias("a"), (F.col("place.line") + F.col("size")).alias("b"))


def _repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines that each occur more than once: their first ``place``, ``ranks`` and ``words`` per line."""
    lines = docs.select("row", "id", F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    lines = lines.select("row", "id", "line", *_two_hashes("content"), word_count("content").cast("int").alias("words"))
    lines = stored(lines, "lines")
    repeated = lines.groupBy("x", "y").count().where("count > 1").select("x", "y")
    ranked = lines.join(assign_ids(repeated, "rank", ["x", "y"]), ["x", "y"])
    run = F.col("line") - F.row_number().over(Window.partitionBy("row").orderBy("line"))
    runs = ranked.withColumn("run", run).groupBy("row", "run").agg(
        F.first("id").alias("id"), F.sum("words").alias("all_words"),
        F.sort_array(F.collect_list(F.struct("line", "rank", "words"))).alias("lines"))
    place = F.struct("id", "row", F.col("lines")[0]["line"].alias("line"))
    return runs.where(F.col("all_words") >= min_words).select(
        place.alias("place"), F.col("lines.rank").alias("ranks"), F.col("lines.words").alias("words"), F.size("lines").alias("size"))


def _double(runs: DataFrame, h: int) -> DataFrame:
    """``runs`` with ranks by the first ``2 * h`` lines in place of ranks by the first ``h``."""
    ahead = F.transform("ranks", lambda r, i: F.struct(r.alias("here"), F.coalesce(F.get("ranks", i + h), F.lit(0)).alias("ahead")))
    pairs = runs.select("place", F.posexplode(ahead).alias("at", "pair")).select("place", "at", "pair.*")
    ranked = assign_ids(pairs.select("here", "ahead").distinct(), "rank", ["here", "ahead"])
    ranks = pairs.join(ranked, ["here", "ahead"]).groupBy("place").agg(F.sort_array(F.collect_list(F.struct("at", "rank"))).alias("ranks"))
    return runs.drop("ranks").join(ranks.select("place", F.col("ranks.rank").alias("ranks")), "place")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, cuts)``: sorted, separate ``(a, b)`` line ranges of each document that repeat an earlier run.

    ``docs`` has ``row`` (unique), ``id`` (earlier means a smaller id, then a
    smaller row) and ``text``.
    """
    runs = _repeated_runs(docs, min_words)
    runs = stored(runs.select("*", *_two_hashes("ranks")), "runs")
    cuts = _later_copies(runs.select("x", "y", "place", "size"), ["x", "y"])
    firsts = runs.groupBy("x", "y").agg(F.min_by(F.struct("place", "ranks", "words"), "place").alias("run")).select("run.*")
    runs = stored(firsts.withColumn("stretches", _stretches("words", min_words)).drop("words"), "suffixes")
    longest = runs.select(F.max(F.array_max(F.transform("stretches", lambda s: s["b"] - s["a"])))).first()[0] or 0
    h = 1
    while h <= longest:
        due = F.filter("stretches", lambda s: (s["b"] - s["a"] >= h) & (s["b"] - s["a"] < 2 * h))
        named = F.transform(due, lambda s: F.struct(
            s["a"].alias("at"), (s["b"] - s["a"]).alias("size"),
            F.get("ranks", s["a"]).alias("head"), F.get("ranks", s["b"] - h).alias("tail")))
        found = runs.select("place", F.explode(named).alias("s")).select(
            F.struct("place.id", "place.row", (F.col("place.line") + F.col("s.at")).alias("line")).alias("place"), "s.size", "s.head", "s.tail")
        cuts = cuts.unionByName(_later_copies(found, ["size", "head", "tail"]))
        if 2 * h <= longest:
            runs = stored(_double(runs, h), "suffixes")
        h *= 2
    order = Window.partitionBy("row").orderBy("a", "b")
    reached = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    cuts = cuts.withColumn("new", F.when(F.col("a") <= reached, 0).otherwise(1))
    cuts = cuts.withColumn("part", F.sum("new").over(order)).groupBy("row", "part").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    return stored(cuts.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("a", "b"))).alias("cuts")), "cuts")


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of line runs of ``min_words`` words or more, plus ``cut_lines``.

    Lines are separated by ``\\n`` and compared exactly.  The first copy, by
    ``doc_id`` and then by input order, stays; so does everything in shorter
    repeats, such as a licence line.  A run that overlaps its own copy keeps its
    first period.  Null texts stay null; a text that repeats as a whole becomes
    empty.  An existing column ``cut_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c != "cut_lines"]
    base = stored(docs.select(F.monotonically_increasing_id().alias("__row"), *columns), "documents")
    found = later_copies(base.select(F.col("__row").alias("row"), F.col("doc_id").alias("id"), "text"), min_words)
    found = sized_broadcast(found.toDF("__row", "__cuts"), BROADCAST_ROWS)
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.exists("__cuts", lambda c: (i >= c["a"]) & (i < c["b"])))
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    count = F.aggregate(F.coalesce("__cuts", F.array()), F.lit(0), lambda n, c: n + c["b"] - c["a"])
    joined = base.join(found, "__row", "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in columns), count.alias("cut_lines"))
