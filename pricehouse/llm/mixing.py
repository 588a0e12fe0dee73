"""Mix sources to target weights by repeating documents.

Word counts are summed per source, targets follow the sources' weights up
to a multiple of what each source holds, and each document is emitted
``floor(rate)`` times plus once more with probability ``rate - floor(rate)``,
drawn from a hash of the document so that reruns agree.  Everything is
DataFrame expressions; only one row per source is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricehouse.llm.text_columns import word_count
from pricehouse.operators.joins import sized_broadcast
from pricehouse.session import materialise

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    The sources in code-point order, null last, take ``weights`` in turn,
    repeating.  Together they get ``share`` times all sizes; a target stops at
    ``most`` times its source's size and the rest is shared again by weight.

    If level is the amount per unit of weight that the unstopped sources get,
    a source stops when ``most * size / weight`` is below it.  In the order of
    that ratio, the level found after stopping all earlier sources rises
    until the first source that does not stop and falls after it, so the
    true level is the highest one.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum("stop").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        totals.withColumn("weight", weight)
        .withColumn("stop", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - stopped) / sharing)
        .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), F.col("stop")))
        .select("source", "source_size", "target")
    )


def repetitions(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS, seed: int = 17
) -> DataFrame:
    """``docs`` with ``mix``: a struct of ``size``, ``source_size``, ``target`` and ``copies`` to emit.

    A null text has size 0.  Rows that agree in id and text draw alike.  An
    existing column called ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    sizes = docs.select("source", word_count("text").alias("size"))
    targets = materialise(source_targets(sizes, weights, share, most))
    targets = sized_broadcast(targets.select(F.col("source").alias("__source"), F.col("source_size").alias("__size"), F.col("target").alias("__target")))
    rate = F.when(F.col("__size") > 0, F.col("__target") / F.col("__size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) * F.lit(2.0**-53)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    mix = F.struct(word_count("text").alias("size"), F.col("__size").alias("source_size"), F.col("__target").alias("target"), copies.alias("copies"))
    joined = docs.join(targets, docs["source"].eqNullSafe(targets["__source"]))
    return joined.select(*(docs[c] for c in docs.columns), mix.alias("mix"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as ``repetitions`` says, with its columns unchanged."""
    counted = repetitions(docs, **options)
    again = F.explode(F.array_repeat(F.lit(True), F.col("mix.copies").cast("int")))
    return counted.select(*(c for c in counted.columns if c != "mix"), again.alias("__again")).drop("__again")
