"""Near-duplicate documents by order-sensitive MinHash, checked by banded alignment.

A document is its sequence of five-word shingles, each labelled with how
often it came before.  A sketch hashes the labelled shingles with its own
seed, takes the few smallest and keeps them in text order, so texts
agree on it only if they share those passages in the same order.  Texts that
agree on any sketch are candidates.

Exact copies are folded into one text first.  Of the texts that share a sketch,
up to ``SMALL_GROUP`` are all compared with each other.  In a larger group each is
first compared with one member, another one for every sketch, which joins most of a
class.  Where a group still holds several classes, all its texts of different classes are
then compared block by block inside tasks, which give back only links.  A comparison aligns
both shingle sequences inside the band of shifts that the threshold allows, and verified
links are joined into classes.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from pricehouse.llm.staging import stored
from pricehouse.llm.words import mix, slices, text_bytes, word_hashes
from pricehouse.operators.components import smallest_linked
from pricehouse.operators.joins import sized_broadcast
from pricehouse.session import materialise

WORDS = 5
THRESHOLD = 0.8
SKETCHES = 16
SMALL_GROUP = 16
BLOCK_TEXTS = 256  # of a large group, compared at once with as many others
BLOCK_BYTES = 1 << 20
SMALLEST = 5  # shingles per sketch
_SEEDS = np.random.default_rng(5).integers(1, 2**63, (2, SKETCHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROLL = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 2**64)) for i in range(max(WORDS, SMALLEST))]


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of ``(shingle, earlier occurrences)`` in text order; a text of fewer words is one shingle."""
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    width = min(WORDS, len(words))
    shingles = mix(sum(words[i : i + count] * _ROLL[i] for i in range(width)))
    order = np.argsort(shingles, kind="stable")
    same = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]))
    earlier = np.arange(count) - np.repeat(same, np.diff(same, append=count))
    if earlier.any():
        shingles[order] += mix(earlier.astype(np.uint64)) * (earlier > 0)
    return shingles


def sketches(shingles: np.ndarray) -> np.ndarray:
    """One hash per seed of the smallest labelled shingles in text order; none for an empty text."""
    if not len(shingles):
        return shingles
    out, block = np.zeros(SKETCHES, np.uint64), max(1, (1 << 20) // len(shingles))
    for at in range(0, SKETCHES, block):
        hashed = (shingles ^ _SEEDS[0, at : at + block]) * _SEEDS[1, at : at + block]
        if len(shingles) > SMALLEST:
            places = np.sort(np.argpartition(hashed, SMALLEST - 1, axis=1)[:, :SMALLEST], axis=1)
        else:
            places = np.broadcast_to(np.arange(len(shingles)), hashed.shape)
        out[at : at + block] = sum(shingles[places[:, i]] * _ROLL[i] for i in range(places.shape[1]))
    return mix(out)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = THRESHOLD) -> float:
    """Labelled shingles on the best in-order alignment, over all of either text; 0 if surely below the threshold.

    At or above ``threshold``, at most ``(1 - t) / (1 + t)`` of both texts'
    shingles stay unmatched, and no matched pair is shifted by more than that.
    Labelled shingles are distinct, so the best alignment is the longest
    increasing run of places.
    """
    band = int((1 - threshold) / (1 + threshold) * (len(a) + len(b)) + 1e-9)
    if not len(a) or not len(b) or abs(len(a) - len(b)) > band:
        return 0.0
    order = np.argsort(b)
    found = order[np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)]
    at = np.flatnonzero((b[found] == a) & (np.abs(found - np.arange(len(a))) <= band))
    places = found[at]
    length = len(places)
    if length and (np.diff(places) < 0).any() and length / (len(a) + len(b) - length) >= threshold:
        ends: list[int] = []
        for place in places.tolist():
            k = bisect_left(ends, place)
            ends[k : k + 1] = [place]
        length = len(ends)
    return length / (len(a) + len(b) - length)


def joining_links(
    some: list[np.ndarray], others: list[np.ndarray], classes: np.ndarray, threshold: float = THRESHOLD
) -> list[tuple[int, int]]:
    """Places of similar texts, one in ``some`` and one in ``others``, that join all classes with a link between the two lists.

    ``classes`` has the class of each text of ``some``, then of ``others``.
    An index of the others' shingles counts what a text has in common with each;
    only pairs that have enough for the threshold are aligned.
    """
    classes, links = classes.copy(), []
    sizes = np.array([len(s) for s in others])
    flat = np.concatenate(others)
    order = np.argsort(flat)
    index, owner = flat[order], np.repeat(np.arange(len(others)), sizes)[order]
    for i, text in enumerate(some):
        if (classes[len(some) :] == classes[i]).all():
            continue
        low = np.searchsorted(index, text)
        held = np.searchsorted(index, text, "right") - low
        places = np.repeat(low - np.cumsum(held) + held, held) + np.arange(held.sum())
        common = np.bincount(owner[places], minlength=len(others))
        for j in np.flatnonzero(common / (len(text) + sizes - common) >= threshold).tolist():
            mine, other = classes[i], classes[len(some) + j]
            if mine != other and aligned_similarity(text, others[j], threshold) >= threshold:
                links.append((i, j))
                classes[classes == other] = mine
    return links


def _shingles_of(column: pa.Array):
    """The labelled shingles of each text of an Arrow column."""
    for row, n in slices(column, 2 << 20):
        hashes, bounds = word_hashes(*text_bytes(column.slice(row, n)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield labelled_shingles(hashes[a:b])


@F.arrow_udf(ArrayType(LongType()))
def sketch_text(text: pa.Array) -> pa.Array:
    return pa.array([sketches(s).view(np.int64) for s in _shingles_of(text)], pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def text_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([aligned_similarity(a, b) for a, b in zip(_shingles_of(one), _shingles_of(other))], pa.float64())


def _links_left(members: DataFrame, roots: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Links ``(key, low)`` between the classes that are still apart in groups of ``members`` (seed, sketch, key, bytes)."""
    group = ["seed", "sketch"]
    classed = members.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    classed = materialise(classed)
    # The largest class of a group needs no comparison with itself.
    sizes = classed.groupBy(*group, "root").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    parts = F.floor(F.greatest(F.sum("n") / BLOCK_TEXTS, F.sum("bytes") / BLOCK_BYTES)) + 1
    groups = sizes.groupBy(*group).agg(F.max_by("root", F.struct("n", "root")).alias("largest"), parts.alias("parts"), F.count("*").alias("classes"))
    apart = classed.join(groups.where("classes > 1"), group)
    dealt = apart.select(*group, "key", F.xxhash64("root").alias("class"), (F.col("root") == F.col("largest")).alias("in_largest"),
                         "parts", F.pmod(F.xxhash64("key"), "parts").alias("part"))
    blocks = dealt.join(bodies, "key").groupBy(*group, "in_largest", "parts", "part").agg(
        *(F.collect_list(c).alias(c) for c in ("key", "class", "body")))
    blocks = materialise(blocks)
    some = blocks.where("not in_largest").select(*group, "part", *(F.col(c).alias(f"some_{c}") for c in ("key", "class", "body")))
    # Outside the largest class, each two blocks meet once.
    first = F.when(F.col("in_largest"), 0).otherwise(F.col("part"))
    others = blocks.select(*group, F.explode(F.sequence(first, F.col("parts") - 1)).alias("part"), "key", "class", "body")

    @F.arrow_udf("array<struct<some: int, other: int>>")
    def compare(some_body: pa.Array, some_class: pa.Array, body: pa.Array, class_: pa.Array) -> pa.Array:
        out = []
        for a, b, c, d in zip(some_body, body, some_class, class_):
            classes = np.concatenate([c.values.to_numpy(), d.values.to_numpy()])
            links = joining_links(list(_shingles_of(a.values)), list(_shingles_of(b.values)), classes, threshold)
            out.append([{"some": i, "other": j} for i, j in links])
        return pa.array(out, pa.list_(pa.struct([("some", pa.int32()), ("other", pa.int32())])))

    found = others.join(some, [*group, "part"]).select("some_key", "key", compare("some_body", "some_class", "body", "class").alias("links"))
    return found.select(F.inline(F.transform("links", lambda x: F.struct(F.get("key", x["other"]).alias("key"), F.get("some_key", x["some"]).alias("low")))))


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``id_col`` and ``class_id``, the smallest id among its near-duplicates.

    A null text counts as empty; all empty texts are copies of each other.
    Rows that repeat an id are kept, each in the class of its text.  A class
    whose ids are all null has a null ``class_id``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two hashes with different seeds tell texts apart, and cost no shuffle of the texts.
    key = F.struct(F.xxhash64(F.lit(1), text).alias("x"), F.xxhash64(F.lit(2), text).alias("y"))
    sketched = materialise(docs.select(F.col(id_col).alias("id"), key.alias("key"), F.octet_length(text).alias("bytes"), sketch_text(text).alias("sketches")))
    texts = materialise(sketched.groupBy("key").agg(F.min("id").alias("id"), F.first("bytes").alias("bytes"), F.first("sketches").alias("sketches")))

    members = texts.select("key", "bytes", F.posexplode("sketches").alias("seed", "sketch"))
    groups = members.groupBy("seed", "sketch").agg(
        F.count("*").alias("size"), F.min_by("key", F.xxhash64("seed", "key")).alias("other")).where("size > 1")
    shared = materialise(members.join(groups, ["seed", "sketch"]))
    few = shared.where(F.col("size") <= SMALL_GROUP).select("seed", "sketch", "key")
    all_of_few = few.join(few.withColumnRenamed("key", "other"), ["seed", "sketch"]).select("key", "other")
    pairs = shared.where(F.col("size") > SMALL_GROUP).select("key", "other").union(all_of_few)
    pairs = pairs.select(F.least("key", "other").alias("low"), F.greatest("key", "other").alias("key")).where("low < key")
    pairs = materialise(pairs.distinct())

    wanted = materialise(pairs.select("key").union(pairs.select("low")).distinct())
    bodies = docs.select(key.alias("key"), text.alias("body")).join(sized_broadcast(wanted), "key", "left_semi")
    bodies = materialise(bodies.dropDuplicates(["key"]))
    compared = pairs.join(bodies, "key").join(bodies.select(F.col("key").alias("low"), F.col("body").alias("other")), "low")
    links = compared.select("key", "low", text_similarity("body", "other").alias("similarity")).where(F.col("similarity") >= threshold)

    roots = smallest_linked(links.select("key", "low")).toDF("key", "root")
    large = shared.where(F.col("size") > SMALL_GROUP).select("seed", "sketch", "key", "bytes")
    left = materialise(_links_left(large, roots, bodies, threshold))
    if not left.isEmpty():
        roots = smallest_linked(roots.union(left)).toDF("key", "root")
    named = texts.select("key", "id").join(roots, "key", "left").select("key", "id", F.coalesce("root", "key").alias("root"))
    named = materialise(named)
    classes = named.groupBy("root").agg(F.min("id").alias("class_id"))
    by_text = named.join(classes, "root").select("key", "class_id")
    return sketched.select("id", "key").join(by_text, "key").select(F.col("id").alias(id_col), "class_id")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with only the first document, in input order, of each near-duplicate class."""
    base = stored(docs.select(F.monotonically_increasing_id().alias("__row"), "*"), "documents")
    later = duplicate_classes(base, "__row", "text", threshold).where("__row <> class_id").select("__row")
    return base.join(sized_broadcast(materialise(later)), "__row", "left_anti").drop("__row")
