"""Approximate nearest vectors by inner product, with balanced posting lists.

Vectors are parted into bands of similar length.  In its band, each gets one more
component that makes all equally long, after which the largest
inner product is the smallest distance.  Centroids come from a
sample that grows with their number, by k-means with a penalty on full clusters.  Every vector is listed
under its nearest centroid, and under others nearly as near, so neighbours across a
boundary meet.  Centroids are found by walking a graph of their neighbours.  A
query reads the lists, of any band, that promise the largest products: by the
centroid's own product and how far the list's vectors lie from it.
Long lists are stored and compared in blocks, so none is cut short.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pricehouse.llm.blocks import in_blocks, matrix
from pricehouse.session import materialise

SAMPLE_ROWS = 20_000  # at least
SAMPLE_PER_LIST = 32
LIST_ROWS = 256  # vectors per centroid aimed at, up to MOST_LISTS centroids
MOST_LISTS = 4096
BLOCK_ROWS = 2048
COPIES = 3  # lists that hold a vector, at most
COPY_RATIO = 1.06  # ... of the nearest centroid's distance
BAND_RATIO = 1.25  # by which bands differ in length, at least
REACH = 3.0  # standard deviations from its centroid at which a list's best vector is expected
READ_LISTS = 48  # or READ_SHARE of all lists if that is more
READ_SHARE = 0.05
WALK_LISTS = 64  # a search for more centroids compares all of them, as a walk would meet most
_FOUND = "array<struct<query_id: long, near: array<struct<minus_score: double, vec_id: long>>>>"


def sample_rows(lists: int) -> int:
    return max(SAMPLE_ROWS, SAMPLE_PER_LIST * lists)


def lists_read(lists: int) -> int:
    """The lists that a query reads: a fixed share of many, so that recall doesn't fall as tables grow."""
    return max(READ_LISTS, math.ceil(READ_SHARE * lists))


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    neighbours: np.ndarray  # of each centroid, itself included

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, rounds: int = 10, seed: int = 3) -> CentroidGraph:
        draw = np.random.default_rng(seed)
        centroids = sample[draw.choice(len(sample), min(lists, len(sample)), replace=False)]
        load = np.ones(len(centroids))
        for _ in range(rounds):
            square, nearest = (centroids**2).sum(1), np.empty(len(sample), np.int64)
            turned = -2 * centroids.T
            weight = (load**0.2).astype(np.float32)  # a full cluster takes fewer of its edge
            for at in range(0, len(sample), 256):
                part = sample[at : at + 256]
                distance = part @ turned
                distance += square
                distance += (part**2).sum(1)[:, None]
                distance *= weight
                nearest[at : at + 256] = distance.argmin(1)
            sizes = np.bincount(nearest, minlength=len(centroids))
            load = np.maximum(sizes, 1) / max(1, sizes.mean())
            sums = np.zeros_like(centroids)
            np.add.at(sums, nearest, sample)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids).astype(np.float32)
        apart = (centroids**2).sum(1) - 2 * centroids @ centroids.T
        near = np.argsort(apart, 1)[:, : 1 + 16]
        far = draw.integers(0, len(centroids), (len(centroids), 8))  # long links, so that no region is cut off
        return cls(centroids.astype(np.float32), np.concatenate([near, far], 1))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each vector, nearest first, and their distances."""
        width = min(width, len(self.centroids))
        if width > WALK_LISTS:
            distance = (self.centroids**2).sum(1) - 2 * vectors @ self.centroids.T + (vectors**2).sum(1)[:, None]
            best = np.argsort(distance, 1, kind="stable")[:, :width]
            return best, np.sqrt(np.maximum(np.take_along_axis(distance, best, 1), 0))
        spread = np.linspace(0, len(self.centroids) - 1, width).astype(int)
        beam, square = np.tile(spread, (len(vectors), 1)), (self.centroids**2).sum(1)
        own = (vectors**2).sum(1)[:, None]
        while True:
            reach = np.sort(np.concatenate([beam, self.neighbours[beam[:, :16]].reshape(len(vectors), -1)], 1), 1)
            met = np.zeros(len(self.centroids), bool)
            met[reach] = True  # one product for all centroids that any of the vectors has met
            products = vectors @ self.centroids[met].T
            distance = square[reach] - 2 * np.take_along_axis(products, (np.cumsum(met) - 1)[reach], 1) + own
            distance[:, 1:][reach[:, 1:] == reach[:, :-1]] = np.inf
            best = np.argsort(distance, 1, kind="stable")[:, :width]
            found = np.take_along_axis(reach, best, 1)
            if (found == beam).all():
                return found, np.sqrt(np.maximum(np.take_along_axis(distance, best, 1), 0))
            beam = found


@dataclass
class BandedLists:
    """Posting lists for vectors of any length, numbered through all bands."""

    edges: np.ndarray  # the longest vector of each band
    graphs: list[CentroidGraph]  # of the bands' vectors, divided by that length
    starts: np.ndarray  # number of each band's first list
    spread: np.ndarray  # of each list's vectors around the centroid, per component

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, lists: int) -> BandedLists:
        lengths = _lengths(sample)
        edges, share = [], 0.5
        while share * lists > 1:  # longer vectors are rarer but found more often, so they get finer bands
            edge = np.quantile(lengths, 1 - share)
            if edge > BAND_RATIO * (edges[-1] if edges else np.quantile(lengths, 0.05)):
                edges.append(edge)
            share /= 2
        edges = np.unique([*edges, np.quantile(lengths, 1 - 1 / lists), longest] if lists > 1 else [longest])
        bands, graphs, spread = np.searchsorted(edges[:-1], lengths), [], []
        for band, edge in enumerate(edges):
            part = extended(sample[bands == band], edge)
            if not len(part):
                part = np.zeros((1, sample.shape[1] + 1), np.float32)
            graph = CentroidGraph.fit(part, max(1, round(lists * len(part) / len(sample))))
            own = graph.search(part, 16)[0][:, 0]
            apart = ((part - graph.centroids[own])[:, :-1] ** 2).mean(1)
            sizes = np.bincount(own, minlength=len(graph.centroids))
            # A single sampled vector says nothing about the others of its band.
            spread.append(np.sqrt(np.bincount(own, apart, len(sizes)) / np.maximum(sizes, 1) if len(part) > 1 else np.full(len(sizes), 1 / sample.shape[1])))
            graphs.append(graph)
        return cls(edges, graphs, np.cumsum([0, *(len(g.centroids) for g in graphs)])[:-1], np.concatenate(spread))

    def holding(self, vectors: np.ndarray) -> list[list[int]]:
        """The lists that hold each vector."""
        bands, out = np.searchsorted(self.edges[:-1], _lengths(vectors)), [[]] * len(vectors)
        for band in np.unique(bands):
            rows = np.flatnonzero(bands == band)
            found, distance = self.graphs[band].search(extended(vectors[rows], self.edges[band]), 16)
            near = distance[:, :COPIES] <= COPY_RATIO * distance[:, :1]
            for row, lists, kept in zip(rows, found[:, :COPIES] + self.starts[band], near):
                out[row] = lists[kept].tolist()
        return out

    def promising(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """The lists in which each query should find its largest products."""
        unit = (queries / _lengths(queries)[:, None]).astype(np.float32)
        products = np.concatenate([edge * (unit @ g.centroids[:, :-1].T).astype(float) for edge, g in zip(self.edges, self.graphs)], 1)
        scale = np.repeat(self.edges, [len(g.centroids) for g in self.graphs])
        return np.argsort(-products - REACH * scale * self.spread, 1, kind="stable")[:, :most].tolist()


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _lists(vectors: Column | str, choose: Callable[[np.ndarray], list[list[int]]]) -> Column:
    @F.arrow_udf(ArrayType(IntegerType()))
    def lists(column: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(column), 256):
            part = column.slice(at, 256)
            out += choose(part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1))
        return pa.array(out, pa.list_(pa.int32()))

    return lists(vectors)


def extended(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors divided by ``longest``, with the component that brings them to length 1."""
    scaled = vectors.astype(float) / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
    return np.concatenate([scaled, rest[:, None]], 1).astype(np.float32)


def usable(rows: DataFrame) -> DataFrame:
    """Distinct ``(vec_id, embedding)`` of finite, non-zero vectors of the most frequent length (the shorter, if two are)."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding").distinct()
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def found_lists(blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Array:
    """Per block, each query's id with its neighbours; entries at an infinite distance are left out."""
    near = [minus < np.inf for _, _, minus in blocks]
    pairs = [pa.array(np.concatenate([x[n] for x, n in zip(column, near)])) for column in ([b[2] for b in blocks], [b[1] for b in blocks])]
    ends = np.cumsum(np.concatenate([[0], *(n.sum(1) for n in near)])).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(pairs, ["minus_score", "vec_id"]))
    queries = pa.StructArray.from_arrays([pa.array(np.concatenate([b[0] for b in blocks])), lists], ["query_id", "near"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(b[0]) for b in blocks)]).astype(np.int32)), queries)


def search_vectors(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query about its ``k`` largest inner products with other rows.

    Scores are exact, in double precision.  Rows that ``usable`` leaves out take
    no part; ties go to the smaller ``vec_id``.  Repeated rows count once; an id with
    several vectors can be found by each of them.
    """
    good = materialise(usable(rows))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    count, longest = good.agg(F.count("*"), F.max(length)).first()
    lists = min(MOST_LISTS, max(1, count // LIST_ROWS))
    sample = good.orderBy(F.xxhash64("vec_id")).limit(sample_rows(lists)).select("embedding").toPandas()["embedding"]
    if not count:
        return good.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    index = BandedLists.fit(np.stack(sample.to_list()), longest, lists)

    listed = good.withColumn("list", F.explode(_lists("embedding", index.holding)))
    sizes = listed.groupBy("list").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).alias("parts"))
    blocks = in_blocks(listed.join(F.broadcast(sizes), "list"), ["list"], F.col("parts"), "vec_id", "embedding", ("ids", "vectors"))
    most = lists_read(lists)
    queries = good.where(is_query).withColumn("list", F.explode(_lists("embedding", lambda x: index.promising(x, most))))
    sizes = queries.groupBy("list").agg((F.floor(F.count("*") / BLOCK_ROWS) + 1).alias("parts"))
    queries = in_blocks(queries.join(F.broadcast(sizes), "list"), ["list"], F.col("parts"), "vec_id", "embedding", ("query_ids", "queries")).drop("part")

    @F.arrow_udf(_FOUND)
    def compare(ids: pa.Array, vectors: pa.Array, query_ids: pa.Array, wanted: pa.Array) -> pa.Array:
        out = []
        for i, v, qi, q in zip(ids, vectors, query_ids, wanted):
            i, qi = i.values.to_numpy(), qi.values.to_numpy()
            by_id = np.argsort(i)
            i, v = i[by_id], matrix(v)[by_id].astype(float)
            # Unlike a matrix product, this gives equal vectors equal scores to the last bit, so ties stay ties.
            minus = -np.einsum("qd,vd->qv", matrix(q).astype(float), v)
            minus[qi[:, None] == i] = np.inf
            order = np.argsort(minus, 1, kind="stable")[:, :k]
            out.append((qi, i[order], np.take_along_axis(minus, order, 1)))
        return found_lists(out)

    found = blocks.join(queries, "list").select(F.inline(compare("ids", "vectors", "query_ids", "queries")))
    # A query has one row per block it was compared with, of at most k neighbours.
    merged = found.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    # A vector found in several lists is there several times in a row.
    nearest = F.slice(F.filter("near", lambda n, i: (i == 0) | (n != F.get("near", i - 1))), 1, k)
    ranked = merged.select("query_id", F.posexplode(nearest).alias("place", "n"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "n.vec_id", (-F.col("n.minus_score")).alias("score"))
