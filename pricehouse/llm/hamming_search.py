"""Exact nearest binary codes by incremental multi-index hashing.

Codes are split into 16-bit segments, each with a table from value to rows.  A
search looks up every value within radius 0, 1, 2, ... of the query's segments and
verifies the codes it finds.  Two codes whose segments all differ by more than
``r`` bits are at least ``segments * (r + 1)`` apart, so a search ends as soon as its
k-th verified distance is below that.  Rows lie in blocks with tables of their own; each
block gives its k nearest, and the nearest of those are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from pricehouse.llm.blocks import as_lists, first_k, in_blocks

BLOCK_ROWS = 65_536
BLOCK_QUERIES = 256
_VALUES = np.arange(1 << 16, dtype=np.uint16)
_WITHIN = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(17)]
_FOUND = ArrayType(StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("distance", IntegerType())]))


@F.arrow_udf(BinaryType())
def sign_code(vectors: pa.Array) -> pa.Array:
    """One bit per component, set if it is positive, in whole 16-bit segments; null for a null or empty vector."""
    def code(vector: pa.Scalar) -> bytes | None:
        bits = np.packbits(np.array([x is not None and x > 0 for x in vector.as_py() or ()], bool)).tobytes()
        return bits + bytes(len(bits) % 2) if bits else None

    return pa.array(map(code, vectors), pa.binary())


def nearest_codes(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
    """``(query id, id, distance)`` rows: the ``k`` nearest of ``codes`` for each query, not counting its own id.

    Both sets of codes are rows of 16-bit segments.
    """
    segments = codes.shape[1]
    orders = [np.argsort(codes[:, s], kind="stable") for s in range(segments)]
    starts = [np.searchsorted(codes[o, s], np.arange((1 << 16) + 1)) for s, o in enumerate(orders)]
    unbounded = 16 * segments + 1
    kth, open_ = np.full(len(queries), unbounded), np.arange(len(queries))
    best = np.zeros((0, 3), np.int64)  # query's place, distance, id
    for radius, s in ((r, s) for r in range(17) for s in range(segments)):
        if not len(open_):
            break
        values = (queries[open_, s, None] ^ _WITHIN[radius]).astype(np.int64)
        low, size = starts[s][values], starts[s][values + 1] - starts[s][values]
        who, size, low = np.repeat(open_, size.sum(1)), size.ravel(), low.ravel()
        rows = orders[s][np.arange(len(who)) + np.repeat(low - np.cumsum(size) + size, size)]
        apart = np.bitwise_count(queries[who] ^ codes[rows])
        distance = apart.sum(1, dtype=np.int64)
        # Each code counts once: at the first of its nearest segments.
        new = (apart.argmin(1) == s) & (distance <= kth[who]) & (ids[rows] != query_ids[who])
        best = np.concatenate([best, np.stack([who, distance, ids[rows]], 1)[new]])
        best = best[np.lexsort((best[:, 2], best[:, 1], best[:, 0]))]
        place = np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0])
        kth[best[place == k - 1, 0]] = best[place == k - 1, 1]
        best = best[place < k]
        # A code not found yet differs by more than the radius in segments up to s, and by no less in the others.
        open_ = open_[kth[open_] >= segments * radius + s + 1]
    return np.stack([query_ids[best[:, 0]], best[:, 2], best[:, 1]], 1)


def search_codes(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, distance)``: each query's ``k`` nearest other rows, ties to the smaller id.

    ``rows`` has ``vec_id`` (long) and ``code`` (binary, whole 16-bit segments);
    ``is_query`` selects the queries.  Rows with a null id or code take no part, and only codes
    of one length are compared.  Repeated rows count once.
    """
    rows = rows.where("vec_id is not null and code is not null").select("vec_id", "code", F.octet_length("code").alias("width")).distinct()
    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    asked = rows.where(is_query)
    blocks = in_blocks(rows, ["width"], F.lit(parts), "vec_id", "code", ("ids", "codes"))
    query_parts = F.lit(max(1, -(-asked.count() // BLOCK_QUERIES)))
    queries = in_blocks(asked, ["width"], query_parts, "vec_id", "code", ("query_ids", "queries")).drop("part")
    # The stated queries meet all rows, block by block.
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    @F.arrow_udf(_FOUND)
    def search(ids: pa.Array, codes: pa.Array, query_ids: pa.Array, wanted: pa.Array) -> pa.Array:
        def words(column: pa.Scalar) -> np.ndarray:
            return np.frombuffer(b"".join(column.as_py()), np.uint16).reshape(len(column), -1)

        out = []
        for i, c, qi, q in zip(ids, codes, query_ids, wanted):
            found = nearest_codes(words(c), i.values.to_numpy(), words(q), qi.values.to_numpy(), k)
            out.append((found[:, 0], found[:, 1], found[:, 2].astype(np.int32)))
        return as_lists(out, ["query_id", "vec_id", "distance"])

    found = blocks.join(queries, ["width", "part"]).select(F.explode(search("ids", "codes", "query_ids", "queries")).alias("f")).select("f.*")
    return first_k(found, k, F.col("distance").asc()).select("query_id", "rank", "vec_id", "distance")
