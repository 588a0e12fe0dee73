"""Document quality by a byte-level convolutional network, trained and applied in numpy.

Every byte has a learned vector.  Filters look at chunks of 16 bytes that
start every 8 bytes, so overlapping chunks cover the whole document; each
filter's highest response over all chunks enters a logistic output.  Only
the chunks that won the maximum carry gradients, which keeps training short.

Training uses a bounded sample of labelled documents; scoring reads every
document whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.words import slices, text_bytes

STEP = 8  # bytes between the starts of two chunks; a chunk is two steps long
BLOCK = 1 << 15  # steps that one matrix product handles
KEEP_FROM = 0.3  # documents that score at least this are kept
TRAIN_ROWS_PER_LABEL = 1500
TRAIN_MAX_BYTES = 65_536  # longer documents stay out of the training sample


def _steps(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte codes padded so that each text fills whole steps plus an empty one, and each text's first step."""
    lengths = np.diff(bounds)
    first = np.concatenate([[0], np.cumsum(np.maximum(1, -(-lengths // STEP)) + 1)])
    codes = np.full(first[-1] * STEP, 256, np.int16)
    codes[np.arange(len(data)) + np.repeat(first[:-1] * STEP - bounds[:-1], lengths)] = data
    return codes, first


@dataclass
class ByteNetwork:
    vectors: np.ndarray  # (257, dims): one per byte value; the last stands for "past the end"
    filters: np.ndarray  # (2 * STEP * dims, filters)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def untrained(cls, dims: int = 6, filters: int = 32, seed: int = 7) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        return cls(*(x.astype(np.float32) for x in (
            draw.normal(0, 0.5, (257, dims)), draw.normal(0, 0.15, (2 * STEP * dims, filters)),
            np.zeros(filters), draw.normal(0, 0.2, filters), np.zeros(1))))

    def _responses(self, codes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Blocks of (their first step, each filter's response at each step); a text's empty step never wins."""
        half, total, ends = len(self.filters) // 2, first[-1], first[1:] - 1
        for low in range(0, total, BLOCK):
            high = min(low + BLOCK, total)
            steps = self.vectors[codes[low * STEP : (high + 1) * STEP]].reshape(-1, half)
            response = steps[: high - low] @ self.filters[:half]
            response[: len(steps) - 1] += steps[1:] @ self.filters[half:]
            response[ends[(ends >= low) & (ends < high)] - low] = -np.inf
            yield low, response

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        codes, first = _steps(data, bounds)
        best = np.full((len(bounds) - 1, len(self.bias)), -np.inf, np.float32)
        for low, response in self._responses(codes, first):
            rows = np.arange(np.searchsorted(first, low, "right") - 1, np.searchsorted(first, low + len(response), "left"))
            rows = rows[rows < len(best)]
            best[rows] = np.maximum(best[rows], np.maximum.reduceat(response, np.maximum(first[rows] - low, 0), axis=0))
        return self._probability(best)

    def _probability(self, best: np.ndarray) -> np.ndarray:
        z = np.maximum(best + self.bias, 0) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30).astype(np.float64)))

    def _gradients(self, data: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        codes, first = _steps(data, bounds)
        response = np.concatenate([r for _, r in self._responses(codes, first)])
        won = np.stack([a + response[a:b].argmax(0) for a, b in zip(first[:-1], first[1:])])
        best = np.take_along_axis(response, won, 0)
        error = ((self._probability(best) - labels) / len(labels)).astype(np.float32)
        active = np.maximum(best + self.bias, 0)
        back = error[:, None] * self.out * (active > 0)
        chunks = codes[won[..., None] * STEP + np.arange(2 * STEP)]  # (texts, filters, bytes)
        seen = self.vectors[chunks].reshape(*won.shape, -1)
        vectors = np.zeros_like(self.vectors)
        np.add.at(vectors, chunks, (back[..., None] * self.filters.T).reshape(*chunks.shape, -1))
        return [vectors, np.einsum("nfk,nf->kf", seen, back), back.sum(0), error @ active, error.sum(keepdims=True)]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 4e-3, seed: int = 11) -> ByteNetwork:
        """Adam on the logistic loss, over whole texts."""
        weights = [self.vectors, self.filters, self.bias, self.out, self.out_bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        draw, done = np.random.default_rng(seed), 0
        for _ in range(epochs if len(texts) else 0):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                bounds = np.concatenate([[0], np.cumsum([len(texts[i]) for i in rows])])
                data = np.frombuffer(b"".join(texts[i] for i in rows), np.uint8)
                done += 1
                for w, m, s, g in zip(weights, means, squares, self._gradients(data, bounds, labels[rows])):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.999**done)) + 1e-8)
        return self


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_label: int = TRAIN_ROWS_PER_LABEL) -> ByteNetwork:
    """A network fitted on at most ``rows_per_label`` documents of each ``labels.quality``.

    The sample is the labelled ids with the smallest hashes.  Labels that are
    null or belong to no document are ignored; of documents that share an
    id, one is used.  Without labels the network stays untrained.
    """
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("quality") == value).select("doc_id", F.lit(value).alias("quality"))
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.where(F.octet_length("text") <= TRAIN_MAX_BYTES)
    # At most 2 * rows_per_label ids, so they always fit a broadcast.
    sample = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    return ByteNetwork.untrained().fit([bytes(t) for t in sample["text"]], sample["quality"].to_numpy(np.float32))


def quality_score(text: Column | str, network: ByteNetwork) -> Column:
    """The network's probability, 0 to 1, that the whole text has label 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [network.score(*text_bytes(column.slice(row, n))) for row, n in slices(column, 2 << 20)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score at least ``keep_from``, with their columns unchanged."""
    return docs.where(quality_score("text", train_quality(docs, labels)) >= keep_from)
