"""Word bigram language model in a compact trie that tasks map into memory.

Level one holds every training word's hash, in order, with its count; a word's id is its
place there.  Level two holds the successors of each word, in order, with the logarithm
of their smoothed probability in eight bits.  Where a word's successors begin is a
monotone sequence, kept in Elias-Fano form.  A pair of words is found by a search
among the successors of the first.

Counting runs in Spark and leaves sorted tables in the shared checkpoint folder.  They
reach the executors as session files; the first task on an executor turns
them into arrays on its disk, which all its tasks then map.  Nothing but the
list of files passes through the driver.
"""

from __future__ import annotations

import fcntl
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pricehouse.llm.staging import stored
from pricehouse.llm.words import slices, text_bytes, word_hashes

END = np.uint64(0)  # the hash of the end of a text, which also stands before its first word
DISCOUNT = 0.75
STEP = 1 / 32  # of the base-ten logarithm, between two of the 256 levels of a probability
BATCH_BYTES = 8 << 20
_BIT = np.array([[([i for i in range(8) if byte >> i & 1] + [0] * 8)[k] for k in range(8)] for byte in range(256)], np.int64)


class EliasFano:
    """A rising sequence: its low bits as they are, its high bits in unary with a sparse directory."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, before: np.ndarray, shift: int):
        self.low, self.bits, self.before, self.shift = low, bits, before, shift

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        shift = max(0, int(np.log2(max(1, int(values[-1]) // len(values)))))
        low = (values & ((1 << shift) - 1)).astype(np.uint8 if shift <= 8 else np.uint16 if shift <= 16 else np.uint64)
        places = (values >> shift) + np.arange(len(values))
        bits = np.zeros((int(places[-1]) // 512 + 1) * 64, np.uint8)
        np.bitwise_or.at(bits, places >> 3, (1 << (places & 7)).astype(np.uint8))
        ones = np.bitwise_count(bits.reshape(-1, 64)).sum(1, dtype=np.int64)
        return cls(low, bits, np.cumsum(ones) - ones, shift)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        out = np.empty(len(index), np.int64)
        for at in range(0, len(index), 1 << 16):
            i = index[at : at + (1 << 16)]
            block = np.searchsorted(self.before, i, "right") - 1
            counts = np.cumsum(np.bitwise_count(self.bits.reshape(-1, 64)[block]), 1, dtype=np.int64)
            rest = i - self.before[block]
            byte = (counts <= rest[:, None]).sum(1)
            rest = rest - np.where(byte > 0, np.take_along_axis(counts, np.maximum(byte - 1, 0)[:, None], 1)[:, 0], 0)
            place = (block * 64 + byte) * 8 + _BIT[self.bits[block * 64 + byte], rest]
            out[at : at + len(i)] = ((place - i) << self.shift) + self.low[i].astype(np.int64)
        return out


def _read(names: list[str]) -> Iterator[pa.RecordBatch]:
    for name in names:
        yield from pq.ParquetFile(SparkFiles.get(name)).iter_batches(1 << 18)


def _mapped(folder: str, name: str, batches: Iterator[np.ndarray], kind) -> np.ndarray:
    """The batches end to end in a file, mapped; the file is made once per executor."""
    path = os.path.join(folder, name)
    if not os.path.exists(path):
        with open(f"{path}.part", "wb") as file:
            for batch in batches:
                file.write(np.ascontiguousarray(batch, kind).tobytes())
        os.rename(f"{path}.part", path)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


@dataclass(frozen=True)
class Trie:
    """Names of the session files that hold the sorted tables; ``open`` gives the mapped levels."""

    word_files: tuple[str, ...]
    pair_files: tuple[str, ...]
    tokens: int

    def open(self) -> Levels:
        if self not in _OPEN:
            folder = os.path.dirname(SparkFiles.get(self.word_files[0]))
            with open(os.path.join(folder, f"{self.word_files[0]}.lock"), "w") as lock:
                fcntl.flock(lock, fcntl.LOCK_EX)
                _OPEN[self] = Levels(self, folder)
        return _OPEN[self]


class Levels:
    def __init__(self, trie: Trie, folder: str):
        name = trie.word_files[0] + (trie.pair_files[0] if trie.pair_files else "")
        self.words = _mapped(folder, f"{trie.word_files[0]}.hash", (b["word"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63) for b in _read(trie.word_files)), np.uint64)
        self.counts = _mapped(folder, f"{trie.word_files[0]}.count", (b["n"].to_numpy() for b in _read(trie.word_files)), np.int64)
        self.total = trie.tokens + len(self.words) + 1
        if trie.pair_files:
            held, mass = np.zeros(len(self.words) + 1, np.int64), np.zeros(len(self.words))
            for b in _read(trie.pair_files):
                first = b["pair"].to_numpy() >> 32
                low, high = (int(first[0]), int(first[-1]) + 1) if len(first) else (0, 0)
                held[low + 1 : high + 1] += np.bincount(first - low, minlength=high - low)
                mass[low:high] += np.bincount(first - low, b["n"].to_numpy() - DISCOUNT, high - low)
            self.begins = EliasFano.encode(np.cumsum(held))
            self.left = _levels(1 - mass / self.counts)  # the share of each word's successors left to the smoothing
            self.next = _mapped(folder, f"{name}.next", (b["pair"].to_numpy() & 0xFFFFFFFF for b in _read(trie.pair_files)), np.uint32)
            self.chance = _mapped(folder, f"{name}.chance", map(self._chances, _read(trie.pair_files)), np.uint8)

    def _chances(self, pairs: pa.RecordBatch) -> np.ndarray:
        first, second = pairs["pair"].to_numpy() >> 32, pairs["pair"].to_numpy() & 0xFFFFFFFF
        smooth = 10 ** (-STEP * self.left[first].astype(float)) * (self.counts[second] + 1) / self.total
        return _levels((pairs["n"].to_numpy() - DISCOUNT) / self.counts[first] + smooth)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's id, -1 for words not in training."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        distinct, back = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, at, -1)[back]

    def pair_scores(self, first: np.ndarray, second: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Base-ten logarithms of the second words' probabilities; ``alone``: those without the first word."""
        known = first >= 0
        score = np.where(known, alone - STEP * self.left[np.maximum(first, 0)].astype(float), alone)
        ask = np.flatnonzero(known & (second >= 0))
        context, back = np.unique(first[ask], return_inverse=True)
        low, high = self.begins[context][back], self.begins[context + 1][back]
        end, wanted = high.copy(), second[ask]
        while (low < high).any():
            middle = (low + high) >> 1
            below = self.next[np.minimum(middle, len(self.next) - 1)] < wanted
            low, high = np.where((low < high) & below, middle + 1, low), np.where((low < high) & ~below, middle, high)
        found = low < end
        found[found] = self.next[low[found]] == wanted[found]
        score[ask[found]] = -STEP * self.chance[low[found]].astype(float)
        return score


_OPEN: dict[Trie, Levels] = {}


def _levels(chance: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(np.maximum(chance, 1e-12)) / STEP), 0, 255).astype(np.uint8)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words with ``END`` after each text, and the texts' boundaries."""
    hashes, bounds = word_hashes(*text_bytes(column), fold_case=True)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _counted(texts: DataFrame, name: str, keys) -> DataFrame:
    """How often each key occurs, counted within batches before the shuffle; ``keys`` maps a text column to them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n in slices(batch.column(0), BATCH_BYTES):
                found, times = np.unique(keys(batch.column(0).slice(at, n)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], [name, "n"])

    return texts.select("text").mapInArrow(count, f"{name} long, n long").groupBy(name).agg(F.sum("n").alias("n"))


def _session_files(df: DataFrame, key: str) -> tuple[str, ...]:
    """``df`` written in ``key`` order, its files handed to all executors; their names, in that order."""
    df = stored(df.repartitionByRange(key).sortWithinPartitions(key), f"model-{key}")
    files = sorted(df.inputFiles())
    for file in files:
        df.sparkSession.sparkContext.addFile(file)
    return tuple(os.path.basename(file) for file in files)


def train(texts: DataFrame) -> Trie:
    """The model of the column ``text``; null is an empty text.  Every word and every pair counts."""
    words = stored(_counted(texts, "word", lambda c: (_tokens(c)[0] ^ np.uint64(1 << 63)).view(np.int64)), "words")
    tokens = words.agg(F.sum("n")).first()[0] or 0
    vocabulary = Trie(_session_files(words, "word"), (), tokens)

    def pairs(column: pa.Array) -> np.ndarray:
        hashes, _ = _tokens(column)
        ids = vocabulary.open().ids(hashes)
        return np.append(ids[-1:], ids[:-1]) << 32 | ids  # the last token is an end, like any text's before the first

    return Trie(vocabulary.word_files, _session_files(_counted(texts, "pair", pairs), "pair"), tokens)


def text_scores(text: Column | str, trie: Trie) -> Column:
    """A struct per text: ``n_tokens``, ``n_known``, ``base_score`` (words alone) and ``score`` (the model's), as base-ten logarithms."""
    kind = StructType([StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()), StructField("score", DoubleType())])

    @F.arrow_udf(kind)
    def score(column: pa.Array) -> pa.Array:
        levels, parts = trie.open(), []
        for at, n in slices(column, BATCH_BYTES):
            hashes, bounds = _tokens(column.slice(at, n))
            ids, first = levels.ids(hashes), bounds[:-1]
            counts = np.where(ids >= 0, levels.counts[np.maximum(ids, 0)] if len(levels.counts) else 0, 0)
            alone = np.log10((counts + 1) / levels.total)
            chance = levels.pair_scores(np.append(ids[-1:], ids[:-1]), ids, alone) if len(levels.words) else alone
            parts.append((np.diff(bounds), np.add.reduceat((ids >= 0).astype(np.int64), first), np.add.reduceat(alone, first), np.add.reduceat(chance, first)))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], kind.fieldNames())

    return score(text)
