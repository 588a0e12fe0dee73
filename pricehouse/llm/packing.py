"""Pack tokenized documents into training sequences of several context sizes.

Long documents are cut into whole windows of the longest size.  What remains
of each, and every shorter document, is routed to the smallest context size
that holds it.  Each size is packed from its longest member down; the gap
left in a window is filled from the shorter documents, whole ones first and
then one cut to fit, so windows are full.  Windows of a size are
dealt to step groups of equal token counts so that the groups' attention
work (the sum of squared piece lengths) is balanced.

Each task packs the documents it reads, a few thousand at a time, and carries
unfinished ones over; nothing is shuffled.  What is left when a task ends is
cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.byte_pairs import byte_letters, byte_pairs
from pricehouse.llm.words import slices

CONTEXTS = (1024, 512, 256, 128)
STEP_TOKENS = 16_384
END_ID = 0
#: How byte-level BPE splits text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_id long"


#: Longest run of white space that goes through the pattern, whose matching stack is limited.
LONG_SPACE = 100_000


def byte_bpe(file: bytes) -> Callable[[str], np.ndarray]:
    """An encoder of text into its ids and ``END_ID``, from the content of a tokenizer file with a byte-level BPE model.

    Text is split at the file's added tokens before anything is merged.
    """
    import tiktoken

    content, letters = json.loads(file), byte_letters()
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    merges = {bytes(letters[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in added}
    encoding = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=merges, special_tokens=added)

    def encode(text: str) -> np.ndarray:
        spaces = len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s+", text))
        ids = byte_pairs(file).encode(text) if spaces else encoding.encode(text, allowed_special="all")
        return np.frombuffer(array("I", [*ids, END_ID]), np.uint32)

    return encode


@dataclass(order=True)
class Span:
    """Some of a document's ids, ``start`` of them coming before."""

    length: int
    row: int
    start: int
    ids: np.ndarray = field(compare=False)
    total: int = field(compare=False)
    key: object = field(compare=False)

    def cut(self, at: int) -> tuple[Span, Span]:
        return (Span(at, self.row, self.start, self.ids[:at], self.total, self.key),
                Span(self.length - at, self.row, self.start + at, self.ids[at:], self.total, self.key))


def fill(window: list[Span], room: int, pool: list[Span]) -> int:
    """Move spans from the sorted ``pool`` into ``window``; the room left is 0 unless the pool ran out."""
    while room and pool:
        at = bisect_right(pool, room, key=lambda s: s.length)
        if at:
            span = pool.pop(at - 1)
        else:
            span, rest = pool.pop(0).cut(room)
            insort(pool, rest)
        window.append(span)
        room -= span.length
    return room


def pack_spans(spans: list[Span], contexts: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Span]]], list[Span]]:
    """Full ``(context, window)`` pairs, and the spans left over (none if ``last``)."""
    longest, windows, pool = contexts[0], [], []
    for span in spans:
        while span.length >= longest:
            whole, span = span.cut(longest)
            windows.append((longest, [whole]))
        if span.length:
            pool.append(span)
    pool.sort()
    while pool:
        window = [pool.pop()]
        context = min(c for c in contexts if c >= window[0].length)
        room = fill(window, context - window[0].length, pool)
        if not room:
            windows.append((context, window))
        elif not last:
            return windows, window
        else:
            used = context - room
            for power in (1 << b for b in reversed(range(used.bit_length())) if used >> b & 1):
                part: list[Span] = []
                while (need := power - sum(s.length for s in part)):
                    head = window.pop(0)
                    if head.length > need:
                        head, rest = head.cut(need)
                        window.insert(0, rest)
                    part.append(head)
                windows.append((power, part))
    return windows, []


def step_groups(windows: list[tuple[int, list[Span]]], step_tokens: int) -> list[tuple[int, int, list[Span]]]:
    """``(group, context, window)``: windows of one size dealt by falling attention work, to and fro."""
    out, first = [], 0
    for context in sorted({c for c, _ in windows}, reverse=True):
        same = sorted((w for c, w in windows if c == context), key=lambda w: -sum(s.length**2 for s in w))
        groups = -(-len(same) * context // step_tokens)
        for i, window in enumerate(same):
            turn, place = divmod(i, groups)
            out.append((first + (groups - 1 - place if turn % 2 else place), context, window))
        first += groups
    return out


def pack_documents(
    docs: DataFrame, file: bytes, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS
) -> DataFrame:
    """One row per piece: where it comes from in its document and where it lies in its sequence.

    ``file`` is the content of a tokenizer file (``byte_bpe``).  Each document's ids end with ``END_ID``; a null text
    has only that one.  Columns: ``doc_id`` as given, ``start`` and ``length``
    in the document's ids, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``, ``context`` (the sequence's
    full size) and ``step_id``.  Other columns of ``docs`` play no part.
    """
    contexts = tuple(sorted(contexts, reverse=True))
    key_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {key_type.simpleString()}, {SCHEMA}"

    def rows(windows, sequence: int, step: int, key: pa.DataType) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(9)]
        for number, (group, context, window) in enumerate(step_groups(windows, step_tokens)):
            offset = 0
            for s in window:
                for column, value in zip(columns, (s.key, s.start, s.length, s.ids.astype("<u4").tobytes(), s.total, sequence + number, offset, context, step + group)):
                    column.append(value)
                offset += s.length
        kinds = [key, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(file)
        sequence = step = TaskContext.get().partitionId() << 33
        left: list[Span] = []
        row, key = 0, None
        for batch in batches:
            key = batch.column(0).type
            for at, n in slices(batch.column(1), 4 << 20):
                for doc, text in zip(batch.column(0).slice(at, n).to_pylist(), batch.column(1).slice(at, n).to_pylist()):
                    ids = encode(text or "")
                    left.append(Span(len(ids), row, 0, ids, len(ids), doc))
                    row += 1
                windows, left = pack_spans(left, contexts, last=False)
                if windows:
                    yield rows(windows, sequence, step, key)
                sequence, step = sequence + len(windows), step + len(windows)
        if left:
            yield rows(pack_spans(left, contexts, last=True)[0], sequence, step, key)

    return docs.select("doc_id", F.col("text")).mapInArrow(pack, schema)
