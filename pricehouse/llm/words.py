"""Words of Arrow text columns as 64-bit hashes, computed by numpy on the raw UTF-8 bytes.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Its hash
is the sum of one random number per byte, times a power of an odd base for
the byte's place in the word, modulo 2**64, followed by a bit mixer.  The sums of
all words of a batch come from one ``np.add.reduceat``, so no Python string is
made per word.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; bounds the memory of a call whatever the texts' lengths.
WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64)
    values[_SPACE] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for every place in two windows."""
    def run(step: int) -> np.ndarray:
        factors = np.full(2 * WINDOW, step, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and the ``len + 1`` row boundaries in them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row boundary the number of words before it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    row_starts = bounds[:-1][bounds[:-1] < len(data)]
    first[row_starts] = word[row_starts]
    starts = np.flatnonzero(first)
    values, (powers, inverse) = _byte_values(fold_case), _powers()
    out = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), WINDOW)), len(starts)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        low, high = starts[a], starts[b] if b < len(starts) else len(data)
        places = starts[a:b] - low
        if high - low > 2 * WINDOW:  # the last word, or the space after it, is longer than a window
            last = data[starts[b - 1] : high]
            last = last[~_SPACE[last]]
            if fold_case:
                last = np.where((last >= 65) & (last <= 90), last + 32, last).astype(np.uint8)
            if len(last) > WINDOW:
                out[b - 1] = int.from_bytes(hashlib.blake2b(last.tobytes(), digest_size=8).digest(), "little")
                b, high = b - 1, starts[b - 1]
                places = places[:-1]
            high = min(high, low + 2 * WINDOW)
        if b > a:
            sums = np.add.reduceat(values[data[low:high]] * powers[: high - low], places)
            out[a:b] = mix(sums * inverse[places])
    return out, np.searchsorted(starts, bounds)


def slices(column: pa.Array, most_bytes: int = 8 << 20):
    """``(first row, rows)`` pieces of a text column of about ``most_bytes`` each, one row at least."""
    _, bounds = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield row, min(end, len(column)) - row
        row = end
