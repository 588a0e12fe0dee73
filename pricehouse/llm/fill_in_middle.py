"""Fill-in-the-middle examples: cut each text into prefix, middle and suffix, and put the middle last.

Cuts fall between units (lines or words).  The bytes of a batch of texts are
put in four classes and indexed by a wavelet matrix, which counts the bytes
of any class before any place from two bit vectors.  Such counts add up to
the number of units and of characters between two places; bisection on them
finds the place where a given number of units ends.  All texts of a batch are
cut at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.llm.words import slices, text_bytes

# Classes of UTF-8 bytes.
OTHER, CONTINUATION, SPACE, LINE_BREAK = range(4)
#: The classes that end a unit; a text's last unit may lack one.
UNITS = {"line": (LINE_BREAK,), "word": (SPACE, LINE_BREAK)}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[0x80:0xC0] = CONTINUATION
_CLASS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = SPACE
_CLASS[0x0A] = LINE_BREAK


class BitVector:
    """Bits in 64-bit words, with the number of ones before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each of ``ends``."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Ranks of two-bit symbols: a vector of high bits, and one of low bits with the symbols sorted by high bit."""

    def __init__(self, symbols: np.ndarray):
        high = symbols >> 1
        self.high, self.low = BitVector(high), BitVector(np.concatenate([symbols[high == 0], symbols[high == 1]]) & 1)
        self.zeros = len(symbols) - int(self.high.ones(np.array([len(symbols)]))[0])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``ends``."""
        ones = self.high.ones(ends)
        start, place = (self.zeros, self.zeros + ones) if symbol >> 1 else (0, ends - ones)
        ones = self.low.ones(place) - self.low.ones(np.array([start]))
        return ones if symbol & 1 else place - start - ones


def cut_texts(data: np.ndarray, bounds: np.ndarray, draws: list[np.ndarray], unit: str) -> tuple[np.ndarray, ...]:
    """Units of each text, and the characters before its first and between its two cuts.

    ``data`` and ``bounds`` are as from ``text_bytes``.  With ``n`` units, the
    cuts follow ``draw % (n + 1)`` of them for each of the two ``draws``.
    """
    index = WaveletMatrix(_CLASS[data])
    starts, stops = bounds[:-1], bounds[1:]

    def ended(places: np.ndarray) -> np.ndarray:
        return sum(index.rank(c, places) for c in UNITS[unit])

    before = ended(starts)
    whole = ended(stops) - before
    open_end = (stops > starts) & ~np.isin(_CLASS[data[np.maximum(stops, 1) - 1]], UNITS[unit]) if len(data) else np.zeros(len(starts), bool)
    n = whole + open_end
    places = []
    for draw in draws:
        wanted = draw % (n + 1)
        low, high = starts.copy(), np.where(wanted > whole, stops, starts)
        inside = (wanted > 0) & (wanted <= whole)
        high[inside] = stops[inside]
        low[wanted > whole] = stops[wanted > whole]
        while (low < high).any():
            middle = (low + high) >> 1
            reached = ended(middle) - before >= wanted
            high = np.where(reached, middle, high)
            low = np.where(reached, low, np.minimum(middle + 1, high))
        places.append(low)

    def characters(some: np.ndarray, others: np.ndarray) -> np.ndarray:
        return others - some - index.rank(CONTINUATION, others) + index.rank(CONTINUATION, some)

    first, second = np.minimum(*places), np.maximum(*places)
    return n, characters(starts, first), characters(first, second)


def cuts(text: Column, first: Column, second: Column, unit: str) -> Column:
    """``cut_texts`` as a column: ``units``, ``prefix_chars`` and ``middle_chars``."""

    @F.arrow_udf("units long, prefix_chars long, middle_chars long")
    def cut(texts: pa.Array, some: pa.Array, others: pa.Array) -> pa.Array:
        parts = [
            cut_texts(*text_bytes(texts.slice(at, n)), [d.slice(at, n).to_numpy(zero_copy_only=False) for d in (some, others)], unit)
            for at, n in slices(texts)
        ]
        columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)] or [pa.array([], pa.int64())] * 3
        return pa.StructArray.from_arrays(columns, ["units", "prefix_chars", "middle_chars"])

    return cut(text, first, second)


def fill_in_middle(
    docs: DataFrame, unit: str = "line", seed: int = 7, percent: int = 100, suffix_first_percent: int = 50
) -> DataFrame:
    """``docs`` with a struct ``fim``: ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    The SHA-256 of the seed and ``doc_id`` decides everything, so reruns agree:
    where the cuts fall, whether a text is changed at all (``percent``), and
    whether the suffix comes first (form ``spm``) or the prefix (``psm``).
    Empty texts, and those that hold one of the markers, stay as they are
    (``plain``, with null lengths).  A null text counts as empty, a null
    ``doc_id`` as empty text.  Rows with equal ids get equal draws.  An input
    column called ``fim`` is replaced; others are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = docs.withColumn("fim", cuts(text, draws[0], draws[1], unit))

    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    before, inside = F.col("fim.prefix_chars").cast("int"), F.col("fim.middle_chars").cast("int")
    prefix, middle = F.substring(text, F.lit(1), before), F.substring(text, before + 1, inside)
    suffix = F.substring(text, before + inside + 1, F.length(text))
    output = (
        F.when(form == "plain", text)
        .when(form == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    changed = form != "plain"
    return cut.withColumn(
        "fim",
        F.struct(
            F.col("fim.units").alias("units"),
            form.alias("form"),
            F.when(changed, F.col("fim.prefix_chars")).alias("prefix_chars"),
            F.when(changed, F.col("fim.middle_chars")).alias("middle_chars"),
            output.alias("output"),
        ),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that an ``output`` of this ``form`` was made from; only the three markers are searched."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
