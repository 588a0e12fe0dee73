"""Byte-level BPE in linear time: encode texts into token ids, and ids back into text.

Merging bytes pair by pair looks at a piece of text again for every merge.
This encoder goes through it once.  An Aho-Corasick automaton finds the
longest token at every place.  Tokens are laid one after another, the longest
first; one may follow another only if merging would never have joined bytes
across their border, which a table of token pairs answers.  Where no token
fits, the last one laid is taken back and replaced by its next shorter
prefix, and the dead end is marked so that it is never entered again.  The
first encoding that reaches the end is the one that merging gives.

Decoding reads every token's bytes from one array, at the places that a table
of offsets gives.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How text is split before bytes are merged; no token crosses such a border.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces, and token pairs, whose results a worker keeps.
REMEMBERED = 200_000
#: Longest piece worth keeping.
SHORT = 64
#: Ids decoded at once.
WINDOW = 1 << 18


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of a function of short texts, kept up to a number of them."""

    def __init__(self, function: Callable[[str], list[int]]):
        self.function = function

    def __missing__(self, text: str) -> tuple[int, ...]:
        found = tuple(self.function(text))
        if len(text) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = found
        return found


class Borders(dict):
    """For pairs of tokens, whether merging their bytes leaves the border between them.

    ``made`` has each token's place in the order of merges (0 for single bytes),
    ``parts`` the two tokens it is merged from, and ``joined`` the place of each
    pair's merge.  Pairs are worked out when first asked for.
    """

    def __init__(self, made: dict[int, int], parts: dict[int, tuple[int, int]], joined: dict[tuple[int, int], int]):
        self.made, self.parts, self.joined = made, parts, joined

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        known = self[pair] = self.kept(*pair)
        return known

    def kept(self, left: int, right: int) -> bool:
        """Undo the merges next to the border, the latest first.

        The two tokens then at the border stood side by side until the merge just
        undone; if their own merge comes earlier, it would have joined them.  Of
        equal merges the left one comes first.
        """
        made, until = self.made, len(self.joined) + 1
        while True:
            if self.joined.get((left, right), until) < until:
                return False
            if not made[left] and not made[right]:
                return True
            if made[left] > made[right]:
                until, left = made[left], self.parts[left][1]
            else:
                until, right = made[right] + 1, self.parts[right][0]


class BytePairs:
    """Encoder and decoder for the content of a tokenizer file with a byte-level BPE model."""

    def __init__(self, file: bytes):
        content = json.loads(file)
        letters = byte_letters()
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

        ids = {token: n for token, n in vocabulary.items() if token not in self.added}
        # Bytes are kept as text with one letter per byte, which the automaton takes.
        self.token = {n: "".join(chr(letters[c]) for c in token) for token, n in ids.items()}
        self.length = {n: len(text) for n, text in self.token.items()}
        by_text = {text: n for n, text in self.token.items()}
        self.shorter = {n: next((by_text[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in by_text), -1) for n, text in self.token.items()}

        # The order of merges: single bytes 0, the first merge 1.
        made = dict.fromkeys(ids.values(), 0)
        parts: dict[int, tuple[int, int]] = {}
        joined: dict[tuple[int, int], int] = {}
        for order, merge in enumerate(merges, 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            whole, pair = ids[left + right], (ids[left], ids[right])
            joined[pair] = order
            if whole not in parts:
                made[whole], parts[whole] = order, pair

        self.matches = ahocorasick.Automaton()
        for n, text in self.token.items():
            self.matches.add_word(text, n)
        self.matches.make_automaton()
        self.most = max(self.length.values())
        self.borders = Borders(made, parts, joined)
        self.pieces = Remembered(self.encode_piece)

        size = max([*self.token, *self.added.values()]) + 1
        raw = [b""] * size
        for n, text in self.token.items():
            raw[n] = text.encode("latin-1")
        for text, n in self.added.items():
            raw[n] = text.encode()
        self.offsets = np.cumsum([0, *map(len, raw)])
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)

    def longest(self, text: str, at: int) -> int:
        """The longest token that starts at a place."""
        return next(self.matches.iter_long(text[at : at + self.most]))[1]

    def encode_piece(self, piece: str) -> list[int]:
        text = piece.encode("utf-8", "replace").decode("latin-1")
        end = len(text)
        length, shorter, borders = self.length, self.shorter, self.borders
        # One pass finds the longest tokens laid end to end; further places are looked up when a shorter token leads there.
        longest = {last + 1 - length[token]: token for last, token in self.matches.iter_long(text)}
        laid: list[int] = []
        dead: set[int] = set()
        at, before, token = 0, -1, longest[0]
        while at < end:
            while token >= 0 and (at + length[token] in dead or before >= 0 and not borders[before, token]):
                token = shorter[token]
            if token >= 0:
                laid.append(token)
                at, before = at + length[token], token
                if at < end:
                    token = longest[at] if at in longest else self.longest(text, at)
            else:
                dead.add(at)
                token = laid.pop()
                at, before = at - length[token], laid[-1] if laid else -1
        return laid

    def encode(self, text: str) -> array:
        """The ids of a text; added tokens in it get their own ids."""
        ids = array("i")
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                ids.append(self.added[part])
            else:
                ids.extend(chain.from_iterable(map(self.pieces.__getitem__, map(itemgetter(0), PIECES.finditer(part)))))
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become U+FFFD, and ids outside the vocabulary nothing."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        out = []
        for at in range(0, len(ids), WINDOW):
            part = ids[at : at + WINDOW]
            starts = self.offsets[part]
            sizes = self.offsets[part + 1] - starts
            ends = np.cumsum(sizes)
            out.append(self.bytes[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(1)
def byte_pairs(file: bytes) -> BytePairs:
    """One encoder per Python worker."""
    return BytePairs(file)


def encode_text(text: Column | str, file: bytes) -> Column:
    """The token ids of a text column as an array, empty for a null text.

    ``file`` is the content of a tokenizer file (JSON) with a byte-level BPE model.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, ids, ends = byte_pairs(file), array("i"), [0]
        for value in texts:
            ids += tokenizer.encode(value.as_py() or "")
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))

    return encode(text)


def decode_ids(ids: Column | str, file: bytes) -> Column:
    """The text of an array of token ids, empty for a null array; see ``BytePairs.decode``."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokenizer = byte_pairs(file)
        return pa.array([tokenizer.decode(row.values.drop_null().to_numpy()) if row.is_valid else "" for row in lists], pa.string())

    return decode(ids)
