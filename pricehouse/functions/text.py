"""Text cleaning expressions for names, brands, addresses and localities.

Every function takes and returns a ``Column`` and compiles to built-in Spark
SQL expressions, so cleaning runs inside whole-stage code generation with no
Python on the executors.
"""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.strip`` sees it: Java's Unicode-aware
# ``\s`` plus the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACE = rf"(?U)^{_WS}+|{_WS}+\z"
_INNER_SPACE = rf"(?U){_WS}+"


def strip_space(c: Column) -> Column:
    """Cut any Unicode white space (tabs, no-break spaces...) at both ends.

    ``trim`` only removes ASCII spaces, which leaves tabs and U+00A0 behind.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def sentence_case(c: Column) -> Column:
    """First character upper case, the rest lower case; null stays null."""
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def tidy(c: Column) -> Column:
    """White space cut at both ends, then sentence case."""
    return sentence_case(strip_space(c))


def split_space(c: Column) -> Column:
    """Split on runs of Unicode white space after cutting both ends."""
    return F.split(strip_space(c), _INNER_SPACE)


def text_before_digit(c: Column) -> Column:
    """The text before the first Unicode decimal digit (all of it when none).

    Product names usually end in their pack size; this cuts it off.
    """
    return F.regexp_extract(c, r"^(\P{Nd}*)", 1)


def _letters_with_marks() -> dict[str, str]:
    """Lower-case Latin letters that Unicode writes as an ASCII letter and marks, with that letter."""
    parts = {chr(n): unicodedata.normalize("NFD", chr(n)) for n in [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)]}
    return {c: p[0] for c, p in parts.items() if len(p) > 1 and p[0] in string.ascii_lowercase}


# Letters with a stroke or of their own have no such form.
_FOLDED = _letters_with_marks() | dict(zip("đħıłŧð", "dhiltd"))
# Letters that fold to two ASCII letters.
_LIGATURES = (("ß", "ss"), ("æ", "ae"), ("œ", "oe"), ("ø", "o"), ("þ", "th"))


def fold_accents(c: Column) -> Column:
    """Lower-case and transliterate Latin letters to ASCII (``Peñón`` -> ``penon``)."""
    out = F.translate(F.regexp_replace(F.lower(c), r"\p{M}", ""), "".join(_FOLDED), "".join(_FOLDED.values()))
    for letter, ascii_text in _LIGATURES:
        out = F.replace(out, F.lit(letter), F.lit(ascii_text))
    return out


def remove_substring(c: Column, other: Column) -> Column:
    """Delete every literal occurrence of ``other`` from ``c``; an empty ``other`` changes nothing."""
    return F.replace(c, other, F.lit(""))


def parse_number(c: Column) -> Column:
    """A decimal number as double; null for other text, also for ``nan``, ``inf``, ``5d`` and ``0x1p3``, which a cast accepts."""
    return F.when(c.rlike(r"(?i)^\s*[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?\s*$"), c.try_cast("double"))
