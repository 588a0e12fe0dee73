"""Expressions that repair and interpret identifiers and file names.

Product codes arrive as 13-digit EANs, short internal codes or chain listings
``company-banner-EAN``; spreadsheets and CSV readers damage them (``1663.0``,
lost leading zeros).  Store ids are ``company-banner-branch`` and are damaged
into dates by spreadsheets.  Weekly files carry their week in their name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "Sin dato"
"""Marker that replaces a store id damaged beyond repair."""

EAN_LENGTH = 13


def strip_float_suffix(c: Column) -> Column:
    """Undo a code read as a float by deleting every ``.0`` in it.

    The rule is deliberately unconditional: ``12.05`` becomes ``125``.
    """
    return F.replace(c, F.lit(".0"), F.lit(""))


def zero_pad(c: Column, width: int = EAN_LENGTH) -> Column:
    """Restore leading zeros up to ``width``; longer codes are never cut."""
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def repair_product_code(c: Column) -> Column:
    """Float suffixes removed, then zero-padded to 13 characters."""
    return zero_pad(strip_float_suffix(c))


def mask_date_like(c: Column, marker: str = NO_DATA) -> Column:
    """Replace store ids that a spreadsheet turned into dates (``... 00:00:00``)."""
    return F.when(c.contains("00:00:00"), F.lit(marker)).otherwise(c)


def has_second_word(c: Column) -> Column:
    """True when the text holds a non-space, white space, then a non-space."""
    return c.rlike(r"(?U)\S\s+\S")


def mask_multi_token(c: Column, marker: str = NO_DATA) -> Column:
    """Draft rule: replace any store id that holds a second word."""
    return F.when(has_second_word(c), F.lit(marker)).otherwise(c)


def extract_ean(c: Column) -> Column:
    """A 13-character id is its own EAN; otherwise the third ``-`` token, or null."""
    return F.when(F.length(c) == EAN_LENGTH, c).otherwise(F.get(F.split(c, "-"), 2))


def chain_from_store_id(c: Column) -> Column:
    """``N-M`` of a store id ``N-M-B`` made of three ASCII digit runs; null otherwise."""
    return F.nullif(F.regexp_extract(c, r"^([0-9]+-[0-9]+)-[0-9]+\z", 1), F.lit(""))


def week_from_filename(c: Column) -> Column:
    """Third ``_`` token of a file name up to its first dot (not checked as a date)."""
    return F.substring_index(F.get(F.split(c, "_"), 2), ".", 1)


def week_from_sheet(c: Column) -> Column:
    """Second ``_`` token of a sheet name ``precios_YYYYMMDD_YYYYMMDD``."""
    return F.get(F.split(c, "_"), 1)


def week_of_row(file_name: Column, sheet: Column) -> Column:
    """Week of a price line: its sheet's week inside a workbook, else its file's week."""
    return F.when(sheet.isNotNull(), week_from_sheet(sheet)).otherwise(week_from_filename(file_name))


def format_from_filename(c: Column) -> Column:
    """Lower-cased text after the last dot; null when the name has no dot."""
    return F.when(c.contains("."), F.lower(F.substring_index(c, ".", -1)))


_EIGHT_DIGITS = r"(?<![0-9])[0-9]{8}(?![0-9])"


def eight_digit_runs(c: Column) -> Column:
    """Every run of exactly eight digits, in order."""
    return F.regexp_extract_all(c, F.lit(_EIGHT_DIGITS), 0)


def week_for_sheet(file_name: Column, sheet: Column) -> Column:
    """First eight-digit run found both in the sheet name and in the file name."""
    return F.get(F.array_intersect(eight_digit_runs(sheet), eight_digit_runs(file_name)), 0)


def last_week_in_name(c: Column) -> Column:
    """Date of the last eight-digit run of a file name (a two-week file's second week)."""
    return F.to_date(F.element_at(F.nullif(eight_digit_runs(c), F.array()), -1), "yyyyMMdd")
