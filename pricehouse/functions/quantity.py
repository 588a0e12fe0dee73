"""Pack-size normalisation: ``1.5 lt`` -> ``1500.0 ml``.

The quantity is printed the way Python prints a float (shortest text that
reads back to the same double, ``.0`` for whole numbers, exponent only below
1e-4 or from 1e16), so normalised sizes compare equal across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricehouse.functions.text import parse_number, split_space

# Unit conversions: (unit as written, factor, normalised unit).  Case-sensitive.
UNIT_RULES = (("kg", 1000.0, "gr"), ("lt", 1000.0, "ml"), ("cc", 1.0, "ml"))


def parse_quantity(c: Column) -> Column:
    """Struct ``(qty double, unit string)`` from the first two white-space tokens.

    ``qty`` is null when the first token is not a finite number.
    """
    tokens = split_space(c)
    qty = parse_number(F.get(tokens, 0))
    qty = F.when(~F.isnan(qty) & (F.abs(qty) != F.lit(float("inf"))), qty)
    return F.struct(qty.alias("qty"), F.get(tokens, 1).alias("unit"))


def normalise_unit(qty: Column, unit: Column) -> Column:
    """Struct ``(qty, unit)`` with kg->gr and lt->ml (x1000) and cc->ml."""
    new_qty, new_unit = qty, unit
    for written, factor, target in reversed(UNIT_RULES):
        new_qty = F.when(unit == written, qty * F.lit(factor)).otherwise(new_qty)
        new_unit = F.when(unit == written, F.lit(target)).otherwise(new_unit)
    return F.struct(new_qty.alias("qty"), new_unit.alias("unit"))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and apply ``body`` to it (a one-element ``transform``)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shortest_scientific(x: Column) -> Column:
    """``d.ddde+XX`` text with the fewest significant digits that reads back to ``x``.

    Java's ``%.Ne`` rounds correctly, so the first precision whose text
    parses back to the same double is the shortest, closest one, the digits
    Python's ``repr`` prints.  (Java's own ``Double.toString`` sometimes adds
    a digit.)  Precisions are tried from the shortest, so common values stop
    after one or two attempts.
    """

    def search(v: Column) -> Column:
        out = F.format_string("%.16e", v)
        for p in range(15, -1, -1):
            candidate = F.format_string(f"%.{p}e", v)
            out = F.when(candidate.try_cast("double") == v, candidate).otherwise(out)
        return F.when(v.isNotNull(), out)

    return _let(x, search)


_SCI = r"^(-?)([0-9])(?:\.([0-9]*))?e([+-][0-9]+)$"


def _layout(sign: Column, digits: Column, exp: Column) -> Column:
    """Python's layout of ``sign``, significant ``digits`` and decimal exponent ``exp``."""
    n = F.length(digits)
    point = exp + 1  # plain notation: the decimal point sits after exp + 1 digits
    int_part = F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n))).otherwise(
        F.substr(digits, F.lit(1), point)
    )
    frac_part = F.when(point >= n, F.lit("0")).otherwise(F.substr(digits, point + 1))
    big_plain = F.concat(sign, int_part, F.lit("."), frac_part)
    small_plain = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.when(n == 1, digits).otherwise(
        F.concat(F.substring(digits, 1, 1), F.lit("."), F.substr(digits, F.lit(2)))
    )
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    scientific = F.concat(sign, mantissa, F.lit("e"), exp_text)
    return (
        F.when((exp >= 0) & (exp < 16), big_plain)
        .when((exp < 0) & (exp >= -4), small_plain)
        .otherwise(scientific)
    )


def python_float_text(x: Column) -> Column:
    """Render a finite double as Python's ``repr`` would.

    Plain digits with ``.0`` for whole numbers from 1e-4 up to 1e16,
    ``1.5e+16`` / ``1e-05`` notation outside that range.
    """

    def parts(s: Column) -> Column:
        digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", ""))
        return F.struct(
            F.regexp_extract(s, _SCI, 1).alias("sign"),
            digits.alias("digits"),
            F.regexp_extract(s, _SCI, 4).cast("int").alias("exp"),
        )

    split = _let(shortest_scientific(x), parts)
    return F.when(x.isNotNull(), _let(split, lambda r: _layout(r["sign"], r["digits"], r["exp"])))


def format_quantity(qty: Column, unit: Column) -> Column:
    """``1500.0 ml``; null when either part is null."""
    return F.concat(python_float_text(qty), F.lit(" "), unit)


def normalise_pack_size(c: Column) -> Column:
    """Raw pack size to its normalised text, or null."""
    parsed = parse_quantity(c)
    norm = normalise_unit(parsed["qty"], parsed["unit"])
    return format_quantity(norm["qty"], norm["unit"])
