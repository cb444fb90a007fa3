"""Numeric parsing, rounding and formatting expressions.

Spark's ``round`` on a double rounds half away from zero on the value's
shortest decimal form (it goes through ``Double.toString``), which is the
rounding every summary uses.  Spark runs in ANSI mode, so every cast that may
fail on dirty data is a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadflow.functions.text import strip_unicode

# A plain or exponent decimal: optional sign; digits with an optional
# fraction, or a point and digits; optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_null(col: Column) -> Column:
    """NaN and infinities become NULL."""
    return F.when(is_finite(col), col)


def parse_decimal(text: Column) -> Column:
    """Text that is a decimal number once edge white space is stripped, as a double.

    Anything else, including '', 'abc', '1,234', 'NaN', 'inf', '12d' and any
    result that overflows to infinity, gives NULL.
    """
    stripped = strip_unicode(text)
    value = stripped.try_cast("double")
    return F.when(stripped.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def whole_or_null(col: Column) -> Column:
    """A double that is a whole number, as bigint; otherwise NULL."""
    return F.when(is_finite(col) & (col == F.floor(col)), col.try_cast("bigint"))


def round_to_long(col: Column) -> Column:
    """Round half away from zero to a bigint; NaN, infinities and overflow give NULL."""
    return F.when(is_finite(col), F.round(col, 0).try_cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def plain_decimal(col: Column) -> Column:
    """A double as plain decimal text with the fewest digits that read back to it.

    ``cast(double as string)`` yields nearly always the shortest digits, but in
    scientific notation below 1e-3 and from 1e7 up (``1.0E-5``).  This moves the
    point instead, drops a trailing ``.0`` and never writes an exponent:
    0.00001, 51.5, 123, -0.298117.  NULL, NaN and infinities give NULL.
    The input is evaluated once.
    """
    return _let(col, _plain_decimal)


def _let(value: Column, body) -> Column:
    return F.element_at(F.transform(F.array(value), body), 1)


def _plain_decimal(col: Column) -> Column:
    def from_text(s: Column) -> Column:
        sign = F.when(F.substring(s, 1, 1) == "-", F.lit("-")).otherwise(F.lit(""))
        unsigned = F.regexp_replace(s, r"^-", "")
        mantissa = F.regexp_extract(unsigned, r"^([0-9.]+)E", 1)
        exponent = F.regexp_extract(unsigned, r"E(-?[0-9]+)$", 1).try_cast("int")
        digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"(?<=.)0+$", "")

        def place(d: Column, e: Column) -> Column:
            ndig = F.length(d)
            point = e + F.lit(1)
            big = F.when(ndig <= point, F.concat(d, F.repeat(F.lit("0"), point - ndig))).otherwise(
                F.concat(d.substr(F.lit(1), point), F.lit("."), d.substr(point + 1, F.lit(1 << 20)))
            )
            small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
            return F.concat(sign, F.when(e >= 0, big).otherwise(small))

        scientific = _let(
            F.struct(digits.alias("d"), exponent.alias("e")), lambda de: place(de["d"], de["e"])
        )
        plain = F.regexp_replace(s, r"\.0$", "")
        return F.when(F.instr(s, "E") > 0, scientific).otherwise(plain)

    return F.when(is_finite(col), _let(_shortest_text(col), from_text))


def _shortest_text(col: Column) -> Column:
    """A double as text; 16 digits replace the usual form's 17 where they read back to the same number.

    Java 17 writes some numbers, such as 2^-24, with one digit more than they need.
    """
    rounded = F.replace(F.upper(F.format_string("%.15e", col)), F.lit("E+"), F.lit("E"))
    usual = col.cast("string")
    return F.when((F.length(usual) >= 17) & (rounded.try_cast("double") == col), rounded).otherwise(usual)
