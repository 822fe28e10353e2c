"""Lenient typing of the text leaves of a volume record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import ustrip

# Wide enough to hold any value that can survive the range checks below
# without rounding the text twice.
_EXACT = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Exact decimal value of text that is a finite decimal number.

    Exponents are allowed ('1e9'); 'NaN', 'NA', '', 'unknown' and anything
    else give null.  Values of 10^20 or more give null too; no stored field
    can hold them.
    """
    text = ustrip(_col(c))
    plain = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    # Surplus digits are cut, not rounded, so that later rounding sees the true value.
    cut = F.regexp_replace(text, r"^([^.eE]*\.[0-9]{18})[0-9]+", "$1")
    return F.when(plain & text.rlike("[eE]"), _without_exponent(text).try_cast(_EXACT)) \
        .when(plain, cut.try_cast(_EXACT))


def _without_exponent(text: Column) -> Column:
    """'-49.5e-1' as '-0.495E1': all digits behind the point, so that surplus ones
    can be cut where the exponent puts them."""
    parts = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\z"
    sign, whole, fraction, exponent = (F.regexp_extract(text, parts, i) for i in range(1, 5))
    point = F.length(whole) + exponent.try_cast("int")
    return F.when(point + 18 <= 0, F.lit("0")).otherwise(
        F.concat(sign, F.lit("0."), F.left(F.concat(whole, fraction), point + 18), F.lit("E"), point.cast("string")))


def to_count(c) -> Column:
    """Whole count, rounded half up; null outside the int range."""
    return F.round(parse_number(c), 0).try_cast("int")


def to_amount(c) -> Column:
    """Amount rounded half up to cents; null when it reaches 10^8."""
    return F.round(parse_number(c), 2).try_cast("decimal(10,2)")


def to_flag(c) -> Column:
    """True only for 'true' in any case; anything else, null included, is false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))
