"""Number rules for raw text arguments: leading integers, page arguments, whole quantities, prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import BLANK, trim_blanks

#: A complete decimal literal, as a form field holding only a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: The leading integer of a text: optional blanks, optional sign, digits.
_LEADING_INT = rf"^{BLANK}*([+-]?[0-9]+)"
#: The leading decimal number of a text, exponent allowed.
_LEADING_DECIMAL = rf"^{BLANK}*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"

MAX_PAGE = 10000
MAX_PER_PAGE = 50


def _leading_int_text(c: Column) -> Column:
    return F.regexp_extract(F.coalesce(c, F.lit("")), _LEADING_INT, 1)


def leading_int(c: Column) -> Column:
    """The leading integer of a text as a long, or null when there is none."""
    digits = _leading_int_text(c)
    return F.when(digits != "", digits.try_cast("bigint"))


def positive_id(c: Column) -> Column:
    """A path id: the leading integer when it is at least 1, else null."""
    v = leading_int(c)
    return F.when(v >= 1, v)


def page_argument(c: Column, default: int, upper: int) -> Column:
    """A page or page-size argument: leading integer clamped to 1..upper, ``default`` when absent."""
    digits = _leading_int_text(c)
    value = digits.try_cast("double")
    clamped = F.greatest(F.lit(1.0), F.least(F.lit(float(upper)), value)).cast("int")
    return F.when(digits == "", F.lit(default)).otherwise(clamped)


def page(c: Column) -> Column:
    return page_argument(c, 1, MAX_PAGE)


def per_page(c: Column, default: int = 20) -> Column:
    return page_argument(c, default, MAX_PER_PAGE)


def form_number(c: Column) -> Column:
    """A whole-text number after trimming: blank is 0; null or non-numeric text is null."""
    t = trim_blanks(c)
    return F.when(t == "", F.lit(0.0)).when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_in_range(v: Column, lo: int, hi: int) -> Column:
    """True when the double ``v`` is a whole number in lo..hi (false for null)."""
    return F.coalesce((v == F.floor(v)) & (v >= lo) & (v <= hi), F.lit(False))


def add_quantity(c: Column) -> Column:
    """Quantity of an add command: null, blank, non-numeric or 0 becomes 1."""
    v = form_number(c)
    return F.when(v.isNull() | (v == 0), F.lit(1.0)).otherwise(v)


def leading_decimal_price(c: Column) -> Column:
    """The leading decimal number of a text rounded to cents, half away from zero; null if none or too big."""
    num = F.regexp_extract(F.coalesce(c, F.lit("")), _LEADING_DECIMAL, 1)
    exact = F.when(num != "", num.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 2)
    return F.when(F.abs(rounded) < F.lit(10_000_000_000), rounded.cast("decimal(12,2)"))
