"""Numeric parsing and arithmetic expressions that return null instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nanvl,
    pmod,
    regexp_replace,
    translate,
    try_divide,
    try_subtract,
    when,
)

from tabseries.frames import ColumnOrName, as_column

_PLAIN_CHARACTERS = "0123456789.+-"
_SCIENTIFIC_CHARACTERS = _PLAIN_CHARACTERS + "eE "

# Formatting characters in amounts such as "50,000+" and "$2.99".
AMOUNT_FORMAT_CHARACTERS = "+,$"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    # Infinity minus itself is NaN. Unlike a CASE, this form lets Spark evaluate `value` once.
    return nanvl(value + (value - value), lit(None))


def parse_plain_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional sign and decimal point as a double; return null otherwise."""
    return _parse_double(text, _PLAIN_CHARACTERS)


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Return whether the text is a plain decimal. Faster than a cast on mostly non-numeric data."""
    return as_column(text).rlike(r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z")


def parse_scientific_decimal(text: ColumnOrName) -> Column:
    """Parse like `parse_plain_decimal`, but also allow an exponent and surrounding spaces."""
    return _parse_double(text, _SCIENTIFIC_CHARACTERS)


def _parse_double(text: ColumnOrName, allowed_chars: str) -> Column:
    # A plain cast also accepts "NaN", "1d" and hexadecimals. A character allowlist rejects those
    # and leaves syntax validation to the cast, which is much cheaper than using a regex.
    text = as_column(text)
    is_allowed = (text != "") & (btrim(text, lit(allowed_chars)) == "")
    return finite_or_null(when(is_allowed, text).try_cast("double"))


def parse_exact_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse text as a decimal type, rounding HALF_UP; return null if invalid or on overflow."""
    # Clamp exponents like -99999999, where rounding would stall a task for minutes only to yield 0.
    clamped = regexp_replace(text, r"[eE]-0*[1-9]\d{3,}", "e-999")
    return clamped.try_cast(data_type)


def parse_formatted_amount(
    text: ColumnOrName, format_chars: str = AMOUNT_FORMAT_CHARACTERS
) -> Column:
    """Remove all `format_chars` from the text and parse the result as a plain decimal."""
    return parse_plain_decimal(translate(text, format_chars, ""))


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return `new / old - 1`, or null if `old` is zero."""
    return try_divide(new, old) - 1


def floor_to_multiple(value: ColumnOrName, width: int) -> Column:
    """Round down to a multiple of `width`, e.g. 1987 becomes 1980 for a width of 10."""
    return try_subtract(value, pmod(value, lit(width)))
