"""Exact numeric helpers for parsing hand-edited text and formatting numbers for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.text import trim_white_space

CELL_DECIMAL_TYPE = "decimal(38,6)"

# Sign, ASCII digits, fraction and exponent. An exponent of five or more digits can only overflow or
# underflow, both of which parse as 0, and casting it would take minutes.
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})?\z"


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Compute exact integer floor division; ``/`` casts to double and ``div`` truncates."""
    divisor = F.lit(divisor)
    return F.call_function("div", number - F.pmod(number, divisor), divisor)


def log_bucket(number: Column, steps: int) -> Column:
    """Return an order-preserving log-scale bucket, with ``steps`` buckets per power of two."""
    value = number.cast("double")
    return (F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * steps)).cast("int")


def decimal_or_zero(cell: Column) -> Column:
    """Trim and parse a decimal, returning 0 for null, malformed or out-of-range values."""
    return _parse_decimal(trim_white_space(cell))


def clean_number(cell: Column) -> Column:
    """Parse like `decimal_or_zero`, but also ignore commas and whitespace inside the number."""
    return _parse_decimal(F.regexp_replace(cell, r"[,\p{IsWhite_Space}]", ""))


def display_number(number: Column, decimals: int = 3) -> Column:
    """Format a number with comma thousands separators and no trailing decimal zeros."""
    # Round half-up first, because format_number uses half-even rounding.
    pattern = F.lit("#,##0." + "#" * decimals)
    return F.call_function("format_number", F.round(number, decimals), pattern)


def display_usd(amount: Column) -> Column:
    """Format a dollar amount, e.g. ``$1,250`` or ``$73.5``."""
    return F.concat(F.lit("$"), display_number(amount, 2))


def _parse_decimal(text: Column) -> Column:
    return coalesce_zero(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(CELL_DECIMAL_TYPE))
    )
