"""Lenient numeric parsing and exact arithmetic on 64-bit integers.

Parsing follows Python's number syntax. Spark's casts differ (they accept ``1d`` and ``0x1p3`` but not ``1_000``), so
input is validated with regular expressions.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftright,
    split,
    when,
)

_WHITESPACE_PATTERN = r"[ \t\x0B\f\r]*+"
_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
_INTEGER_PATTERN = (
    rf"\A(?:\d+|{_WHITESPACE_PATTERN}[+-]?{_DIGITS_PATTERN}{_WHITESPACE_PATTERN})\z"
)
_FLOAT_PATTERN = rf"{_WHITESPACE_PATTERN}[+-]?(?i:{_DECIMAL_PATTERN}|inf(?:inity)?|nan){_WHITESPACE_PATTERN}"

# Characters found in typical trip lines. Text containing only these can be cast to double without sanitizing.
_FAST_PATH_LINE_PATTERN = r'\A[-0123456789.,: "NTY]*\z'

_LIMB_BITS = 21


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null. ``" 7 "`` parses as 7; ``1.0`` and empty strings give null."""
    return when(text.rlike(_INTEGER_PATTERN), replace(text, lit("_")).try_cast("long"))


def sanitize_float_fields(line: Column, fields: Column) -> Column:
    """Sanitize the ``fields`` of ``line`` for :func:`to_float`.

    Typical lines take a fast path with a single regex check, which is much cheaper than one per field. In other lines,
    non-numeric fields are blanked and the rest are stripped of what the cast rejects: underscores and a NaN's sign.
    """
    numbers_only = regexp_replace(
        array_join(fields, "\n"), rf"(?md)^(?!{_FLOAT_PATTERN}$).+", ""
    )
    sanitized = split(regexp_replace(numbers_only, "_|[+-](?=[nN])", ""), "\n")
    return when(line.rlike(_FAST_PATH_LINE_PATTERN), fields).otherwise(sanitized)


def to_float(sanitized: Column) -> Column:
    """Parse a :func:`sanitize_float_fields` field as the nearest double, or null. Accepts ``.50``, ``1e3``, ``-nan``."""
    return when(sanitized != "", sanitized.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` between ``low`` and ``high``. Null maps to ``low`` and NaN to ``high``."""
    return least(greatest(value, lit(low)), lit(high))


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers into a ``decimal(38,0)``, or return null if there are no values.

    A decimal accumulator allocates on every row, and a single 64-bit one can overflow. Three 21-bit limbs are summed
    as machine integers instead, which is safe for up to four trillion rows per group.
    """
    base = 1 << _LIMB_BITS
    high = F.sum(shiftright(value, 2 * _LIMB_BITS))
    middle = F.sum(shiftright(value, _LIMB_BITS).bitwiseAND(base - 1))
    low = F.sum(value.bitwiseAND(base - 1))
    return (high.cast("decimal(38,0)") * base + middle) * base + low
