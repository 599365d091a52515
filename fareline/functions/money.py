"""Monetary amounts are stored as doubles but summed as integer cents, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

from fareline.functions.numbers import exact_sum

# Values of this magnitude or greater are treated as meter faults rather than real amounts.
AMOUNT_LIMIT = 1e16


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    Returns null for null, NaN and magnitudes at or above :data:`AMOUNT_LIMIT`. Typical amounts use double arithmetic;
    only very large values and those close to half a cent fall back to a decimal cast.
    """
    scaled = amount * 100
    rounded = rint(scaled)
    return when(
        (F.abs(amount) < 1e9) & (F.abs(scaled - rounded) < 0.49), rounded.cast("long")
    ).when(
        F.abs(amount) < AMOUNT_LIMIT, (amount.cast("decimal(18,2)") * 100).cast("long")
    )


def to_amount(cents: Column) -> Column:
    """Convert an exact sum of cents to the nearest double amount."""
    return (cents / 100).cast("double")


def revenue_cents() -> Column:
    """Sum ``total_amount`` exactly in cents, including refunds. Returns null for a group with no amounts."""
    return exact_sum(to_cents(col("total_amount")))


def revenue() -> Column:
    """Return :func:`revenue_cents` converted to an amount."""
    return to_amount(revenue_cents())
