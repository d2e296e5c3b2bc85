"""Small numeric helpers. Spark sorts NaN above every number, so it must be removed explicitly."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The table stores prices with four decimal places.
TICKS_PER_UNIT = 10_000


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input yields null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, leaving infinite values unchanged."""
    return F.when(~F.isnan(value), value)


def price_ticks(price: Column) -> Column:
    """Convert a stored price to integer ticks for fast, exact arithmetic."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def zero_if_null(name: str) -> Column:
    """Replace nulls with 0, e.g. in a count or sum after an outer join. Keeps the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)
