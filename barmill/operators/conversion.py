"""Cast staged bars to the table schema and validate constraints that Parquet does not enforce."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.functions.numbers import is_finite
from barmill.hot_keys import skew_filter_join, aggregate_for_skew_join
from barmill.schemas import (
    BAR_COLUMNS,
    MAX_TICKER_LENGTH,
    PRICE_COLUMNS,
    PRICE_TYPE,
    STAGED_BAR_SCHEMA,
    VALUE_COLUMNS,
)

REJECT_REASONS = ("null_value", "ticker_too_long", "not_finite", "overflow")

# The smallest magnitudes that overflow the price and volume types after rounding.
_PRICE_OVERFLOW = 99_999_999.99995
_VOLUME_OVERFLOW = 2.0**63
# A double represents every integer up to this value exactly.
_MAX_EXACT_INTEGER = 2.0**53


def cast_to_staged_types(bars: DataFrame) -> DataFrame:
    """Cast the eight bar columns to the staging schema, leaving other columns unchanged."""
    schema = StructType.fromDDL(STAGED_BAR_SCHEMA)
    return bars.withColumns(
        {name: F.col(name).cast(schema[name].dataType) for name in BAR_COLUMNS}
    )


def _fits_table_type(name: str) -> Column:
    return F.abs(name) < (
        _PRICE_OVERFLOW if name in PRICE_COLUMNS else _VOLUME_OVERFLOW
    )


def reject_reason(check_ticker: bool = True) -> Column:
    """Return the reason a staged bar is rejected, or null if it is valid."""
    return (
        F.when(reduce(or_, (F.isnull(name) for name in BAR_COLUMNS)), "null_value")
        .when(
            (F.length("ticker") > MAX_TICKER_LENGTH) & check_ticker, "ticker_too_long"
        )
        .when(
            reduce(or_, (~is_finite(F.col(name)) for name in VALUE_COLUMNS)),
            "not_finite",
        )
        .when(
            reduce(or_, (~_fits_table_type(name) for name in VALUE_COLUMNS)), "overflow"
        )
    )


def add_reject_reason(bars: DataFrame) -> DataFrame:
    """Add the ``reject_reason`` column to staged bars."""
    return bars.withColumn("reject_reason", reject_reason())


def _round_to_shortest_decimal(value: Column) -> Column:
    """Return the integer with the most trailing zeros that round-trips to the given large double."""
    as_decimal = value.try_cast("bigint").cast("decimal(20,0)")
    candidates = (F.bround(as_decimal, -n_zeros) for n_zeros in range(4, -1, -1))
    lossless_candidates = (
        F.when(candidate.cast("double") == value, candidate) for candidate in candidates
    )
    return F.coalesce(*lossless_candidates).try_cast("bigint")


def cast_to_table_types(bars: DataFrame) -> DataFrame:
    """Cast prices and volume to the table types, rounding half away from zero. Overflows become null."""
    prices = {
        name: F.when(_fits_table_type(name), F.col(name).try_cast(PRICE_TYPE))
        for name in PRICE_COLUMNS
    }
    volume = F.col("trading_volume")
    # Casting via decimal rounds the value's decimal representation, but is slow and rarely needed.
    in_exact_range = F.abs(volume) < _MAX_EXACT_INTEGER
    rounded_volume = (
        F.when(in_exact_range & (F.rint(volume) == volume), volume.cast("bigint"))
        .when(in_exact_range, volume.try_cast("decimal(19,0)").try_cast("bigint"))
        .when(_fits_table_type("trading_volume"), _round_to_shortest_decimal(volume))
    )
    return bars.withColumns({**prices, "trading_volume": rounded_volume})


def get_loadable_bars(validated: DataFrame) -> DataFrame:
    """Return the bars that passed validation, cast to the table types."""
    return cast_to_table_types(
        validated.filter(F.isnull("reject_reason")).drop("reject_reason")
    )


def get_rejected_bars(validated: DataFrame) -> DataFrame:
    """Return the bars that failed validation, with their staged values unchanged."""
    return validated.filter(F.isnotnull("reject_reason"))


def filter_fully_valid_files(staged_bars: DataFrame) -> DataFrame:
    """Keep rows from files with no rejected bars. Every load mode loads these files in full."""
    invalid_files = aggregate_for_skew_join(
        get_rejected_bars(add_reject_reason(staged_bars)),
        ["file_key"],
        F.count("*").alias("rejects"),
    )
    return skew_filter_join(staged_bars, invalid_files, "file_key", "anti")
