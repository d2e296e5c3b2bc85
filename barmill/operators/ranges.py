"""Date range planning for price service requests. All ranges are inclusive on both ends."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import (
    LOOKBACK_DAYS,
    backfill_start,
    fetch_end_date,
    month_key,
)
from barmill.hot_keys import number_rows
from barmill.sources.price_service import CALL_INTERVAL_SECONDS


def get_high_water_marks(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest stored date as ``last_stored``."""
    return bars.groupBy("ticker").agg(
        F.max("ohlc_date").cast("date").alias("last_stored")
    )


def is_due() -> Column:
    """Return whether a row's date range is non-empty."""
    return F.col("start_date") <= F.col("end_date")


def plan_incremental_ranges(
    tickers: DataFrame,
    bars: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the date range after each ticker's high-water mark. The range may be empty.

    Tickers without history get the full lookback window. Weekends and holidays are not skipped.
    """
    today = F.lit(run_date)
    start = F.coalesce(
        F.date_add("last_stored", 1), backfill_start(today, lookback_days)
    )
    return tickers.join(get_high_water_marks(bars), "ticker", "left").select(
        "ticker",
        "last_stored",
        start.alias("start_date"),
        fetch_end_date(today).alias("end_date"),
    )


def plan_period_ranges(tickers: DataFrame, start: date, end: date) -> DataFrame:
    """Assign the same date range to every ticker."""
    return tickers.select(
        "ticker", F.lit(start).alias("start_date"), F.lit(end).alias("end_date")
    )


def count_months(start: date, end: date) -> int:
    """Count the calendar months that a period overlaps."""
    return (end.year - start.year) * 12 + end.month - start.month + 1


def split_ranges_by_month(ranges: DataFrame) -> DataFrame:
    """Split each row's range into calendar months, clipping the first and last to the range.

    Adds ``month_key`` and preserves all other columns. Empty ranges produce no rows.
    """
    months = F.sequence(
        F.trunc("start_date", "month"), "end_date", F.expr("INTERVAL 1 MONTH")
    )
    return (
        ranges.withColumn("month", F.explode(F.when(is_due(), months)))
        .withColumns(
            {
                "start_date": F.greatest("month", "start_date"),
                "end_date": F.least(F.last_day("month"), "end_date"),
                "month_key": month_key(F.col("month")),
            }
        )
        .drop("month")
    )


def is_month_range_of(start: date, end: date) -> Column:
    """Return whether a row's range is one :func:`split_ranges_by_month` produces for the period."""
    month = F.trunc("start_date", "month")
    return (
        is_due()
        & (F.col("start_date") == F.greatest(month, F.lit(start)))
        & (F.col("end_date") == F.least(F.last_day(month), F.lit(end)))
    )


def build_request_grid(
    tickers: DataFrame,
    start: date,
    end: date,
    interval_seconds: float = CALL_INTERVAL_SECONDS,
) -> DataFrame:
    """Build a backfill's monthly requests with call order and elapsed hours at the rate limit."""
    month_no = (
        (F.year("start_date") - start.year) * 12
        + F.month("start_date")
        - start.month
        + 1
    )
    call_no = F.col("position") * count_months(start, end) + month_no
    return split_ranges_by_month(
        number_rows(plan_period_ranges(tickers, start, end), ["ticker"])
    ).select(
        "ticker",
        "month_key",
        "start_date",
        "end_date",
        call_no.alias("call_no"),
        (call_no * interval_seconds / 3600).alias("hours_elapsed"),
    )
