"""Completeness checks for tickers and trading days missing from the table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import zero_if_null
from barmill.functions.times import bar_day
from barmill.operators.profiling import get_ticker_date_ranges


def infer_trading_calendar(bars: DataFrame) -> DataFrame:
    """Approximate an exchange calendar as every ``trade_date`` on which any ticker has a bar."""
    return bars.select(bar_day().alias("trade_date")).distinct()


def _calendar_to_array(calendar: DataFrame) -> DataFrame:
    """Collect the trading days into a sorted array. It grows by about 250 a year at any data volume."""
    return calendar.agg(F.sort_array(F.collect_set("trade_date")).alias("trading_days"))


def build_price_panel(
    closes: DataFrame, calendar: DataFrame, end_date: date
) -> DataFrame:
    """Forward-fill each ticker's close over every trading day from its first close to ``end_date``.

    Each close is exploded over the calendar days until the next one, which avoids a cross join.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("price_date")
    valid_until = F.least(
        F.date_sub(F.lead("price_date").over(ticker_window), 1), F.lit(end_date)
    )
    fill_window = Window.partitionBy("ticker", "price_date").orderBy("trade_date")
    stale_days = F.count_if(F.col("trade_date") > F.col("price_date")).over(fill_window)
    return (
        closes.withColumnRenamed("trade_date", "price_date")
        .filter(F.col("price_date") <= end_date)
        .withColumn("until", valid_until)
        .withColumn("trade_date", F.explode(F.sequence("price_date", "until")))
        .join(F.broadcast(calendar), "trade_date", "left_semi")
        .select(
            "ticker",
            "trade_date",
            "close_price",
            "price_date",
            stale_days.alias("stale_days"),
        )
    )


def find_missing_days(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the trading days with no bar between each ticker's first and last bar.

    Partial aggregation reduces rows to one set of days per ticker, bounded by the calendar size.
    """
    missing_days = F.array_except(_calendar_to_array(calendar).scalar(), "days")
    return (
        bars.groupBy("ticker")
        .agg(
            F.collect_set(bar_day()).alias("days"),
            F.min(bar_day()).alias("first_date"),
            F.max(bar_day()).alias("last_date"),
        )
        .withColumn("trade_date", F.explode(missing_days))
        .filter(F.col("trade_date").between(F.col("first_date"), F.col("last_date")))
        .select("ticker", "trade_date")
    )


def group_consecutive_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Group each ticker's days into ranges of consecutive trading days (gaps and islands)."""
    indexed_calendar = (
        _calendar_to_array(calendar)
        .select(F.posexplode("trading_days"))
        .toDF("day_no", "trade_date")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("day_no")
    return (
        days.join(F.broadcast(indexed_calendar), "trade_date")
        .withColumn("stretch", F.col("day_no") - F.row_number().over(ticker_window))
        .groupBy("ticker", "stretch")
        .agg(
            F.min("trade_date").alias("gap_start"),
            F.max("trade_date").alias("gap_end"),
            F.count("*").alias("missing_days"),
        )
        .drop("stretch")
    )


def check_date_continuity(
    bars: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Return each ticker's gaps of missing trading days. Weekends and holidays never split a gap."""
    calendar = infer_trading_calendar(bars) if calendar is None else calendar
    return group_consecutive_days(find_missing_days(bars, calendar), calendar)


def compute_ticker_freshness(
    tickers: DataFrame, bars: DataFrame, calendar: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each known ticker's stored date range and its lag behind ``as_of_date`` in trading days."""
    last_date = F.col("last_date")
    days_since = F.sequence(F.date_add(last_date, 1), F.lit(as_of_date))
    n_missed_days = F.size(
        F.array_intersect(_calendar_to_array(calendar).scalar(), days_since)
    )
    lag = (
        F.when(last_date < as_of_date, n_missed_days)
        .when(last_date >= as_of_date, 0)
        .cast("bigint")
    )
    status = (
        F.when(F.isnull("listed"), "not_in_universe")
        .when(F.isnull("last_date"), "no_data")
        .when(F.col("days_behind") == 0, "current")
        .otherwise("behind")
    )
    return (
        tickers.withColumn("listed", F.lit(True))
        .join(get_ticker_date_ranges(bars), "ticker", "full")
        .withColumn("days_behind", lag)
        .select(
            "ticker",
            zero_if_null("n_rows"),
            "first_date",
            "last_date",
            "days_behind",
            status.alias("status"),
        )
    )


def check_expected_tickers(ticker_lists: DataFrame, tickers: DataFrame) -> DataFrame:
    """For each list, count the distinct tickers found in the universe and collect the missing ones."""
    missing_ticker = F.when(F.isnull("found"), F.col("ticker"))
    return (
        ticker_lists.select("list_name", "ticker")
        .distinct()
        .join(tickers.withColumn("found", F.lit(True)), "ticker", "left")
        .groupBy("list_name")
        .agg(
            F.count("ticker").alias("n_expected"),
            F.count("found").alias("n_found"),
            F.sort_array(F.collect_list(missing_ticker)).alias("missing_tickers"),
        )
    )
