"""Metadata derived from a stage listing, without reading file contents."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions import file_names
from barmill.functions.numbers import percent
from barmill.functions.times import rough_duration, wall_time_literal
from barmill.hot_keys import number_rows

RECENT_WINDOW = timedelta(hours=24)
# A 730-day lookback spans three calendar years, and each ticker takes about 15 seconds.
YEARLY_FILES_PER_TICKER = 3
SECONDS_PER_TICKER = 15


def filter_parquet_objects(listing: DataFrame) -> DataFrame:
    """Return the objects whose keys identify them as Parquet files."""
    return listing.filter(file_names.is_parquet(F.col("file_key")))


def is_recent(now: datetime, within: timedelta = RECENT_WINDOW) -> Column:
    """Return whether an object was modified strictly after ``now - within``."""
    return F.col("last_modified") > wall_time_literal(now - within)


def parse_file_names(listing: DataFrame) -> DataFrame:
    """Parse the ticker, layout and period from each object's file name.

    Unrecognized names and invalid periods get the layout ``other`` and null dates.
    """
    file_key = F.col("file_key")
    parsed = listing.withColumn(
        "text", file_names.extract_period_text(file_key)
    ).withColumn("period", file_names.parse_period(F.col("text")))
    period = F.when(
        F.col("period.period_start") <= F.col("period.period_end"), F.col("period")
    )
    return parsed.select(
        "file_key",
        "size_bytes",
        file_names.ticker_from_key(file_key).alias("ticker"),
        F.coalesce(period["layout"], F.lit("other")).alias("layout"),
        period["period_start"].alias("period_start"),
        period["period_end"].alias("period_end"),
    )


def inventory(listing: DataFrame, now: datetime) -> DataFrame:
    """Return each ticker's file counts (total, empty, recent, current), bytes and newest key."""
    file_key = F.col("file_key")
    return (
        listing.withColumn("ticker", file_names.ticker_from_key(file_key))
        .dropna(subset="ticker")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
            F.count_if(is_recent(now)).alias("recent_files"),
            F.count_if(file_names.period_matches_month(file_key, now)).alias(
                "current_period_files"
            ),
            F.max(F.struct("last_modified", "file_key"))["file_key"].alias(
                "newest_key"
            ),
        )
    )


def select_spot_check_files(listing: DataFrame) -> DataFrame:
    """Return the first, middle and last staged files in key order, with their ``list_position``."""
    files = filter_parquet_objects(listing)
    file_count = F.col("group_size")
    sampled_keys = (
        number_rows(files.select("file_key"), ["file_key"])
        .filter(
            F.col("position").isin(F.lit(0), F.floor(file_count / 2), file_count - 1)
        )
        .select("file_key", F.col("position").alias("list_position"))
    )
    # Safe to broadcast: the sample has at most three rows.
    return files.join(F.broadcast(sampled_keys), "file_key")


def count_yearly_files_per_ticker(listing: DataFrame) -> DataFrame:
    """Count each ticker's yearly files as ``n_files``, deduplicating names across folders."""
    base_name = file_names.base_name(F.col("file_key"))
    return (
        listing.select(base_name.alias("name"))
        .filter(F.col("name").rlike(r"_\d{4}\.parquet\z"))
        .distinct()
        .groupBy(
            F.left("name", F.length("name") - len("_YYYY.parquet")).alias("ticker")
        )
        .agg(F.count("*").alias("n_files"))
    )


def estimate_backfill_progress(
    listing: DataFrame, tickers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return one row with a yearly backfill's progress and estimated time remaining.

    Tickers are fetched alphabetically, so the last ones by name are the most recently fetched.
    """
    counts = tickers.join(count_yearly_files_per_ticker(listing), "ticker", "left")
    sorted_counts = F.sort_array(F.collect_list(F.struct("ticker", "n_files")))
    latest_tickers = (
        counts.dropna(subset="n_files")
        .orderBy(F.desc("ticker"))
        .limit(limit)
        .agg(
            F.transform(
                sorted_counts,
                lambda row: F.concat_ws(":", row["ticker"], row["n_files"]),
            )
        )
    )
    totals = counts.agg(
        F.coalesce(F.sum("n_files"), F.lit(0)).alias("files_present"),
        F.count("n_files").alias("tickers_present"),
        F.count("*").alias("tickers_expected"),
    )
    files_expected = F.col("tickers_expected") * YEARLY_FILES_PER_TICKER
    seconds_left = (
        F.col("tickers_expected") - F.col("tickers_present")
    ) * SECONDS_PER_TICKER
    return totals.select(
        "*",
        files_expected.alias("files_expected"),
        percent(F.col("files_present"), files_expected).alias("percent_done"),
        seconds_left.alias("seconds_left"),
        rough_duration(seconds_left).alias("time_left"),
        latest_tickers.scalar().alias("latest_tickers"),
    )
