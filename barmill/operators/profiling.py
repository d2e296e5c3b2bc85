"""Descriptive statistics for staged files, the bar table and the ticker universe."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import finite_or_null, nan_to_null
from barmill.functions.times import bar_day, month_key, year_key
from barmill.hot_keys import (
    skew_filter_join,
    number_rows,
    aggregate_for_skew_join,
    top_n_per_group,
)
from barmill.operators.history import get_current_bars
from barmill.schemas import BAR_KEY, PRICE_COLUMNS, VALUE_COLUMNS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
VOLUME_QUANTILES = {
    "volume_p25": 0.25,
    "volume_p50": 0.5,
    "volume_p75": 0.75,
    "volume_p99": 0.99,
}
# Files up to this many rows are sorted in memory by one task; larger ones use a distributed sort.
MAX_IN_MEMORY_ROWS = 200_000

# 2**14 hashes per sketch give a standard error below 1%.
_SKETCH_LOG_SIZE = 14
# The rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def control_total_aggregates() -> list[Column]:
    """Return control total aggregates: row count, first and last dates, and sum of close prices."""
    return [
        F.count("*").alias("n_rows"),
        F.min(bar_day()).alias("first_date"),
        F.max(bar_day()).alias("last_date"),
        F.sum("close_price").alias("close_sum"),
    ]


def profile_files(df: DataFrame) -> DataFrame:
    """Return each staged file's row count, first ticker, and date, price and volume ranges."""
    prices = [nan_to_null(F.col(name)) for name in PRICE_COLUMNS]
    volume = nan_to_null(F.col("trading_volume"))
    return df.groupBy("file_key").agg(
        F.count("*").alias("n_rows"),
        F.min_by("ticker", "row_no").alias("first_ticker"),
        F.min(bar_day()).alias("min_date"),
        F.max(bar_day()).alias("max_date"),
        F.min(F.least(*prices)).alias("min_price"),
        F.max(F.greatest(*prices)).alias("max_price"),
        F.min(volume).alias("min_volume"),
        F.max(volume).alias("max_volume"),
    )


def preview_rows(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of each staged file."""
    return top_n_per_group(df, ["file_key"], ["row_no"], limit, "place").drop("place")


def _summary_aggregates(value: Column) -> list[Column]:
    return [
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return lower + (upper - lower) * (position - F.floor(position))


def _describe_small_files(df: DataFrame) -> DataFrame:
    def summarize_column(name: str) -> Column:
        sorted_values = F.sort_array(F.collect_list(name)).alias("ordered")
        return F.struct(
            F.lit(name).alias("column_name"),
            *_summary_aggregates(F.col(name)),
            sorted_values,
        )

    def quantile(q: float) -> Column:
        position = (F.col("n_values") - 1) * q
        lower, upper = (
            F.get("ordered", round_fn(position).cast("int"))
            for round_fn in (F.floor, F.ceil)
        )
        return _interpolate(lower, upper, position)

    return (
        df.groupBy("file_key")
        .agg(F.array(*map(summarize_column, VALUE_COLUMNS)).alias("summaries"))
        .select("file_key", F.inline("summaries"))
        .withColumns({name: quantile(q) for name, q in QUARTILES.items()})
        .drop("ordered")
    )


def _describe_large_files(df: DataFrame) -> DataFrame:
    group_cols = ["file_key", "column_name"]
    values = df.unpivot(
        ["file_key", "row_no"], list(VALUE_COLUMNS), "column_name", "value"
    )
    # Rank nulls separately instead of dropping them, so an all-null column still gets an output row.
    ranked = number_rows(
        values.withColumn("skipped", F.isnull("value")),
        ["value", "row_no"],
        [*group_cols, "skipped"],
    )

    def quantile(q: float) -> Column:
        position = (F.col("group_size") - 1) * q
        lower, upper = (
            F.max(F.when(F.col("position") == round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return _interpolate(lower, upper, (F.count("value") - 1) * q)

    quartiles = (quantile(q).alias(name) for name, q in QUARTILES.items())
    return ranked.groupBy(*group_cols).agg(
        *_summary_aggregates(F.col("value")), *quartiles
    )


def describe_files(
    df: DataFrame, in_memory_rows: int = MAX_IN_MEMORY_ROWS
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each file's finite values."""
    df = df.withColumns({name: finite_or_null(F.col(name)) for name in VALUE_COLUMNS})
    row_counts = aggregate_for_skew_join(df, ["file_key"], F.count("*").alias("n_rows"))
    large_files = row_counts.filter(F.col("n_rows") > in_memory_rows)
    if large_files.isEmpty():
        stats = _describe_small_files(df)
    else:
        small_file_stats = _describe_small_files(
            skew_filter_join(df, large_files, "file_key", "anti")
        )
        large_file_stats = _describe_large_files(
            skew_filter_join(df, large_files, "file_key")
        )
        stats = small_file_stats.unionByName(large_file_stats)
    stat_cols = [
        "n_values",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return stats.select("file_key", "column_name", *stat_cols)


def get_ticker_date_ranges(bars: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``first_date`` and ``last_date`` for each stored ticker."""
    return bars.groupBy("ticker").agg(
        F.count("*").alias("n_rows"),
        F.min("ohlc_date").cast("date").alias("first_date"),
        F.max("ohlc_date").cast("date").alias("last_date"),
    )


def _table_total_aggregates() -> list[Column]:
    return [
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total_rows"),
        F.count("*").alias("unique_tickers"),
        F.min("first_date").alias("min_date"),
        F.max("last_date").alias("max_date"),
    ]


def compute_table_totals(bars: DataFrame) -> DataFrame:
    """Return one row with the table's row count, distinct ticker count and date range."""
    return get_ticker_date_ranges(bars).agg(*_table_total_aggregates())


def table_stats(bars: DataFrame, limit: int = 5) -> DataFrame:
    """Return row counts for the first ``limit`` tickers by name, with table totals on each row.

    Both union branches reuse the same per-ticker aggregate, so the table is scanned once.
    """
    ticker_stats = get_ticker_date_ranges(bars)
    totals = ticker_stats.agg(F.struct(*_table_total_aggregates()).alias("totals"))
    first_tickers = (
        ticker_stats.orderBy("ticker")
        .limit(limit)
        .select(F.struct(*ticker_stats.columns).alias("span"))
    )
    return (
        first_tickers.unionByName(totals, allowMissingColumns=True)
        .agg(
            F.sort_array(F.collect_list("span")).alias("spans"),
            F.max("totals").alias("totals"),
        )
        .select(F.inline("spans"), "totals")
        .select("ticker", F.col("n_rows").alias("row_count"), "totals.*")
    )


def approx_table_stats(bars: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct tickers and bars per month, year and ``all``.

    Only the monthly theta sketches are built from rows; the rollups are unions of those sketches.
    """

    def build_sketch(*columns: str) -> Column:
        return F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_LOG_SIZE)

    def estimate_distinct(name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(
            name
        )

    monthly = bars.groupBy(F.trunc(bar_day(), "month").alias("month")).agg(
        F.count("*").alias("n_rows"),
        build_sketch("ticker").alias("approx_tickers"),
        build_sketch(*BAR_KEY).alias("approx_bars"),
    )
    periods = F.array(month_key(F.col("month")), year_key(F.col("month")), F.lit("all"))
    return (
        monthly.withColumn("period_key", F.explode(periods))
        .groupBy("period_key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct("approx_tickers"),
            estimate_distinct("approx_bars"),
        )
    )


def approx_sector_quantiles(companies: DataFrame, bars: DataFrame) -> DataFrame:
    """Estimate the quartiles and 99th percentile of daily volume per sector and month."""
    sectors = companies.select(F.col("ticker_symbol").alias("ticker"), "sector")
    probabilities = list(VOLUME_QUANTILES.values())
    return (
        bars.join(sectors, "ticker")
        .groupBy("sector", F.trunc(bar_day(), "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(
                "trading_volume", probabilities, _QUANTILE_ACCURACY
            ).alias("volumes"),
        )
        .select(
            "sector",
            month_key(F.col("month")).alias("month_key"),
            "n_rows",
            *(
                F.col("volumes")[i].alias(name)
                for i, name in enumerate(VOLUME_QUANTILES)
            ),
        )
    )


def compute_range_volume_profile(bars: DataFrame) -> DataFrame:
    """Compute each ticker's average daily price range and volume, deduplicated by date."""
    daily_range = (F.col("high_price") - F.col("low_price")).cast("double")
    return (
        get_current_bars(bars)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(daily_range).alias("avg_range"),
            F.avg("trading_volume").alias("avg_volume"),
        )
    )


def count_tickers_per_sector(
    companies: DataFrame, sector_col: str = "sector"
) -> DataFrame:
    """Count tickers per sector and rank the sectors by descending count.

    The unpartitioned window only processes one row per sector.
    """
    rank_window = Window.orderBy(F.desc("ticker_count"), F.asc_nulls_last("sector"))
    return (
        companies.groupBy(F.col(sector_col).alias("sector"))
        .agg(F.count("*").alias("ticker_count"))
        .withColumn("sector_rank", F.row_number().over(rank_window))
    )
