"""Statistics, time travel and maintenance queries for the bar table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators import history, profiling
from barmill.plans import maintenance
from barmill.queries.defaults import AUDIT_TIME, NOW
from barmill.sources.bar_table import MONTHLY_PARTITIONING, BarTable
from barmill.sources.datasets import read_table, read_tables, table_path
from barmill.workspace import new_scratch_path, repartition_small_scan


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the table's rows, tickers and dates, with row counts for the first five tickers."""
    return profiling.table_stats(read_table(spark, data_dir, "daily_bars"))


def approx_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of tickers and bars per month, per year and overall."""
    return profiling.approx_table_stats(read_table(spark, data_dir, "daily_bars"))


def range_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's average daily price range and volume."""
    return profiling.compute_range_volume_profile(
        read_table(spark, data_dir, "daily_bars")
    )


def sector_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the universe's tickers per sector, in descending order of count."""
    return profiling.count_tickers_per_sector(read_table(spark, data_dir, "companies"))


def approx_sector_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily volume per sector and month."""
    companies, bars = read_tables(spark, data_dir, "companies", "daily_bars")
    return profiling.approx_sector_quantiles(companies, bars)


def rows_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_TIME
) -> DataFrame:
    """Return a snapshot of the table as of the given timestamp."""
    return history.get_rows_as_of(
        *read_tables(spark, data_dir, "daily_bars", "load_runs"), moment
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, old: datetime = AUDIT_TIME, new: datetime = NOW
) -> DataFrame:
    """Return the bars that loads inserted or updated between two timestamps."""
    bars, loads = read_tables(spark, data_dir, "daily_bars", "load_runs")
    return history.snapshot_changes(bars, loads, old, new)


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the table by year and month, sort by ticker and date, and return monthly totals."""
    path = new_scratch_path(spark, "clustered")
    maintenance.write_clustered(read_table(spark, data_dir, "daily_bars"), path)
    n_rows, *totals = profiling.control_total_aggregates()
    return (
        maintenance.read_clustered(spark, path)
        .groupBy(*MONTHLY_PARTITIONING.columns)
        .agg(n_rows, F.count_distinct("ticker").alias("n_tickers"), *totals)
    )


def deduplicate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table to one row per ticker and date, flagging conflicting duplicates."""
    bars = read_table(spark, data_dir, "daily_bars")
    return maintenance.write_deduplicated(bars, new_scratch_path(spark, "deduplicated"))


def rollback_broken_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows written by incomplete loads, and count the days left without data."""
    paths = (table_path(data_dir, name) for name in ("daily_bars", "load_results"))
    table = BarTable.clone(spark, new_scratch_path(spark, "table"), *paths)
    return maintenance.rollback_incomplete_loads(
        table, read_table(spark, data_dir, "load_runs")
    )


def gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing trading days from landed responses, and report which gaps remain."""
    scratch_dir = new_scratch_path(spark, "gap-repair")
    table = BarTable.clone(
        spark, f"{scratch_dir}/table", table_path(data_dir, "daily_bars")
    )
    calendar, responses = read_tables(spark, data_dir, "trading_days", "api_responses")
    return maintenance.repair_gaps(
        table, calendar, repartition_small_scan(responses), f"{scratch_dir}/reports"
    ).gaps


def reload_restated_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the history of tickers with restated prices, and return totals for each."""
    scratch_dir = new_scratch_path(spark, "reload")
    table = BarTable.clone(
        spark, f"{scratch_dir}/table", table_path(data_dir, "daily_bars")
    )
    responses = repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    days = maintenance.reload_restated(table, responses, f"{scratch_dir}/reports").days
    day_counts = days.groupBy("ticker").agg(
        F.count_if("replaced").alias("days_replaced"),
        F.count_if(~F.col("replaced")).alias("days_open"),
    )
    totals = F.count("*").alias("n_rows"), F.sum("close_price").alias("close_sum")
    return day_counts.join(table.bars().groupBy("ticker").agg(*totals), "ticker")
