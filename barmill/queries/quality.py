"""Data quality checks on bar values, coverage and consistency with the source."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.analytics.anomalies import score_staged_bars
from barmill.analytics.prices import clean_bars
from barmill.operators import (
    bar_checks,
    coverage,
    reconciliation,
    scorecard,
    stage_checks,
)
from barmill.plans import screening
from barmill.queries.defaults import LAST_TRADING_DAY, NOW
from barmill.sources.datasets import read_table, read_tables
from barmill.sources.universe import universe
from barmill.workspace import new_scratch_path, repartition_small_scan


def quality_verdict(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the result of each check on the main stage and the table, with the overall status."""
    stage_inputs = read_tables(spark, data_dir, "stage_objects", "staged_bars")
    table_inputs = read_tables(
        spark, data_dir, "daily_bars", "trading_days", "load_runs", "load_results"
    )
    checks = scorecard.build_stage_scorecard(*stage_inputs, now).union(
        scorecard.build_table_scorecard(*table_inputs)
    )
    summary = stage_checks.aggregate_check_status(
        checks, F.collect_list(F.struct("*")).alias("checks")
    )
    return summary.select(F.inline("checks"), "overall_status", "exit_code")


def check_bar_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged bars that violate the missing-value, price or volume rules."""
    rows = read_table(spark, data_dir, "staged_bars")
    return screening.check_bar_rules(rows, new_scratch_path(spark, "reports"))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each valid staged bar from its ticker's stored history."""
    bars, staged_bars = read_tables(spark, data_dir, "daily_bars", "staged_bars")
    return score_staged_bars(clean_bars(bars), staged_bars)


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files with overlapping dates and report where their values conflict."""
    return bar_checks.find_overlapping_files(read_table(spark, data_dir, "staged_bars"))


def check_price_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored closes and volumes that are outliers relative to the ticker's recent history."""
    return bar_checks.find_price_volume_outliers(
        read_table(spark, data_dir, "daily_bars")
    )


def check_date_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing trading days for each ticker."""
    bars, calendar = read_tables(spark, data_dir, "daily_bars", "trading_days")
    return coverage.check_date_continuity(bars, calendar)


def ticker_freshness(
    spark: SparkSession, data_dir: str, through: date = LAST_TRADING_DAY
) -> DataFrame:
    """Report each ticker's stored date range, lag in trading days and universe membership."""
    bars, calendar = read_tables(spark, data_dir, "daily_bars", "trading_days")
    tickers = universe(read_table(spark, data_dir, "companies"))
    return coverage.compute_ticker_freshness(tickers, bars, calendar, through)


def expected_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each desk's ticker list with the universe and report missing tickers."""
    ticker_lists, companies = read_tables(spark, data_dir, "ticker_lists", "companies")
    return coverage.check_expected_tickers(ticker_lists, universe(companies))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored closes with the latest API responses."""
    responses, bars = read_tables(spark, data_dir, "api_responses", "daily_bars")
    return reconciliation.source_reconciliation(repartition_small_scan(responses), bars)


def restated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that need their history reloaded because the source restated their prices."""
    responses, bars = read_tables(spark, data_dir, "api_responses", "daily_bars")
    return reconciliation.find_restated_history(repartition_small_scan(responses), bars)


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that the price service published late."""
    return reconciliation.late_bars(
        repartition_small_scan(read_table(spark, data_dir, "api_responses"))
    )
