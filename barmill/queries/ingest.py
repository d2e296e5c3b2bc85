"""Queries that plan API requests, parse responses and stage bars."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barmill.functions.times import month_key
from barmill.operators import layouts, ranges, responses, run_logs
from barmill.operators.profiling import control_total_aggregates
from barmill.plans import weekly
from barmill.plans.fetch import fetch_responses, get_final_outcomes
from barmill.plans.ingest import Ingest, IngestRun, create_replay_feed
from barmill.plans.records import RunRecordStore
from barmill.plans.screening import validate_responses
from barmill.queries import defaults
from barmill.queries.defaults import RUN_DATE, Period
from barmill.sources.bar_table import BarTable
from barmill.sources.datasets import read_table, table_path
from barmill.sources.parquet_files import read_files
from barmill.sources.price_service import ReplayPriceService
from barmill.sources.universe import universe
from barmill.workspace import new_scratch_path, repartition_small_scan


def _read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return universe(read_table(spark, data_dir, "companies"))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "api_responses"))


def _create_temp_ingest(spark: SparkSession, data_dir: str) -> Ingest:
    scratch_dir = new_scratch_path(spark, "ingest")
    feed = create_replay_feed(read_table(spark, data_dir, "api_responses"))
    return Ingest(feed, stage=f"{scratch_dir}/stage", reports=f"{scratch_dir}/reports")


def _summarize_written_files(run: IngestRun, *extra_aggs: Column) -> DataFrame:
    rows = read_files(run.files, ["ticker", "ohlc_date", "close_price"])
    file_name = F.col("file_key").alias("file_name")
    return rows.groupBy(file_name, "ticker").agg(
        *control_total_aggregates(), *extra_aggs
    )


def _summarize_written_months(run: IngestRun) -> DataFrame:
    rows = read_files(run.files, ["ticker"])
    row_counts = rows.groupBy("file_key").agg(F.count("*").alias("rows_kept"))
    return run.months.join(row_counts, "file_key", "left").fillna({"rows_kept": 0})


def universe_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker universe in processing order."""
    return _read_tickers(spark, data_dir).orderBy("ticker")


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored date for each ticker in the table."""
    return ranges.get_high_water_marks(read_table(spark, data_dir, "daily_bars"))


def incremental_ranges(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the date range the next incremental run would request for each out-of-date ticker."""
    bars = read_table(spark, data_dir, "daily_bars")
    return ranges.plan_incremental_ranges(
        _read_tickers(spark, data_dir), bars, run_date
    ).filter(ranges.is_due())


def month_ranges(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split each ticker's incremental range by calendar month to keep catch-up requests small."""
    months = ranges.split_ranges_by_month(incremental_ranges(spark, data_dir, run_date))
    return months.select("ticker", "month_key", "start_date", "end_date")


def request_grid(
    spark: SparkSession, data_dir: str, period: Period = defaults.TWO_YEAR_BACKFILL
) -> DataFrame:
    """List a monthly backfill's requests in call order, with the wait time under the rate limit."""
    return ranges.build_request_grid(_read_tickers(spark, data_dir), *period)


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reissue every recorded request, with retries, against the replay price service."""
    recorded_responses = read_table(spark, data_dir, "api_responses")
    calls = fetch_responses(
        recorded_responses,
        ReplayPriceService(recorded_responses),
        new_scratch_path(spark, "landing"),
    )
    return get_final_outcomes(calls)


def response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed response and report whether it was accepted or why it failed."""
    validated = validate_responses(
        _read_responses(spark, data_dir), new_scratch_path(spark, "reports")
    )
    return validated.select("response_id", "ticker", "outcome", "n_results")


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from all accepted responses, cast to the staging types."""
    return responses.normalize_bars(
        responses.get_accepted_responses(_read_responses(spark, data_dir))
    )


def month_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in each monthly response that fall within the requested month."""
    return responses.count_bars_in_requested_month(_read_responses(spark, data_dir))


def bars_in_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return what the next run would stage: the latest landed bar per ticker and pending date."""
    due_ranges = incremental_ranges(spark, data_dir, run_date)
    return responses.get_latest_bars_in_ranges(
        _read_responses(spark, data_dir), due_ranges
    ).drop("bar_no")


def monthly_buckets(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Dry-run the incremental ingest and list the files it would write, with their date ranges."""
    files = layouts.summarize_planned_files(
        bars_in_range(spark, data_dir, run_date), layouts.DATE_RANGED
    )
    month = month_key(F.col("period_start")).alias("month_key")
    return files.select(
        "ticker", month, "file_name", "n_rows", "first_date", "last_date"
    )


def yearly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stored rows by ticker and year, with the name of the corresponding yearly file."""
    files = layouts.summarize_planned_files(
        read_table(spark, data_dir, "daily_bars"), layouts.YEARLY
    )
    year = F.year("period_start").alias("bar_year")
    return files.select(
        "ticker", year, "file_name", "n_rows", "first_date", "last_date"
    )


def incremental_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the weekly job, staging each ticker's new bars as date-ranged files."""
    bars = read_table(spark, data_dir, "daily_bars")
    run = _create_temp_ingest(spark, data_dir).increment(
        _read_tickers(spark, data_dir), bars, run_date
    )
    return _summarize_written_files(run)


def scheduled_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the weekly job with run logging, then parse per-ticker steps and the run report."""
    record_store = RunRecordStore(
        spark, new_scratch_path(spark, "records"), "companies"
    )
    ingest = replace(_create_temp_ingest(spark, data_dir), records=record_store)
    ingest.increment(
        _read_tickers(spark, data_dir),
        read_table(spark, data_dir, "daily_bars"),
        run_date,
    )
    runs = record_store.table("ingest_runs")
    logs = record_store.table("run_logs")
    # The store holds a single run, so there is only one report row to broadcast.
    report = F.broadcast(run_logs.success_reports(runs, logs))
    steps = run_logs.parse_incremental_steps(logs)
    report_columns = (
        "total_tickers",
        "successful_tickers",
        "failed_tickers",
        "success_rate",
        "date_range",
    )
    return steps.join(report, "run_id").select(*steps.columns[1:], *report_columns)


def backfill_yearly_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the full lookback window as one staged file per ticker and year."""
    run = _create_temp_ingest(spark, data_dir).backfill_years(
        _read_tickers(spark, data_dir), run_date
    )
    return _summarize_written_files(run)


def backfill_monthly_files(
    spark: SparkSession, data_dir: str, period: Period = defaults.MONTHLY_BACKFILL
) -> DataFrame:
    """Backfill a period as one staged directory per ticker, with one file per month."""
    run = _create_temp_ingest(spark, data_dir).backfill_months(
        _read_tickers(spark, data_dir), *period
    )
    return _summarize_written_files(run)


def backfill_per_ticker_files(
    spark: SparkSession, data_dir: str, period: Period = defaults.TWO_YEAR_BACKFILL
) -> DataFrame:
    """Combine each ticker's monthly responses into a single file sorted by date."""
    run = _create_temp_ingest(spark, data_dir).backfill_months(
        _read_tickers(spark, data_dir), *period, layouts.per_ticker(*period)
    )
    return _summarize_written_files(run, F.count_distinct("ohlc_date").alias("n_days"))


def backfill_month_filtered(
    spark: SparkSession, data_dir: str, period: Period = defaults.ONE_YEAR_BACKFILL
) -> DataFrame:
    """Stage flat monthly files, dropping out-of-month bars, and flag tickers with every month."""
    run = _create_temp_ingest(spark, data_dir).backfill_whole_months(
        _read_tickers(spark, data_dir), *period
    )
    has_file = F.col("rows_kept") > 0
    return _summarize_written_months(run).select(
        "ticker",
        "month_key",
        "rows_fetched",
        "rows_kept",
        F.when(has_file, F.col("file_key")).alias("file_name"),
        F.bool_and(has_file).over(Window.partitionBy("ticker")).alias("ticker_ok"),
    )


def backfill_resume(
    spark: SparkSession, data_dir: str, period: Period = defaults.MONTHLY_BACKFILL
) -> DataFrame:
    """Resume a monthly backfill, skipping files that are already staged."""
    run = _create_temp_ingest(spark, data_dir).backfill_whole_months(
        _read_tickers(spark, data_dir),
        *period,
        nested=True,
        already_staged=read_table(spark, data_dir, "stage_objects"),
    )
    is_present = F.col("present")
    is_written = F.col("rows_kept") > 0
    return (
        _summarize_written_months(run)
        .groupBy("ticker")
        .agg(
            F.count_if(is_present).alias("months_present"),
            F.count_if(is_written).alias("months_written"),
            F.count_if(~is_present & ~is_written).alias("months_open"),
            F.sum("rows_kept").alias("rows_written"),
        )
    )


def ingest_then_verify(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the incremental ingest, verify the stage, and return the overall status and exit code."""
    result = weekly.ingest_then_verify(
        _create_temp_ingest(spark, data_dir),
        _read_tickers(spark, data_dir),
        read_table(spark, data_dir, "daily_bars"),
        run_date,
    )
    summary = vars(result.run.summary) if result.run else {}
    verification = result.verification
    counts = {
        **{
            name: summary.get(name)
            for name in ("tickers_analysed", "tickers_due", "tickers_succeeded")
        },
        "total_files": verification.checks["contents"].get("total_files"),
        "total_rows": verification.checks["format"].get("total_rows"),
    }
    return spark.range(1, numPartitions=1).select(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        F.lit(verification.overall_status).alias("overall_status"),
        F.lit(verification.exit_code).alias("exit_code"),
    )


def ingest_load_cycle(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage and load new bars, and return each ticker's high-water mark before and after."""
    tickers = _read_tickers(spark, data_dir)
    bars_path = table_path(data_dir, "daily_bars")
    table = BarTable.clone(spark, new_scratch_path(spark, "table"), bars_path)
    _, load_result = weekly.ingest_and_load(
        _create_temp_ingest(spark, data_dir), tickers, table, run_date
    )
    is_new = F.col("load_id") == load_result.load_id
    bar_date = F.col("ohlc_date")
    watermarks = (
        table.bars()
        .groupBy("ticker")
        .agg(
            F.max(F.when(~is_new, bar_date)).cast("date").alias("old_mark"),
            F.max(bar_date).cast("date").alias("new_mark"),
            F.count_if(is_new).alias("rows_added"),
        )
    )
    return tickers.join(watermarks, "ticker", "left").fillna({"rows_added": 0})
