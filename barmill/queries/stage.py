"""Queries that inspect a stage's object listing, files and rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions import file_names
from barmill.functions.numbers import zero_if_null
from barmill.operators import manifest, profiling
from barmill.operators.stage_checks import PASSED
from barmill.plans.screening import scan_stage
from barmill.plans.upgrade import migrate_stage_schema
from barmill.plans.verification import check_files, verify_stage
from barmill.queries.defaults import NOW
from barmill.sources.datasets import read_table, read_tables
from barmill.sources.parquet_files import RANGE_COLUMNS
from barmill.sources.stage import BlobStage
from barmill.sources.universe import universe
from barmill.workspace import new_scratch_path, repartition_small_scan


def _read_raw_stage(spark: SparkSession, data_dir: str) -> BlobStage:
    return BlobStage(repartition_small_scan(read_table(spark, data_dir, "raw_files")))


def stage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ticker, layout and period from each staged object's name."""
    return manifest.parse_file_names(read_table(spark, data_dir, "stage_objects"))


def stage_inventory(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Count staged files, bytes, uploads in the last day and current-month files per ticker."""
    return manifest.inventory(read_table(spark, data_dir, "stage_objects"), now)


def recent_files(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the staged objects modified within the last day."""
    return read_table(spark, data_dir, "stage_objects").filter(manifest.is_recent(now))


def current_period_files(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List keys the freshness check counts as current, flagging those whose period matches."""
    file_key = F.col("file_key")
    return (
        read_table(spark, data_dir, "stage_objects")
        .filter(file_names.contains_year_and_month(file_key, now))
        .select(
            file_key,
            file_names.period_matches_month(file_key, now).alias("names_month"),
        )
    )


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly backfill's progress and time remaining."""
    listing, companies = read_tables(spark, data_dir, "stage_objects", "companies")
    return manifest.estimate_backfill_progress(listing, universe(companies))


def sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check the first, middle and last staged files, returning row counts and date ranges."""
    listing, rows = read_tables(spark, data_dir, "stage_objects", "staged_bars")
    sampled_files = manifest.select_spot_check_files(listing)
    profiles = profiling.profile_files(
        rows.join(F.broadcast(sampled_files), "file_key", "left_semi")
    )
    return sampled_files.join(profiles, "file_key", "left").select(
        "file_key",
        "list_position",
        "size_bytes",
        zero_if_null("n_rows"),
        "min_date",
        "max_date",
    )


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged file: row count, ticker, and date, price and volume ranges."""
    return profiling.profile_files(read_table(spark, data_dir, "staged_bars"))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each staged file."""
    return profiling.preview_rows(read_table(spark, data_dir, "staged_bars"))


def examine_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles of each file's prices and volume."""
    return profiling.describe_files(read_table(spark, data_dir, "staged_bars"))


def staged_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged files with differing schemas, matching columns by case-sensitive name."""
    return scan_stage(
        _read_raw_stage(spark, data_dir), new_scratch_path(spark, "reports")
    )


def schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate staged files from any schema version to the current one, and return their rows."""
    return migrate_stage_schema(
        _read_raw_stage(spark, data_dir), new_scratch_path(spark, "upgraded")
    ).rows


def file_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged file is readable and has the expected columns."""
    files = manifest.filter_parquet_objects(_read_raw_stage(spark, data_dir).listing())
    metadata_columns = (
        "size_bytes",
        "readable",
        "n_rows",
        "n_columns",
        "missing_columns",
    )
    check_results = check_files(files, new_scratch_path(spark, "reports"))
    return check_results.select(
        "file_key", *metadata_columns, "status", "strict_status"
    )


def format_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged file's format status, with the ticker and value ranges it contains."""
    files = manifest.filter_parquet_objects(_read_raw_stage(spark, data_dir).listing())
    n_rows = F.when(F.col("status") == PASSED, F.col("n_rows")).alias("n_rows")
    check_results = check_files(files, new_scratch_path(spark, "reports"))
    return check_results.select(
        "file_key", "status", n_rows, "first_ticker", *RANGE_COLUMNS
    )


def stage_verification(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return one row with the contents, format and freshness checks, status and exit code."""
    verification = verify_stage(
        _read_raw_stage(spark, data_dir), now, new_scratch_path(spark, "reports")
    )

    def status_column(check_name: str) -> Column:
        return F.lit(verification.checks[check_name]["status"]).alias(
            f"{check_name}_status"
        )

    def metric_columns(check_name: str, *metrics: str) -> list[Column]:
        return [
            F.lit(verification.checks[check_name].get(metric))
            .cast("bigint")
            .alias(metric)
            for metric in metrics
        ]

    return spark.range(1, numPartitions=1).select(
        *metric_columns("contents", "total_files", "unique_tickers"),
        status_column("contents"),
        *metric_columns("format", "files_checked", "files_passed"),
        status_column("format"),
        *metric_columns("freshness", "recent_files", "current_period_files"),
        status_column("freshness"),
        F.lit(verification.overall_status).alias("overall_status"),
        F.lit(verification.exit_code).alias("exit_code"),
    )
