"""Stage data quality checks. Each returns one row with ``check_name``, ``status`` and metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.file_names import contains_year_and_month, ticker_from_key
from barmill.operators.manifest import is_recent
from barmill.schemas import PRICE_COLUMNS, STAGED_FILE_SCHEMA
from barmill.sources.parquet_files import RANGE_COLUMNS, range_aggregations

PASSED = "PASSED"
WARNING = "WARNING"
PARTIAL = "PARTIAL"
FAILED = "FAILED"
EXIT_CODES = {PASSED: 0, WARNING: 1, FAILED: 2}


def add_format_status(inspected_files: DataFrame) -> DataFrame:
    """Add the missing columns and two validation statuses to each inspected file.

    ``status`` requires a readable, non-empty file with the four price columns. ``strict_status``
    also requires all eight columns. Column names are case-sensitive. A file that fails ``status``
    has an error message and null ranges.
    """
    missing_cols = F.array_except(F.lit(STAGED_FILE_SCHEMA.names), "column_names")
    price_cols = F.lit([name.upper() for name in PRICE_COLUMNS])
    is_valid = (F.col("n_rows") > 0) & ~F.arrays_overlap(missing_cols, price_cols)
    error = F.when(F.col("n_rows") == 0, "No rows").when(
        ~is_valid, "A price column is missing"
    )
    return inspected_files.withColumns(
        {
            **{
                name: F.when(is_valid, F.col(name))
                for name in ("first_ticker", *RANGE_COLUMNS)
            },
            "error": F.coalesce("error", error),
            "readable": F.isnull("error"),
            "n_columns": F.array_size("column_names"),
            "missing_columns": missing_cols,
            "status": F.when(is_valid, PASSED).otherwise(FAILED),
            "strict_status": F.when(
                is_valid & (F.size(missing_cols) == 0), PASSED
            ).otherwise(FAILED),
        }
    )


def _check_result_columns(name: str, status: Column) -> list[Column]:
    return [F.lit(name).alias("check_name"), status.alias("status")]


def get_staged_tickers(listing: DataFrame) -> DataFrame:
    """Return the distinct tickers parsed from staged file names."""
    return (
        listing.select(ticker_from_key(F.col("file_key")).alias("ticker"))
        .dropna()
        .distinct()
    )


def check_contents(listing: DataFrame) -> DataFrame:
    """Count objects and tickers. An empty stage is only a warning, since it may have been purged."""
    return listing.agg(
        *_check_result_columns(
            "contents", F.when(F.count("*") > 0, PASSED).otherwise(WARNING)
        ),
        F.count("*").alias("total_files"),
        F.count_distinct(ticker_from_key(F.col("file_key"))).alias("unique_tickers"),
    )


def check_format(file_statuses: DataFrame, listing: DataFrame) -> DataFrame:
    """Pass if all checked files passed, and report their ranges. An empty stage is a warning."""
    passed_count = F.count_if(F.col("status") == PASSED)
    stats = file_statuses.agg(
        F.count("*").alias("files_checked"),
        passed_count.alias("files_passed"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total_rows"),
        *(agg_expr.alias(name) for name, agg_expr in range_aggregations().items()),
    )
    status = (
        F.when(listing.agg(F.count("*")).scalar() == 0, WARNING)
        .when(F.col("files_passed") == F.col("files_checked"), PASSED)
        .otherwise(PARTIAL)
    )
    return stats.select(*_check_result_columns("format", status), "*")


def check_freshness(listing: DataFrame, now: datetime) -> DataFrame:
    """Pass if any object was modified within the last day."""
    recent_count = F.count_if(is_recent(now))
    return listing.agg(
        *_check_result_columns(
            "freshness", F.when(recent_count > 0, PASSED).otherwise(WARNING)
        ),
        recent_count.alias("recent_files"),
        F.count_if(contains_year_and_month(F.col("file_key"), now)).alias(
            "current_period_files"
        ),
    )


def aggregate_check_status(checks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate check results into one row with the most severe ``status``.

    ``PARTIAL`` counts as ``FAILED``. Any ``extra_aggs`` are added to the row as further columns.
    """
    status = F.col("status")
    warned = F.count_if(status == WARNING)
    failed = F.count("*") - F.count_if(status.isin(PASSED, WARNING))

    def select_by_severity(
        on_failure: object, on_warning: object, on_pass: object
    ) -> Column:
        return (
            F.when(failed > 0, on_failure)
            .when(warned > 0, on_warning)
            .otherwise(on_pass)
        )

    statuses = FAILED, WARNING, PASSED
    return checks.agg(
        F.count_if(status == PASSED).alias("checks_passed"),
        warned.alias("checks_warned"),
        failed.alias("checks_failed"),
        select_by_severity(*statuses).alias("overall_status"),
        select_by_severity(*(EXIT_CODES[name] for name in statuses)).alias("exit_code"),
        *extra_aggs,
    )
