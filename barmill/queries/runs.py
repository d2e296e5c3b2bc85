"""Reports on past ingest runs, built from their API calls and logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.operators import call_audits, lineage, run_logs, run_outcomes
from barmill.sources.datasets import read_table, read_tables
from barmill.workspace import repartition_small_scan


def run_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into timestamped records, preserving stack traces and masking API keys."""
    return run_logs.parse_log_records(read_table(spark, data_dir, "run_logs"))


def running_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's progress by ticker, with the estimated time remaining."""
    return run_logs.running_eta(read_table(spark, data_dir, "run_logs"))


def scheduled_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, success rate, date range and duration for each successful run."""
    return run_logs.success_reports(
        *read_tables(spark, data_dir, "ingest_runs", "run_logs")
    )


def failed_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run that crashed or was killed, with the tail of its log."""
    return run_logs.failure_reports(
        *read_tables(spark, data_dir, "ingest_runs", "run_logs")
    )


def ticker_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome per run and ticker: success or the failure reason."""
    return run_outcomes.ticker_outcomes(
        *read_tables(spark, data_dir, "api_responses", "run_logs")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's due, succeeded and failed tickers, files and overall status."""
    runs = read_table(spark, data_dir, "ingest_runs")
    return run_outcomes.summarize_runs(runs, ticker_outcomes(spark, data_dir))


def failure_streaks(
    spark: SparkSession, data_dir: str, job_name: str = "incremental"
) -> DataFrame:
    """Find tickers with no data in consecutive runs, such as delisted or mistyped symbols."""
    responses, runs = read_tables(spark, data_dir, "api_responses", "ingest_runs")
    job_runs = runs.filter(F.col("job_name") == job_name)
    return run_outcomes.failure_streaks(repartition_small_scan(responses), job_runs)


def upload_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each uploaded file to its load, or report it as pending, overwritten or missing."""
    tables = read_tables(
        spark, data_dir, "run_logs", "load_runs", "load_results", "stage_objects"
    )
    return lineage.upload_lineage(*tables)


def run_fetch_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's allowed date range and the API calls that fell outside it."""
    return call_audits.audit_fetch_windows(
        *read_tables(spark, data_dir, "ingest_runs", "api_responses")
    )


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run stayed within the API rate limit."""
    return call_audits.rate_limit_audit(read_table(spark, data_dir, "api_responses"))
