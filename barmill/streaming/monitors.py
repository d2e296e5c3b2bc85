"""Streaming jobs that monitor price service health and job progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions import log_lines
from barmill.hot_keys import max_row_per_key
from barmill.operators.responses import HTTP_OK, HTTP_THROTTLED
from barmill.sources.versioned import PartitionSpec
from barmill.streaming.sinks import MergeOnReadTable, write_available_batches


class ApiHealthTable(MergeOnReadTable):
    """Call, throttling, error and latency metrics for each hour with at least one call."""

    schema = (
        "hour_start timestamp_ntz, n_calls bigint, throttled_calls bigint, "
        "unanswered_calls bigint, other_errors bigint, avg_elapsed_ms double, max_elapsed_ms int"
    )
    partitioning = PartitionSpec({"call_year": "year(hour_start)"}, ["hour_start"])

    def fold(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per hour. Counts only increase, so it has the most calls."""
        return max_row_per_key(df, ["hour_start"], df.columns[1:])


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Aggregate call, throttling, error and latency metrics by hour, for batch or stream input."""
    status = F.col("http_status")
    hourly_df = responses.groupBy(F.window("requested_at", "1 hour")).agg(
        F.count("*").alias("n_calls"),
        F.count_if(status == HTTP_THROTTLED).alias("throttled_calls"),
        F.count_if(status.isNull()).alias("unanswered_calls"),
        F.count_if(~status.isin(HTTP_OK, HTTP_THROTTLED)).alias("other_errors"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
    return hourly_df.select(
        F.col("window.start").alias("hour_start"), *hourly_df.columns[1:]
    )


def watch_service(responses: DataFrame, table: ApiHealthTable) -> None:
    """Update the hourly API health table from a stream of responses.

    No watermark is set because calls can arrive days late and must still be counted. The state
    stays small anyway: one row per hour, regardless of traffic.
    """
    write_available_batches(
        aggregate_hourly_health(responses),
        table,
        "service-health",
        table.upsert,
        output_mode="update",
    )


class RunProgressTable(MergeOnReadTable):
    """Merge-on-read table of each run's progress."""

    schema = (
        "run_id bigint, n_lines bigint, error_lines bigint, finished boolean, "
        "step struct<line_no: int, at: struct<ticker_no: int, ticker_total: int, ticker: string>>"
    )
    partitioning = PartitionSpec(
        {"run_bucket": "pmod(xxhash64(run_id), 64)"}, ["run_id"]
    )

    def fold(self, df: DataFrame) -> DataFrame:
        """Sum the counts per run and keep the step with the highest line number."""
        return df.groupBy("run_id").agg(
            *(F.sum(name).alias(name) for name in ("n_lines", "error_lines")),
            *(F.max(name).alias(name) for name in ("finished", "step")),
        )

    def runs(self) -> DataFrame:
        """Return each run's line and error counts, current ticker and completion status."""
        return self.rows().select(
            "run_id",
            "n_lines",
            "error_lines",
            "step.at.ticker_no",
            "step.at.ticker_total",
            F.col("step.at.ticker").alias("current_ticker"),
            "finished",
        )


def _extract_line_metrics(logs: DataFrame) -> DataFrame:
    line = F.col("line_text")
    is_error = line.contains(" - ERROR - ") | line.contains(" - CRITICAL - ")
    progress = log_lines.parse_progress(
        line, r"Processing ticker (\d+)/(\d+): ([^ ]+)\z"
    )
    return logs.withColumn("at", progress).select(
        "run_id",
        F.lit(1).cast("bigint").alias("n_lines"),
        is_error.cast("bigint").alias("error_lines"),
        line.contains(log_lines.TOTAL_LABEL).alias("finished"),
        F.when(F.isnotnull("at"), F.struct("line_no", "at")).alias("step"),
    )


def follow_runs(logs: DataFrame, table: RunProgressTable) -> None:
    """Update the run progress table from a stream of log lines, which may arrive out of order.

    More lines can always arrive for a run, so totals are stored in the table rather than in
    streaming state, which would grow without bound.
    """
    write_available_batches(
        _extract_line_metrics(logs), table, "run-progress", table.upsert
    )
