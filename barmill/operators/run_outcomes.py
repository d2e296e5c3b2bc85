"""Derive run outcomes from API calls and written files rather than from exit codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.log_lines import STAGED_LABEL, UPLOAD_ERROR_LABEL
from barmill.functions.numbers import percent
from barmill.functions.times import since_epoch
from barmill.hot_keys import forward_fill
from barmill.operators.responses import HTTP_OK, OK, classify_responses

# Log markers for successful and failed file writes. Each is followed by "<ticker>: <file key>".
_FILE_EVENTS = {
    "files_written": f" - {STAGED_LABEL}",
    "files_failed": f" - {UPLOAD_ERROR_LABEL}",
}


def _count_file_events(logs: DataFrame) -> DataFrame:
    line = F.col("line_text")

    def parse_event(kind: str, marker: str) -> Column:
        pattern = rf"(?s){marker}([^ :]+): (.*)"
        ticker, file_key = (F.regexp_extract(line, pattern, group) for group in (1, 2))
        fields = (
            F.lit(kind).alias("kind"),
            ticker.alias("ticker"),
            file_key.alias("file_key"),
        )
        return F.when(line.contains(marker), F.struct(*fields))

    events = F.array(
        *(parse_event(kind, marker) for kind, marker in _FILE_EVENTS.items())
    )
    return (
        logs.select("run_id", F.inline(events))
        .filter(F.col("ticker") != "")
        .distinct()
        .groupBy("run_id", "ticker")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in _FILE_EVENTS))
    )


def ticker_outcomes(responses: DataFrame, logs: DataFrame) -> DataFrame:
    """Classify each run's requested tickers: ``upload_error``, ``ok``, ``call_error`` or ``empty``."""
    call_counts = responses.groupBy("run_id", "ticker").agg(
        F.count("*").alias("n_calls"),
        F.count_if(~F.col("http_status").eqNullSafe(HTTP_OK)).alias("failed_calls"),
    )
    outcome = (
        F.when(F.col("files_failed") > 0, "upload_error")
        .when(F.col("files_written") > 0, OK)
        .when(F.col("failed_calls") > 0, "call_error")
        .otherwise("empty")
    )
    return (
        call_counts.join(_count_file_events(logs), ["run_id", "ticker"], "left")
        .fillna(0, list(_FILE_EVENTS))
        .withColumn("outcome", outcome)
    )


def run_status(due: Column, succeeded: Column) -> Column:
    """Return ``idle`` if nothing was due, else ``all``, ``partial`` or ``none`` by success count."""
    return (
        F.when(due == 0, "idle")
        .when(succeeded == due, "all")
        .when(succeeded > 0, "partial")
        .otherwise("none")
    )


def summarize_runs(runs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate ticker outcomes per run and list the failed tickers."""
    is_ok = F.col("outcome") == OK
    totals = outcomes.groupBy("run_id").agg(
        F.count("*").alias("tickers_due"),
        F.count_if(is_ok).alias("tickers_succeeded"),
        F.sum("files_written").alias("files_written"),
        F.sort_array(F.collect_list(F.when(~is_ok, F.col("ticker")))).alias(
            "failed_tickers"
        ),
    )
    count_cols = ["tickers_due", "tickers_succeeded", "files_written"]
    due = F.col("tickers_due")
    succeeded = F.col("tickers_succeeded")
    return (
        runs.join(totals, "run_id", "left")
        .fillna(0, count_cols)
        .select(
            "run_id",
            *count_cols,
            percent(succeeded, due).alias("success_rate"),
            F.coalesce("failed_tickers", F.array()).alias("failed_tickers"),
            run_status(due, succeeded).alias("status"),
        )
    )


def failure_streaks(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the longest and current failure streaks of tickers with no data in at least one run.

    Each successful run is grouped with the consecutive failures after it. The group key, ``spell``,
    identifies that successful run.
    """
    attempts = (
        classify_responses(responses)
        .groupBy("ticker", "run_id")
        .agg(F.bool_or(F.col("outcome") == OK).alias("good"))
        .join(runs.select("run_id", "started_at"), "run_id")
    )
    keyed_attempts = forward_fill(
        attempts,
        group="ticker",
        block=since_epoch("minutes", F.col("started_at")),
        order=["started_at", "run_id"],
        value=F.when(F.col("good"), F.struct("started_at", "run_id")),
        name="spell",
    )
    streaks = keyed_attempts.groupBy("ticker", "spell").agg(
        F.count("*").alias("runs"), F.count_if(~F.col("good")).alias("streak")
    )
    latest = F.max(F.struct("spell", "streak"))
    return (
        streaks.groupBy("ticker")
        .agg(
            F.sum("runs").alias("n_runs"),
            F.sum("streak").alias("failed_runs"),
            F.max("streak").alias("longest_streak"),
            latest["streak"].alias("current_streak"),
            latest["spell"]["started_at"].alias("last_good_at"),
        )
        .filter(F.col("failed_runs") > 0)
    )
