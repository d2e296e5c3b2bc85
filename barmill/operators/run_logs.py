"""Parse ingest run logs into structured records, progress metrics and post-run reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions import log_lines
from barmill.functions.file_names import parse_date_range_name
from barmill.functions.numbers import percent, zero_if_null
from barmill.functions.times import format_duration, elapsed
from barmill.hot_keys import skew_filter_join, forward_fill, top_n_per_group

# Logs are partitioned into blocks of this many lines so a long log is spread across many tasks.
BLOCK_LINES = 16_384

_SUMMARY_LABELS = {
    "total_tickers": log_lines.TOTAL_LABEL,
    "successful_tickers": log_lines.SUCCEEDED_LABEL,
    "failed_tickers": log_lines.FAILED_LABEL,
}


def _add_log_fields(logs: DataFrame) -> DataFrame:
    """Add ``log_level``, ``message`` and ``logged_at``, valid only if ``logged_at`` is not null."""
    line = F.col("line_text")
    level = F.col("log_level")
    return logs.withColumn("log_level", log_lines.parse_log_level(line)).withColumns(
        {
            "logged_at": log_lines.parse_log_time(line, level),
            "message": log_lines.parse_log_message(line, level),
        }
    )


def parse_log_records(logs: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Parse each log line into a timestamped record with API keys masked.

    Lines without a prefix, such as stack trace lines, have their timestamp and level
    forward-filled from the last prefixed line.
    """
    is_parsed = F.isnotnull("logged_at")
    records = forward_fill(
        _add_log_fields(logs),
        group="run_id",
        block=F.floor(F.col("line_no") / block_lines),
        order=["line_no"],
        value=F.when(is_parsed, F.struct("logged_at", "log_level")),
        name="header",
    )
    message = F.when(is_parsed, F.col("message")).otherwise(F.col("line_text"))
    return records.select(
        "run_id",
        "line_no",
        is_parsed.alias("parsed"),
        "header.*",
        log_lines.mask_api_keys(message).alias("message"),
    )


def parse_timestamped_lines(logs: DataFrame) -> DataFrame:
    """Return lines in the standard log format with ``logged_at``, ``log_level`` and ``message``."""
    return _add_log_fields(logs).filter(F.isnotnull("logged_at"))


def _parse_progress_steps(logs: DataFrame) -> DataFrame:
    """Return the earliest progress line per run and ``ticker_no`` as the struct ``first``."""
    step = log_lines.parse_progress(
        F.col("message"), r"(?s)\AProcessing ticker (\d+)/(\d+): (.+)\z"
    )
    ticker_no = F.col("step.ticker_no")
    total = F.col("step.ticker_total")
    return (
        parse_timestamped_lines(
            logs.filter(F.col("line_text").contains(log_lines.PROGRESS_LABEL))
        )
        .withColumn("step", step)
        .filter(ticker_no.between(1, total))
        .groupBy("run_id", ticker_no.alias("ticker_no"))
        .agg(
            F.min(F.struct("line_no", "logged_at", total, "step.ticker")).alias("first")
        )
    )


def running_eta(logs: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Compute the duration, percent complete and ETA for each ticker a run started.

    A ticker ends when the next one starts. The last ends at the run's last timestamped line.
    """
    steps = _parse_progress_steps(logs).withColumn(
        "block", F.floor(F.col("first.line_no") / block_lines)
    )
    timestamped_line_no = F.when(F.isnotnull("logged_at"), F.col("line_no"))
    run_end = F.max_by("logged_at", timestamped_line_no).alias("run_end")
    run_window = Window.partitionBy("run_id")
    blocks = (
        steps.groupBy("run_id", "block")
        .agg(F.min("first").alias("first"))
        .select(
            "run_id",
            "block",
            F.min("first").over(run_window)["logged_at"].alias("run_start"),
            F.lead("first.logged_at")
            .over(run_window.orderBy("block"))
            .alias("next_block_start"),
        )
        .join(_add_log_fields(logs).groupBy("run_id").agg(run_end), "run_id")
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("line_no")
    finished_at = F.coalesce(
        F.lead("logged_at").over(block_window), "next_block_start", "run_end"
    )

    def seconds_since(start_col: str) -> Column:
        return elapsed("milliseconds", F.col(start_col), F.col("finished_at")) / 1000

    completed = F.col("ticker_no")
    total = F.col("ticker_total")
    return (
        steps.select("run_id", "block", "ticker_no", "first.*")
        .join(blocks, ["run_id", "block"])
        .withColumn("finished_at", finished_at)
        .select(
            "run_id",
            "ticker_no",
            "ticker_total",
            "ticker",
            seconds_since("logged_at").alias("ticker_seconds"),
            seconds_since("run_start").alias("elapsed_seconds"),
            percent(completed, total).alias("percent_done"),
            (seconds_since("run_start") / completed * (total - completed)).alias(
                "seconds_left"
            ),
        )
    )


def parse_incremental_steps(logs: DataFrame) -> DataFrame:
    """Extract ``ticker_no``, ``start_date`` and ``files_written`` per incremental run and ticker."""
    message = F.col("message")
    request_pattern = rf"(?s)\A{log_lines.REQUEST_LABEL}(.*) from (\S+) to \S+\z"
    file_key = F.regexp_extract(
        message, rf"(?s)\A{log_lines.STAGED_LABEL}(.*): (\1_.*)\z", 2
    )
    is_staged = message.startswith(log_lines.STAGED_LABEL)
    requested_ticker = F.regexp_extract(message, request_pattern, 1)
    ticker = F.when(is_staged, parse_date_range_name(file_key)[0]).otherwise(
        requested_ticker
    )
    events = (
        parse_timestamped_lines(logs)
        .filter(is_staged | message.startswith(log_lines.REQUEST_LABEL))
        .groupBy("run_id", ticker.alias("ticker"))
        .agg(
            F.min(F.regexp_extract(message, request_pattern, 2).try_cast("date")).alias(
                "start_date"
            ),
            F.count_if(is_staged).alias("files_written"),
        )
    )
    steps = _parse_progress_steps(logs).select("run_id", "first.ticker", "ticker_no")
    return steps.join(events, ["run_id", "ticker"])


def _execution_time() -> Column:
    return format_duration(F.col("started_at"), F.col("ended_at")).alias(
        "execution_time"
    )


def success_reports(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Report the last logged totals and the first logged date range for each successful run."""
    line = F.col("line_text")
    date_range = F.regexp_substr(line, F.lit(r"from [0-9-]+ to [0-9-]+"))
    parsed_logs = logs.withColumns(
        {
            **{
                name: log_lines.last_number_after(line, label)
                for name, label in _SUMMARY_LABELS.items()
            },
            "date_range": F.when(line.contains("from "), date_range),
        }
    )

    def line_no_if_not_null(name: str) -> Column:
        return F.when(F.isnotnull(name), F.col("line_no"))

    stats = parsed_logs.groupBy("run_id").agg(
        *(
            F.max_by(name, line_no_if_not_null(name)).alias(name)
            for name in _SUMMARY_LABELS
        ),
        F.min_by("date_range", line_no_if_not_null("date_range")).alias("date_range"),
    )
    success_rate = percent(F.col("successful_tickers"), F.col("total_tickers"))
    return (
        runs.filter(F.col("exit_code") == 0)
        .join(stats, "run_id", "left")
        .select(
            "run_id",
            *map(zero_if_null, _SUMMARY_LABELS),
            F.coalesce("date_range", F.lit("Unknown")).alias("date_range"),
            F.coalesce(success_rate, F.lit(0.0)).alias("success_rate"),
            _execution_time(),
        )
    )


def failure_reports(
    runs: DataFrame, logs: DataFrame, tail_lines: int = 20
) -> DataFrame:
    """Report the log tail, with API keys masked, for each run that crashed or was killed."""
    failed_runs = runs.filter(~F.col("exit_code").eqNullSafe(0))
    failed_logs = skew_filter_join(logs, failed_runs, "run_id")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    tails = (
        top_n_per_group(
            failed_logs, ["run_id"], [F.desc("line_no")], tail_lines, "from_end"
        )
        .groupBy("run_id")
        .agg(F.array_join(sorted_lines, " ").alias("tail"))
    )
    line_counts = logs.groupBy("run_id").agg(F.count("*").alias("n_lines"))
    return (
        failed_runs.join(line_counts, "run_id", "left")
        .join(tails, "run_id", "left")
        .select(
            "run_id",
            "exit_code",
            zero_if_null("n_lines"),
            F.coalesce(log_lines.mask_api_keys(F.col("tail")), F.lit("")).alias(
                "error_message"
            ),
            _execution_time(),
        )
    )
