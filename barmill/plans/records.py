"""Record ingest runs, their API calls and their logs in the format that run reports read."""

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions import log_lines
from barmill.functions.times import utc_now, wall_time_literal
from barmill.hot_keys import number_rows, top_n_per_group
from barmill.operators.run_logs import failure_reports, success_reports
from barmill.sources.datasets import read_table, write_table
from barmill.sources.filesystem import qualify_uri, write_json

# Order of log sections: run start, one section per ticker, run end.
_OPENING, _TICKERS, _CLOSING = range(3)
# Order within a ticker's section: progress line, requests, files.
_ANNOUNCEMENT, _REQUEST, _FILE = range(3)
_LINE_SORT_COLUMNS = ["part", "ticker", "step", "message"]


class RunRecordStore:
    """A dataset folder where runs append to ``ingest_runs``, ``api_responses`` and ``run_logs``.

    Each run's report is built from these tables and written to ``reports/run-ID.json``.
    """

    def __init__(self, spark: SparkSession, folder: str, list_name: str):
        self.spark = spark
        self.folder = qualify_uri(spark, folder)
        self.list_name = list_name

    def table(self, name: str) -> DataFrame:
        """Read one of the three tables, including all runs recorded so far."""
        return read_table(self.spark, self.folder, name)

    def begin(self, job_name: str) -> "RunEntry":
        """Start recording a run."""
        return RunEntry(self, job_name)


def _build_ticker_log_lines(
    rows: DataFrame, step: int, timestamp: Column, level: Column, *message_parts: Column
) -> DataFrame:
    lines = rows.select(
        F.lit(_TICKERS),
        "ticker",
        F.lit(step),
        F.concat(*message_parts),
        timestamp,
        level,
    )
    return lines.toDF(*_LINE_SORT_COLUMNS, "at", "level")


class RunEntry:
    """Buffers a run's API calls and log lines and writes them when it ends, ``ingest_runs`` last.

    The exit code is 0 for any run that completes, even if individual tickers failed.
    """

    def __init__(self, records: RunRecordStore, job_name: str):
        self.records, self.job_name = records, job_name
        self.run_id = time.time_ns() // 1000
        self.started_at = utc_now()
        self._lines = [
            self._run_lines(_OPENING, "INFO", [f"Starting the {job_name} run"])
        ]
        self._calls: list[DataFrame] = []

    def watch(
        self, feed: Callable[[DataFrame], DataFrame]
    ) -> Callable[[DataFrame], DataFrame]:
        """Wrap a feed to record its requests and API calls without changing its responses."""

        def recording_feed(requests: DataFrame) -> DataFrame:
            responses = feed(requests)
            distinct_requests = requests.select(
                "ticker", "start_date", "end_date"
            ).distinct()
            self._note_calls(distinct_requests, responses)
            return responses

        return recording_feed

    def finish(
        self, write_results: DataFrame, analysed: int, succeeded: int, failed: int
    ) -> None:
        """Record the file write results and ticker totals, and write the success report."""
        is_written = F.isnull("error")
        timestamp = F.coalesce("last_modified", wall_time_literal(utc_now()))
        label = F.when(is_written, log_lines.STAGED_LABEL).otherwise(
            log_lines.UPLOAD_ERROR_LABEL
        )
        level = F.when(is_written, "INFO").otherwise("ERROR")
        file_text = F.concat_ws(": ", "ticker", "file_key")
        self._lines.append(
            _build_ticker_log_lines(
                write_results, _FILE, timestamp, level, label, file_text
            )
        )
        labels = (
            log_lines.TOTAL_LABEL,
            log_lines.SUCCEEDED_LABEL,
            log_lines.FAILED_LABEL,
        )
        totals = [
            f"{label}{count}"
            for label, count in zip(labels, (analysed, succeeded, failed))
        ]
        self._write(self._run_lines(_CLOSING, "INFO", totals), 0, success_reports)

    def crash(self, error: Exception, exit_code: int) -> None:
        """Record the error that ended the run, and write the failure report."""
        error_message = f"The run failed: {type(error).__name__}: {error}".splitlines()[
            0
        ]
        self._write(
            self._run_lines(_CLOSING, "CRITICAL", [error_message]),
            exit_code,
            failure_reports,
        )

    def _note_calls(self, requests: DataFrame, responses: DataFrame) -> None:
        """Record API calls, using each ticker's latest landed response if no calls were made."""
        if "attempt" not in responses.columns:
            latest_responses = top_n_per_group(
                responses, ["ticker"], [F.desc("response_id")], 1, "place"
            )
            responses = requests.join(
                latest_responses.drop("start_date", "end_date"), "ticker", "left"
            )
            response_id = F.xxhash64(F.lit(self.run_id), *requests.columns)
            responses = responses.withColumns(
                {
                    "response_id": response_id,
                    "requested_at": wall_time_literal(self.started_at),
                }
            )
        self._calls.append(responses)
        timestamp = F.col("requested_at")
        level = F.lit("INFO")
        first_calls = responses.groupBy("ticker").agg(
            F.min(timestamp).alias("requested_at")
        )
        progress_text = F.format_string(
            "%d/%d: %s", F.col("position") + 1, "group_size", "ticker"
        )
        date_strings = (
            F.col(name).cast("string") for name in ("start_date", "end_date")
        )
        request_text = F.format_string("%s from %s to %s", "ticker", *date_strings)
        numbered_tickers = number_rows(first_calls, ["ticker"])
        self._lines += [
            _build_ticker_log_lines(
                numbered_tickers,
                _ANNOUNCEMENT,
                timestamp,
                level,
                F.lit(log_lines.PROGRESS_LABEL),
                progress_text,
            ),
            _build_ticker_log_lines(
                responses,
                _REQUEST,
                timestamp,
                level,
                F.lit(log_lines.REQUEST_LABEL),
                request_text,
            ),
        ]

    def _run_lines(self, section: int, level: str, messages: list[str]) -> DataFrame:
        message_rows = self.records.spark.tvf.posexplode(F.lit(messages))
        now = wall_time_literal(utc_now())
        lines = message_rows.select(
            F.lit(section), F.lit(""), "pos", "col", now, F.lit(level)
        )
        return lines.toDF(*_LINE_SORT_COLUMNS, "at", "level")

    def _write(
        self,
        closing_lines: DataFrame,
        exit_code: int,
        build_report: Callable[..., DataFrame],
    ) -> None:
        records = self.records
        lines = number_rows(
            reduce(DataFrame.union, [*self._lines, closing_lines]), _LINE_SORT_COLUMNS
        )
        line_text = log_lines.format_log_line(
            F.col("at"), F.col("level"), F.col("message")
        )
        log = lines.withColumns(
            {"line_no": F.col("position") + 1, "line_text": line_text}
        )
        run = records.spark.range(1, numPartitions=1).withColumns(
            {
                "job_name": F.lit(self.job_name),
                "list_name": F.lit(records.list_name),
                "started_at": wall_time_literal(self.started_at),
                "ended_at": wall_time_literal(utc_now()),
                "exit_code": F.lit(exit_code),
            }
        )
        response_writes = (("api_responses", responses) for responses in self._calls)
        for name, rows in [*response_writes, ("run_logs", log), ("ingest_runs", run)]:
            rows_with_run_id = rows.withColumn("run_id", F.lit(self.run_id))
            write_table(rows_with_run_id, records.folder, name, "append")
        tables = map(records.table, ("ingest_runs", "run_logs"))
        report = build_report(
            *(table.filter(F.col("run_id") == self.run_id) for table in tables)
        )
        write_json(
            f"{records.folder}/reports/run-{self.run_id}.json", report.first().asDict()
        )
