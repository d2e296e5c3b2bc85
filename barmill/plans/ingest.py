"""Ingest jobs that plan requests, fetch responses, stage the bars and write a run report."""

import hashlib
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barmill.functions.file_names import parse_date_range_name
from barmill.functions.numbers import percent
from barmill.functions.times import LOOKBACK_DAYS, bar_day, utc_now
from barmill.hot_keys import scale_size_estimate
from barmill.operators import layouts, ranges
from barmill.operators.layouts import FileLayout
from barmill.operators.responses import (
    get_accepted_responses,
    extract_dated_bars,
    is_in_requested_month,
    get_latest_responses,
    get_latest_bars_in_ranges,
)
from barmill.operators.run_outcomes import run_status
from barmill.operators.stage_checks import EXIT_CODES, FAILED, PASSED, WARNING
from barmill.plans.fetch import fetch_responses
from barmill.plans.records import RunRecordStore
from barmill.schemas import BAR_COLUMNS
from barmill.sources.file_writers import write_named_files
from barmill.sources.filesystem import exists, list_folder, qualify_uri, write_json
from barmill.sources.parquet_files import column_of_any_generation, scan_files
from barmill.sources.price_service import PriceService
from barmill.sources.stage import FolderStage
from barmill.workspace import (
    materialize,
    new_run_folder,
    run_concurrently,
    save,
    repartition_small_scan,
)

# Maps requests (ticker, start_date, end_date) to candidate responses that may match them.
Feed = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)


def create_replay_feed(responses: DataFrame) -> Feed:
    """Create a feed that replays previously landed responses without calling the service."""
    return lambda requests: repartition_small_scan(responses)


def create_service_feed(service: PriceService, landing: str, run_id: int) -> Feed:
    """Create a feed that calls a service. Restarting with the same ``run_id`` repeats no calls."""

    def fetch(requests: DataFrame) -> DataFrame:
        run_requests = requests.withColumn("run_id", F.lit(run_id).cast("bigint"))
        return fetch_responses(run_requests, service, f"{landing}/run-{run_id}")

    return fetch


@dataclass(frozen=True)
class RunSummary:
    """Run totals. ``success_rate`` is relative to due tickers, ``coverage_rate`` to all tickers."""

    tickers_analysed: int
    tickers_due: int
    tickers_succeeded: int
    tickers_failed: int
    files_written: int
    files_failed: int
    rows_written: int
    success_rate: float | None
    coverage_rate: float | None
    status: str

    @property
    def verdict(self) -> str:
        """``PASSED`` if no ticker failed, ``FAILED`` if all due tickers failed, else ``WARNING``."""
        return {"partial": WARNING, "none": FAILED}.get(self.status, PASSED)


@dataclass(frozen=True)
class IngestRun:
    """The result of a run. ``folder`` stores its summary, failed tickers and write results.

    Jobs that track each month individually also set ``months``, with one row per request.
    """

    folder: str
    summary: RunSummary
    write_results: DataFrame
    failed_tickers: DataFrame
    months: DataFrame | None = None

    @property
    def files(self) -> DataFrame:
        """The files that were written successfully."""
        return self.write_results.filter(F.isnull("error"))

    def complete_files(self) -> DataFrame:
        """Return the written files, excluding those of failed tickers if any write failed."""
        if not self.summary.files_failed:
            return self.files
        return self.files.join(self.failed_tickers, "ticker", "left_anti")


def _report(folder: str, plan: DataFrame, results: DataFrame) -> IngestRun:
    """Write the run report. A ticker succeeds if its ``files_needed`` are written and none fail."""
    ticker_counts = results.groupBy("ticker").agg(
        F.count_if(F.isnull("error")).alias("files_written"),
        F.count("error").alias("files_failed"),
        F.sum("n_rows").alias("rows_written"),
    )
    count_cols = ticker_counts.columns[1:]
    failure_reason = F.when(F.col("files_failed") > 0, "write_error").when(
        F.col("files_written") < F.col("files_needed"),
        F.when(F.col("files_written") == 0, "no_data").otherwise("incomplete"),
    )
    analysed = F.count("*")
    due = F.count_if(F.col("files_needed") > 0)
    failed = F.count("reason")
    observation = Observation()
    outcomes = (
        plan.join(ticker_counts, "ticker", "left")
        .fillna(0, count_cols)
        .withColumn("reason", failure_reason)
        .observe(
            observation,
            analysed.alias("tickers_analysed"),
            due.alias("tickers_due"),
            (due - failed).alias("tickers_succeeded"),
            failed.alias("tickers_failed"),
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols),
            percent(due - failed, due).alias("success_rate"),
            percent(due - failed, analysed).alias("coverage_rate"),
            run_status(due, due - failed).alias("status"),
        )
    )
    failures = outcomes.select("ticker", "reason").dropna(subset="reason")
    failed_tickers = save(failures, f"{folder}/failed_tickers")
    summary = RunSummary(**observation.get)
    write_json(f"{folder}/summary.json", asdict(summary))
    _log.info("Finished the run in %s: %s", folder, summary)
    return IngestRun(folder, summary, results, failed_tickers)


def _monthly_file_key(layout: FileLayout, day: str) -> Column:
    return layout.name(F.col("ticker"), F.col(day), F.col(day)).alias("file_key")


def _record_run(
    job_name: str,
) -> Callable[[Callable[..., IngestRun]], Callable[..., IngestRun]]:
    """Decorate a job to save each run to the run record store, whether it finishes or raises."""

    def decorator(job: Callable[..., IngestRun]) -> Callable[..., IngestRun]:
        @wraps(job)
        def wrapper(ingest: "Ingest", *args: object, **kwargs: object) -> IngestRun:
            if ingest.records is None:
                return job(ingest, *args, **kwargs)
            run_record = ingest.records.begin(job_name)
            try:
                run = job(
                    replace(ingest, feed=run_record.watch(ingest.feed)), *args, **kwargs
                )
            except Exception as error:
                run_record.crash(error, EXIT_CODES[FAILED])
                raise
            summary = run.summary
            totals = (
                summary.tickers_analysed,
                summary.tickers_succeeded,
                summary.tickers_failed,
            )
            run_record.finish(run.write_results, *totals)
            return run

        return wrapper

    return decorator


@dataclass(frozen=True)
class Ingest:
    """The ingest jobs of one deployment, configured with a feed, a stage and a reports folder.

    In every job, a failed ticker does not stop the others, and a rerun overwrites files with the
    same name and leaves all other files unchanged. If ``records`` is set, every run is saved there.
    """

    feed: Feed
    stage: str
    reports: str
    records: RunRecordStore | None = None

    @_record_run("incremental")
    def increment(
        self, tickers: DataFrame, stored_bars: DataFrame, run_date: date
    ) -> IngestRun:
        """Stage the days after each ticker's high-water mark as date-ranged files."""
        folder = self._new_run(tickers.sparkSession, "increment")
        plan = save(
            ranges.plan_incremental_ranges(tickers, stored_bars, run_date),
            f"{folder}/plan",
        )
        return self._stage_ranges(folder, plan, layouts.DATE_RANGED)

    @_record_run("yearly_backfill")
    def backfill_years(
        self, tickers: DataFrame, run_date: date, lookback_days: int = LOOKBACK_DAYS
    ) -> IngestRun:
        """Stage the lookback period, including the run date, as one file per ticker and year."""
        folder = self._new_run(tickers.sparkSession, "yearly-backfill")
        plan = ranges.plan_period_ranges(
            tickers, run_date - timedelta(days=lookback_days), run_date
        )
        return self._stage_ranges(folder, plan, layouts.YEARLY, by_ticker=True)

    @_record_run("monthly_backfill")
    def backfill_months(
        self,
        tickers: DataFrame,
        start: date,
        end: date,
        layout: FileLayout = layouts.NESTED_MONTHLY,
    ) -> IngestRun:
        """Request a period month by month and stage all returned bars, including duplicates.

        A ticker's responses are combined first, so a bar dated outside its requested month is
        added to the rows of its own month instead of overwriting them.
        """
        folder = self._new_run(tickers.sparkSession, "monthly-backfill")
        plan = ranges.plan_period_ranges(tickers, start, end)
        bars = self._monthly_bars(ranges.split_ranges_by_month(plan), start, end)
        if layout in (layouts.MONTHLY, layouts.NESTED_MONTHLY):
            bars = self._with_rows_that_spills_would_replace(bars, layout)
        expected_counts = plan.withColumn("files_needed", ranges.is_due().cast("int"))
        return _report(folder, expected_counts, self._write(folder, bars, layout))

    @_record_run("monthly_backfill")
    def backfill_whole_months(
        self,
        tickers: DataFrame,
        start: date,
        end: date,
        nested: bool = False,
        already_staged: DataFrame | None = None,
    ) -> IngestRun:
        """Stage each month from its own response only. A ticker succeeds only if all its months do.

        Bars outside the requested month are dropped and saved under ``dropped_bars`` in the run
        folder. To resume, pass the stage's listing as ``already_staged``: months that have a
        non-empty file there are neither requested nor written.
        """
        spark = tickers.sparkSession
        folder = self._new_run(spark, "whole-month-backfill")
        layout = layouts.NESTED_MONTHLY if nested else layouts.MONTHLY
        months = ranges.split_ranges_by_month(
            ranges.plan_period_ranges(tickers, start, end)
        ).select("*", _monthly_file_key(layout, "start_date"))
        if already_staged is None:
            months = months.withColumn("present", F.lit(False))
        else:
            staged = already_staged.select(
                "file_key", (F.col("size_bytes") > 0).alias("present")
            )
            months = months.join(staged, "file_key", "left").fillna({"present": False})
        requests = months.filter(~F.col("present"))
        bars = materialize(self._monthly_bars(requests, start, end), "monthly-bars")
        results, _ = run_concurrently(
            spark,
            [
                lambda: self._write(
                    folder, bars.filter(is_in_requested_month()), layout
                ),
                lambda: save(
                    bars.filter(~is_in_requested_month()), f"{folder}/dropped_bars"
                ),
            ],
        )
        expected_counts = months.groupBy("ticker").agg(
            F.count_if(~F.col("present")).alias("files_needed")
        )
        row_counts = bars.groupBy("ticker", "start_date").agg(
            F.count("*").alias("rows_fetched")
        )
        months = months.join(row_counts, ["ticker", "start_date"], "left").fillna(
            {"rows_fetched": 0}
        )
        return replace(_report(folder, expected_counts, results), months=months)

    def history_digest(self, spark: SparkSession) -> str:
        """Return a hash that changes whenever a run starts, whether or not it finishes."""
        return hashlib.sha256("/".join(self._run_names(spark)).encode()).hexdigest()

    def leftovers(self, listing: DataFrame) -> DataFrame:
        """Return the listed files of tickers that an incremental run only partially staged.

        This covers tickers with a write error and all tickers of an unfinished run. Files that
        another run wrote as part of a fully staged ticker are excluded.
        """
        spark = listing.sparkSession
        root = qualify_uri(spark, f"{self.reports}/ingest")
        runs = [
            f"{root}/{name}"
            for name in self._run_names(spark)
            if name.startswith("increment")
        ]
        finished_runs = {run for run in runs if exists(f"{run}/summary.json")}

        def read_run_outputs(
            folders: Iterable[str], name: str, schema: str
        ) -> DataFrame:
            paths = filter(exists, (f"{folder}/{name}" for folder in folders))
            run = F.element_at(F.split("_metadata.file_path", "/"), -3).alias("run")
            return (
                spark.read.schema(f"ticker string, {schema}")
                .parquet(*paths)
                .select("*", run)
            )

        results = read_run_outputs(
            finished_runs, "files", "file_key string, error string"
        )
        failures = results.dropna(subset="error").select("run", "ticker")
        unfinished = read_run_outputs(
            set(runs) - finished_runs, "plan", "start_date date, end_date date"
        )
        in_planned_range = F.col("first_day").between(
            F.col("start_date"), F.col("end_date")
        )
        parsed_keys = listing.select(
            "file_key", *parse_date_range_name(F.col("file_key"))
        )
        interrupted = (
            parsed_keys.join(unfinished, "ticker")
            .filter(in_planned_range)
            .select("file_key")
        )
        partial_keys = interrupted.union(
            results.join(failures, failures.columns).select("file_key")
        )
        complete_keys = results.join(failures, failures.columns, "left_anti").select(
            "file_key"
        )
        return listing.join(
            partial_keys.subtract(complete_keys), "file_key", "left_semi"
        )

    def _run_names(self, spark: SparkSession) -> list[str]:
        return sorted(
            name
            for name, _ in list_folder(qualify_uri(spark, f"{self.reports}/ingest"))
        )

    def _new_run(self, spark: SparkSession, job: str) -> str:
        folder = new_run_folder(spark, f"{self.reports}/ingest", job)
        write_json(
            f"{folder}/started.json", {"job": job, "stage": self.stage, "at": utc_now()}
        )
        return folder

    def _stage_ranges(
        self, folder: str, plan: DataFrame, layout: FileLayout, by_ticker: bool = False
    ) -> IngestRun:
        due_ranges = plan.filter(ranges.is_due())
        bars = get_latest_bars_in_ranges(self.feed(due_ranges), due_ranges, by_ticker)
        expected_counts = plan.withColumn("files_needed", ranges.is_due().cast("int"))
        return _report(
            folder, expected_counts, self._write(folder, bars, layout, by_ticker)
        )

    def _monthly_bars(self, requests: DataFrame, start: date, end: date) -> DataFrame:
        """Return the bars from each request's response, with the requested ``start_date``."""
        candidates = self.feed(requests).filter(ranges.is_month_range_of(start, end))
        scaled_requests = scale_size_estimate(requests, ranges.count_months(start, end))
        responses = get_latest_responses(get_accepted_responses(candidates)).join(
            scaled_requests, ["ticker", "start_date", "end_date"], "left_semi"
        )
        return extract_dated_bars(responses, "start_date")

    def _with_rows_that_spills_would_replace(
        self, bars: DataFrame, layout: FileLayout
    ) -> DataFrame:
        """Merge in previously staged rows for months where this run has only spillover bars.

        A spillover bar is dated outside its requested month. If such a month's existing file is
        currently unreadable, it is left unchanged.
        """
        stage = FolderStage(bars.sparkSession, self.stage)
        if not exists(stage.root):
            return bars
        bars = materialize(bars, "monthly-bars").withColumn("day", bar_day())
        fetched_keys = bars.select(_monthly_file_key(layout, "start_date"))
        spillover_only_keys = bars.select(_monthly_file_key(layout, "day")).subtract(
            fetched_keys
        )
        files = stage.listing().join(spillover_only_keys, "file_key", "left_semi")
        existing = scan_files(
            files.filter(F.col("size_bytes") > 0), column_of_any_generation
        )
        new_bars = bars.select(_monthly_file_key(layout, "day"), *BAR_COLUMNS)
        spillover_bars = bars.filter(~is_in_requested_month()).select(*BAR_COLUMNS)
        return (
            new_bars.join(existing.unreadable, "file_key", "left_anti")
            .select(*BAR_COLUMNS)
            .union(existing.rows.select(*BAR_COLUMNS).exceptAll(spillover_bars))
        )

    def _write(
        self, folder: str, bars: DataFrame, layout: FileLayout, by_ticker: bool = False
    ) -> DataFrame:
        root = qualify_uri(bars.sparkSession, self.stage)
        partitioned = layouts.partition_by_file(bars, layout, by_ticker)
        return save(
            write_named_files(partitioned, root, layout.gapless), f"{folder}/files"
        )
