"""Command-line interface. Each command prints one line of JSON and returns an exit code.

The exit code is 0 for success, 1 for a warning and 2 for a failure.
"""

import argparse
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.times import exchange_today, utc_now
from barmill.operators import layouts
from barmill.operators.load_reports import load_report
from barmill.operators.stage_checks import EXIT_CODES, FAILED, PASSED, WARNING
from barmill.plans import load, maintenance, snapshot, weekly
from barmill.plans.ingest import (
    Feed,
    Ingest,
    IngestRun,
    create_replay_feed,
    create_service_feed,
)
from barmill.plans.purge import purge_stage
from barmill.plans.records import RunRecordStore
from barmill.plans.upgrade import migrate_stage_schema
from barmill.plans.verification import verify_stage
from barmill.queries import get_query_catalog
from barmill.schemas import DATASET_SCHEMAS
from barmill.session import build_session
from barmill.sources.bar_table import BarTable, FileTable, open_table
from barmill.sources.datasets import read_table
from barmill.sources.price_service import (
    CALL_INTERVAL_SECONDS,
    HttpTransport,
    LivePriceService,
    RateLimiter,
)
from barmill.sources.stage import FolderStage
from barmill.sources.universe import build_ticker_universe, universe
from barmill.streaming import bars as bar_streams
from barmill.streaming import monitors
from barmill.streaming.arrivals import read_table_stream
from barmill.workspace import save

API_KEY_ENV_VAR = "BARMILL_API_KEY"

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], int]


def _report_result(verdict: str = PASSED, **fields: object) -> int:
    print(json.dumps({"verdict": verdict, **fields}, default=str))
    return EXIT_CODES[verdict]


def _read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(DATASET_SCHEMAS[table_name]).parquet(path)


def _read_inventory(spark: SparkSession, options: Options) -> DataFrame | None:
    return (
        _read_table(spark, options.inventory, "stage_objects")
        if options.inventory
        else None
    )


def _build_stage(spark: SparkSession, options: Options) -> FolderStage:
    return FolderStage(spark, options.stage, _read_inventory(spark, options))


def _read_tickers(spark: SparkSession, options: Options) -> DataFrame:
    if options.tickers:
        return build_ticker_universe(spark, options.tickers)
    if options.universe_table:
        return universe(spark.table(options.universe_table), options.ticker_column)
    return universe(spark.read.parquet(options.universe), options.ticker_column)


def _build_feed(spark: SparkSession, options: Options) -> Feed:
    if options.responses:
        return create_replay_feed(
            _read_table(spark, options.responses, "api_responses")
        )
    transport = HttpTransport(options.service_url, os.environ.get(API_KEY_ENV_VAR, ""))
    landing = options.landing or f"{options.reports}/landing"
    service = LivePriceService(
        transport, f"{landing}/receipts", RateLimiter(options.call_interval)
    )
    return create_service_feed(service, landing, options.run_id)


def _build_ingest(spark: SparkSession, options: Options) -> Ingest:
    records = RunRecordStore(
        spark, options.records or f"{options.reports}/records", options.list_name
    )
    return Ingest(_build_feed(spark, options), options.stage, options.reports, records)


def _report_run_result(run: IngestRun, **fields: object) -> int:
    return _report_result(
        run.summary.verdict, report=run.folder, **asdict(run.summary), **fields
    )


def _ingest(spark: SparkSession, options: Options) -> int:
    """Incrementally stage each ticker's new days, then optionally verify or load the stage."""
    ingest = _build_ingest(spark, options)
    tickers = _read_tickers(spark, options)
    table = open_table(spark, options.table)
    inventory = _read_inventory(spark, options)
    if options.then == "verify":
        watermarks = table.latest_days()
        result = weekly.ingest_then_verify(
            ingest, tickers, watermarks, options.run_date, inventory
        )
        summary = asdict(result.run.summary) if result.run else {"status": "crashed"}
        verification = result.verification
        return _report_result(
            verification.overall_status, report=verification.folder, **summary
        )
    if options.then == "load":
        run, loaded = weekly.ingest_and_load(
            ingest, tickers, table, options.run_date, inventory
        )
        return _report_run_result(run, load_id=loaded.load_id)
    return _report_run_result(
        ingest.increment(tickers, table.latest_days(), options.run_date)
    )


def _scheduled_ingest(spark: SparkSession, options: Options) -> int:
    """Run a scheduled ingest. The exit code matches the run record: 0 unless the run crashes."""
    watermarks = open_table(spark, options.table).latest_days()
    run = _build_ingest(spark, options).increment(
        _read_tickers(spark, options), watermarks, options.run_date
    )
    return _report_result(report=run.folder, **asdict(run.summary))


def _backfill_years(spark: SparkSession, options: Options) -> int:
    """Stage the last 730 days as one file per ticker and year."""
    tickers = _read_tickers(spark, options)
    return _report_run_result(
        _build_ingest(spark, options).backfill_years(tickers, options.run_date)
    )


def _backfill_months(spark: SparkSession, options: Options) -> int:
    """Fetch a date range month by month and stage it."""
    ingest = _build_ingest(spark, options)
    tickers = _read_tickers(spark, options)
    period = options.start, options.end
    if not (options.whole_months or options.resume):
        monthly_layouts = {"flat": layouts.MONTHLY, "nested": layouts.NESTED_MONTHLY}
        layout = monthly_layouts.get(options.layout) or layouts.per_ticker(*period)
        return _report_run_result(ingest.backfill_months(tickers, *period, layout))
    if options.layout == "per-ticker":
        return _report_result(
            FAILED, error="--whole-months and --resume need a monthly layout."
        )
    staged = _build_stage(spark, options).listing() if options.resume else None
    nested = options.layout == "nested"
    return _report_run_result(
        ingest.backfill_whole_months(tickers, *period, nested, staged)
    )


def _load(spark: SparkSession, options: Options) -> int:
    """Load staged files into a table."""
    stage = _build_stage(spark, options)
    table = (FileTable if options.mode == "add-files" else BarTable)(
        spark, options.table
    )
    incremental_loaders = {
        "append": load.load_full_ingest,
        "new-keys": load.load_new_keys,
        "merge": load.load_merge,
        "add-files": load.load_add_files,
    }
    try:
        if options.mode == "refresh":
            result = load.load_full_refresh(table, stage)
        else:
            result = incremental_loaders[options.mode](table, stage, options.force)
    except load.EmptyStageError as error:
        return _report_result(WARNING, error=str(error))
    current_load = table.loads().filter(F.col("load_id") == result.load_id)
    report = load_report(current_load, result.files).first()
    verdict = WARNING if report.files_failed or report.errors_seen else PASSED
    return _report_result(verdict, **report.asDict())


def _compare_modes(spark: SparkSession, options: Options) -> int:
    """Benchmark a row-converting load against an add-files load and compare the tables."""
    stage = _build_stage(spark, options)
    modes = [
        row.asDict()
        for row in load.compare_load_modes(spark, stage, options.reports).take(2)
    ]
    if not all(mode["counts_agree"] for mode in modes):
        return _report_result(FAILED, modes=modes)
    row_counts_match = len({mode["total_rows"] for mode in modes}) == 1
    return _report_result(PASSED if row_counts_match else WARNING, modes=modes)


def _verify(spark: SparkSession, options: Options) -> int:
    """Check the contents, file format and freshness of a stage."""
    stage = _build_stage(spark, options)
    result = verify_stage(
        stage, options.now or utc_now(), options.reports, options.spot_check
    )
    return _report_result(
        result.overall_status, report=result.folder, checks=result.checks
    )


def _list_purgeable(spark: SparkSession, options: Options) -> int:
    """List the staged files that are loaded and may be deleted. Deletes nothing."""
    ledger = open_table(spark, options.table).ledger()
    outcomes = purge_stage(_build_stage(spark, options), ledger, options.reports)
    files = outcomes.filter(F.col("outcome") == "PURGEABLE").drop("outcome", "error")
    return _report_result(purgeable_files=save(files, options.output).count())


def _upgrade(spark: SparkSession, options: Options) -> int:
    """Migrate staged files from older schema versions to the current one."""
    result = migrate_stage_schema(_build_stage(spark, options), options.output)
    unreadable_count = result.unreadable.count()
    verdict = WARNING if unreadable_count else PASSED
    return _report_result(
        verdict, rows=result.rows.count(), unreadable=unreadable_count
    )


def _clone(spark: SparkSession, options: Options) -> int:
    """Create a table from existing Parquet data without copying or modifying it."""
    BarTable.clone(spark, options.table, options.bars, options.ledger)
    return _report_result()


def _rollback(spark: SparkSession, options: Options) -> int:
    """Remove the rows of incomplete loads from a cloned table, using the load history."""
    table = BarTable(spark, options.table)
    rolled_back = maintenance.rollback_incomplete_loads(
        table, _read_table(spark, options.loads, "load_runs")
    )
    return _report_result(loads_rolled_back=rolled_back.count())


def _compact(spark: SparkSession, options: Options) -> int:
    """Compact a table's small files into larger ones and list the obsolete folders."""
    table = BarTable(spark, options.table)
    maintenance.compact(table)
    return _report_result(obsolete_folders=table.obsolete_folders())


def _export(spark: SparkSession, options: Options) -> int:
    """Write a table as a plain Parquet folder, partitioned by year and month."""
    bars = BarTable(spark, options.table).bars()
    write = (
        maintenance.write_deduplicated
        if options.deduplicate
        else maintenance.write_clustered
    )
    write(bars, options.output)
    return _report_result()


def _repair_gaps(spark: SparkSession, options: Options) -> int:
    """Fill a table's missing trading days from landed responses."""
    result = maintenance.repair_gaps(
        BarTable(spark, options.table),
        _read_table(spark, options.calendar, "trading_days"),
        _read_table(spark, options.responses, "api_responses"),
        options.reports,
    )
    gaps, repaired = result.gaps.agg(F.count("*"), F.count_if("repaired")).first()
    return _report_result(
        PASSED if repaired == gaps else WARNING, gaps=gaps, repaired=repaired
    )


def _reload_restated(spark: SparkSession, options: Options) -> int:
    """Replace the history of tickers whose prices were restated, e.g. after a stock split."""
    responses = _read_table(spark, options.responses, "api_responses")
    result = maintenance.reload_restated(
        BarTable(spark, options.table), responses, options.reports
    )
    days, replaced = result.days.agg(F.count("*"), F.count_if("replaced")).first()
    return _report_result(
        PASSED if replaced == days else WARNING, days=days, replaced=replaced
    )


def _snapshot(spark: SparkSession, options: Options) -> int:
    """Snapshot a stage, a table or log files as queryable tables in a dataset folder."""
    written_tables = []
    if options.stage:
        written_tables += snapshot.snapshot_stage(
            _build_stage(spark, options), options.output
        )
    if options.table:
        written_tables += snapshot.snapshot_table(
            BarTable(spark, options.table), options.output
        )
    if options.logs:
        written_tables += snapshot.snapshot_logs(spark, options.logs, options.output)
    return _report_result(PASSED if written_tables else WARNING, tables=written_tables)


def _stream(spark: SparkSession, options: Options) -> int:
    """Stream new files from a stage or a dataset folder into a table."""

    def read_stream(table_name: str) -> DataFrame:
        return read_table_stream(
            spark, options.source, table_name, options.files_per_batch
        )

    if options.job == "stage-load":
        bar_table = BarTable(spark, options.table)
        bar_streams.load_file_stream(options.source, bar_table, options.files_per_batch)
    elif options.job == "new-days":
        existing_bars = read_table(spark, options.source, "daily_bars")
        incremental_table = bar_streams.IncrementalBarTable(spark, options.table)
        bar_streams.append_new_days(
            read_stream("api_responses"), existing_bars, incremental_table
        )
    else:
        table_cls, run_stream, source_table = {
            "latest-bars": (
                bar_streams.LatestBarTable,
                bar_streams.upsert_bars,
                "api_responses",
            ),
            "service-health": (
                monitors.ApiHealthTable,
                monitors.watch_service,
                "api_responses",
            ),
            "run-progress": (
                monitors.RunProgressTable,
                monitors.follow_runs,
                "run_logs",
            ),
        }[options.job]
        table = table_cls(spark, options.table)
        run_stream(read_stream(source_table), table)
        if options.compact:
            table.compact()
    return _report_result()


def _query(spark: SparkSession, options: Options) -> int:
    """Run a predefined query on a dataset folder and show or save the result."""
    result = get_query_catalog()[options.name](spark, options.data_dir)
    if options.output:
        return _report_result(rows=save(result, options.output).count())
    result.show(truncate=False)
    return _report_result()


def _queries_help() -> str:
    summaries = (
        f"  {name}: {query.__doc__.splitlines()[0]}"
        for name, query in get_query_catalog().items()
    )
    return "\n".join(["queries:", *summaries])


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    ticker_group = parser.add_mutually_exclusive_group(required=True)
    ticker_group.add_argument(
        "--universe", help="Parquet table with one row per ticker"
    )
    ticker_group.add_argument(
        "--universe-table", help="catalog table with one row per ticker"
    )
    ticker_group.add_argument("--tickers", nargs="+")
    parser.add_argument("--ticker-column", default="ticker_symbol")
    feed_group = parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--responses", help="Parquet table of responses that have landed"
    )
    feed_group.add_argument(
        "--service-url",
        help=f"URL with {{ticker}}, {{start}} and {{end}}; the key is read from {API_KEY_ENV_VAR}",
    )
    parser.add_argument(
        "--landing", help="folder for fetched responses (default: under reports)"
    )
    parser.add_argument(
        "--records", help="folder for runs and logs (default: under reports)"
    )
    parser.add_argument(
        "--list-name", default="universe", help="what the records call the tickers"
    )
    parser.add_argument("--call-interval", type=float, default=CALL_INTERVAL_SECONDS)
    parser.add_argument(
        "--run-id",
        type=int,
        default=int(time.time()),
        help="give the same id to resume a fetch",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser("barmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for option in path_options:
            sub.add_argument(f"--{option}", required=True, metavar="PATH")
        if "stage" in path_options or name == "snapshot":
            sub.add_argument(
                "--inventory", help="Parquet table that spares listing the stage"
            )
        return sub

    ingest = add_command("ingest", _ingest, "table", "stage", "reports")
    scheduled = add_command("scheduled", _scheduled_ingest, "table", "stage", "reports")
    years = add_command("backfill-years", _backfill_years, "stage", "reports")
    months = add_command("backfill-months", _backfill_months, "stage", "reports")
    for sub in (ingest, scheduled, years, months):
        _add_ingest_options(sub)
    for sub in (ingest, scheduled, years):
        sub.add_argument(
            "--run-date", type=date.fromisoformat, default=exchange_today()
        )
    ingest.add_argument("--then", choices=["verify", "load"])
    for flag in ("--start", "--end"):
        months.add_argument(flag, type=date.fromisoformat, required=True)
    months.add_argument(
        "--layout", choices=["nested", "flat", "per-ticker"], default="nested"
    )
    months.add_argument(
        "--whole-months", action="store_true", help="drop bars of other months"
    )
    months.add_argument(
        "--resume", action="store_true", help="skip months that are staged"
    )

    sub = add_command("load", _load, "table", "stage")
    modes = ["append", "refresh", "new-keys", "merge", "add-files"]
    sub.add_argument("--mode", choices=modes, default="append")
    sub.add_argument(
        "--force", action="store_true", help="also take files that were loaded"
    )

    sub = add_command("verify", _verify, "stage", "reports")
    sub.add_argument(
        "--now", type=datetime.fromisoformat, help="in UTC, unless it has an offset"
    )
    sub.add_argument(
        "--spot-check", action="store_true", help="decode only three files"
    )

    add_command("clone", _clone, "table", "bars").add_argument(
        "--ledger", metavar="PATH"
    )
    add_command("rollback", _rollback, "table", "loads")
    add_command("purgeable", _list_purgeable, "table", "stage", "reports", "output")
    add_command("upgrade", _upgrade, "stage", "output")
    add_command("compact", _compact, "table")
    add_command("export", _export, "table", "output").add_argument(
        "--deduplicate", action="store_true"
    )
    add_command(
        "repair-gaps", _repair_gaps, "table", "calendar", "responses", "reports"
    )
    add_command("reload-restated", _reload_restated, "table", "responses", "reports")
    add_command("compare-modes", _compare_modes, "stage", "reports")

    sub = add_command("snapshot", _snapshot, "output")
    for flag in ("--stage", "--table", "--logs"):
        sub.add_argument(flag, metavar="PATH")

    sub = add_command("stream", _stream, "source", "table")
    jobs = ["stage-load", "new-days", "latest-bars", "service-health", "run-progress"]
    sub.add_argument("job", choices=jobs)
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--compact", action="store_true", help="then fold the appended updates"
    )

    sub = add_command("query", _query)
    sub.epilog, sub.formatter_class = (
        _queries_help(),
        argparse.RawDescriptionHelpFormatter,
    )
    sub.add_argument("name", choices=sorted(get_query_catalog()), metavar="NAME")
    sub.add_argument("data_dir")
    sub.add_argument("--output", metavar="PATH")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except Exception as error:
        logging.getLogger(__name__).exception("The command failed.")
        return _report_result(FAILED, error=type(error).__name__)
