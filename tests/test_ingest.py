"""Tests for the ingest jobs and weekly pipelines: output files, reports, reruns and failures."""

import json
import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barmill import hot_keys
from barmill.operators import layouts
from barmill.operators.responses import get_latest_bars_in_ranges
from barmill.plans import ingest as ingest_module
from barmill.plans import weekly
from barmill.plans.ingest import Ingest, create_replay_feed
from barmill.plans.load import load_add_files, load_full_refresh
from barmill.plans.records import RunRecordStore
from barmill.queries import runs
from barmill.schemas import STAGED_FILE_SCHEMA
from barmill.sources.bar_table import BarTable, FileTable, open_table
from barmill.sources.file_writers import write_named_files
from barmill.sources.stage import FolderStage
from barmill.sources.universe import build_ticker_universe
from tests.builders import (
    make_arrow_table,
    day,
    list_relative_files,
    get_physical_plan,
    make_df,
    parse_timestamp,
    write_test_file,
    make_response,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    make_staged_bar,
    make_stored_bar,
    make_api_bar,
)

SATURDAY = day("2025-09-13")
MULTI_WEEK_RANGE = "2025-08-25 2025-09-12"
JANUARY = "2024-01-01 2024-01-31"
FEBRUARY = "2024-02-01 2024-02-29"
TWO_MONTH_RANGE = day("2024-01-01"), day("2024-02-29")


@pytest.fixture
def stage(tmp_path):
    return tmp_path / "stage"


@pytest.fixture
def ingest_of(spark, tmp_path, stage):
    def make_ingest(*response_specs):
        responses = [
            make_response(
                response_id,
                ticker,
                date_range,
                [make_api_bar(bar_date) for bar_date in bar_dates],
            )
            for response_id, (ticker, date_range, *bar_dates) in enumerate(
                response_specs
            )
        ]
        feed = create_replay_feed(make_df(spark, "api_responses", responses))
        return Ingest(feed, str(stage), str(tmp_path / "reports"))

    return make_ingest


def test_incremental_ingest_stages_due_dates_and_reports_failures(
    spark, ingest_of, stage
):
    ingest = ingest_of(
        ("A", MULTI_WEEK_RANGE, "2025-08-28", "2025-08-29", "2025-09-03", "2025-09-02"),
        ("../OUT", MULTI_WEEK_RANGE, "2025-09-02"),
    )
    watermark_bars = [
        make_stored_bar("A", "2025-08-28"),
        make_stored_bar("DONE", "2025-09-12"),
    ]
    tickers_df = build_ticker_universe(spark, ["A", "DONE", "SILENT", "../OUT"])
    existing_file = write_test_file(
        stage, "A_2025-08-25_2025-08-28.parquet", b"earlier increment"
    )
    for _ in range(2):
        run = ingest.increment(
            tickers_df, make_df(spark, "daily_bars", watermark_bars), SATURDAY
        )
        assert list_relative_files(stage) == [
            existing_file.name,
            "A_2025-08-29_2025-08-29.parquet",
            "A_2025-09-02_2025-09-03.parquet",
        ]
    assert existing_file.read_bytes() == b"earlier increment"
    assert not list(stage.parent.glob("OUT*"))
    assert collect_sorted_rows(run.failed_tickers) == [
        ("../OUT", "write_error"),
        ("SILENT", "no_data"),
    ]
    assert json.loads(
        Path(run.folder.removeprefix("file:"), "summary.json").read_text()
    ) == {
        "tickers_analysed": 4,
        "tickers_due": 3,
        "tickers_succeeded": 1,
        "tickers_failed": 2,
        "files_written": 2,
        "files_failed": 1,
        "rows_written": 3,
        "success_rate": pytest.approx(100 / 3),
        "coverage_rate": 25.0,
        "status": "partial",
    }


def test_staged_file_is_sorted_snappy_parquet_with_expected_schema(
    spark, ingest_of, stage
):
    ingest = ingest_of(
        ("A", FEBRUARY, "2024-02-02", "2024-01-31", "2024-02-01"),
        ("A", JANUARY, "2024-01-31", "2024-01-02"),
    )
    layout = layouts.per_ticker(*TWO_MONTH_RANGE)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        ingest.backfill_months(
            build_ticker_universe(spark, ["A"]), *TWO_MONTH_RANGE, layout
        )
    parquet_file = pq.ParquetFile(stage / "A_2024_2024.parquet")
    assert parquet_file.schema_arrow.equals(STAGED_FILE_SCHEMA)
    assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
    bar_dates = [
        f"{timestamp:%m-%d}"
        for timestamp in parquet_file.read()["OHLC_DATE"].to_pylist()
    ]
    assert bar_dates == ["01-02", "01-31", "01-31", "02-01", "02-02"]


def test_task_failure_mid_write_leaves_no_partial_files(spark, stage):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise MemoryError("The task dies halfway.")
            yield batch

    bars = [
        make_staged_bar(ticker, f"2025-01-0{n}", file_key=f"{ticker}_2025.parquet")
        for ticker in "AB"
        for n in (6, 7, 8)
    ]
    file_columns = {"file_ticker": F.col("ticker"), "file_rows": F.lit(3)}
    bars_df = make_df(spark, "staged_bars", bars).coalesce(1).withColumns(file_columns)
    with pytest.raises(Exception, match="got 2 of its 3 rows"):
        write_named_files(bars_df.limit(5), str(stage)).collect()
    assert list_relative_files(stage) == ["A_2025.parquet"]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        results = write_named_files(
            bars_df.mapInArrow(fail_first_attempt, bars_df.schema), str(stage)
        ).collect()
    row_counts = {
        path.name: pq.read_table(path).num_rows for path in stage.glob("*.parquet")
    }
    assert (
        row_counts == {result.file_key: 3 for result in results} and len(results) == 2
    )


def test_out_of_range_bar_is_merged_into_existing_month_file(spark, ingest_of, stage):
    ingest = ingest_of(
        ("A", JANUARY, "2024-01-02", "2024-01-03"),
        ("A", FEBRUARY, "2024-01-31", "2024-02-01"),
    )
    tickers_df = build_ticker_universe(spark, ["A"])
    for month in (JANUARY, FEBRUARY, FEBRUARY):
        ingest.backfill_months(tickers_df, *map(day, month.split()))
    january_timestamps = pq.read_table(stage / "A/A_2024_01.parquet")[
        "OHLC_DATE"
    ].to_pylist()
    assert [timestamp.day for timestamp in january_timestamps] == [2, 3, 31]
    corrupt_file = write_test_file(
        stage, "A/A_2024_01.parquet", b"made-up content that is not Parquet"
    )
    ingest.backfill_months(tickers_df, *map(day, FEBRUARY.split()))
    assert corrupt_file.read_bytes().startswith(b"made-up")


def test_whole_month_backfill_reports_dropped_bars_and_incomplete_tickers(
    spark, ingest_of, stage
):
    ingest = ingest_of(("A", FEBRUARY, "2024-01-31", "2024-02-01"))
    run = ingest.backfill_whole_months(
        build_ticker_universe(spark, ["A"]), *TWO_MONTH_RANGE
    )
    assert list_relative_files(stage) == ["A_2024_02.parquet"]
    assert collect_sorted_rows(run.failed_tickers) == [("A", "incomplete")]
    dropped_bars = spark.read.parquet(f"{run.folder}/dropped_bars").collect()
    assert [bar.ohlc_date.date() for bar in dropped_bars] == [day("2024-01-31")]


def test_resumed_backfill_writes_only_missing_or_empty_files(spark, ingest_of, stage):
    ingest = ingest_of(("A", JANUARY, "2024-01-02"), ("A", FEBRUARY, "2024-02-01"))
    existing_file = write_test_file(stage, "A/A_2024_01.parquet", b"written before")
    write_test_file(stage, "A/A_2024_02.parquet", b"")

    def resume_backfill():
        listing_df = FolderStage(spark, stage).listing()
        return ingest.backfill_whole_months(
            build_ticker_universe(spark, ["A"]),
            *TWO_MONTH_RANGE,
            nested=True,
            already_staged=listing_df,
        )

    assert collect_sorted_rows(resume_backfill().files, "file_key") == [
        ("A/A_2024_02.parquet",)
    ]
    rerun_summary = resume_backfill().summary
    assert (rerun_summary.files_written, rerun_summary.status) == (0, "idle")
    assert existing_file.read_bytes() == b"written before"


def test_stage_is_verified_even_if_ingest_crashes(spark, tmp_path, stage):
    def failing_feed(requests_df):
        raise ConnectionError("The service is down.")

    ingest = Ingest(failing_feed, str(stage), str(tmp_path / "reports"))
    empty_bars_df = make_df(spark, "daily_bars", [])
    result = weekly.ingest_then_verify(
        ingest, build_ticker_universe(spark, ["A"]), empty_bars_df, SATURDAY
    )
    assert (result.run, result.verification.exit_code) == (None, 1)
    report = json.loads(
        next(tmp_path.glob("reports/verification-*/run.json")).read_text()
    )
    assert report["ingest"] == {"status": "crashed", "error": "ConnectionError"}
    assert [check["status"] for check in report["checks"].values()] == ["WARNING"] * 3


@pytest.mark.parametrize("kind", [BarTable, FileTable])
def test_pipeline_restarted_days_later_has_no_missing_or_duplicate_rows(
    spark, ingest_of, tmp_path, monkeypatch, kind
):
    ingest = ingest_of(
        ("A", MULTI_WEEK_RANGE, "2025-09-05", "2025-09-08", "2025-09-09", "2025-09-11")
    )
    tickers_df = build_ticker_universe(spark, ["A"])
    table = kind(spark, tmp_path / "table")
    weekly.ingest_and_load(ingest, tickers_df, table, day("2025-09-06"))
    ingest.increment(tickers_df, table.bars(), day("2025-09-10"))
    for _ in range(2):
        weekly.ingest_and_load(ingest, tickers_df, table, SATURDAY)
        assert [
            timestamp.day
            for (timestamp,) in collect_sorted_rows(table.bars(), "ohlc_date")
        ] == [5, 8, 9, 11]
        # After a completed ingest-and-load run, the next run should not need to list the stage.
        monkeypatch.setattr(FolderStage, "_walk", None)
    assert isinstance(open_table(spark, table.root), kind)
    assert collect_sorted_rows(table.ledger(), "file_key", "rows_loaded") == [
        ("A_2025-09-05_2025-09-05.parquet", 1),
        ("A_2025-09-08_2025-09-09.parquet", 2),
        ("A_2025-09-11_2025-09-11.parquet", 1),
    ]


@pytest.mark.parametrize("mishap", ["write_error", "stop"])
@pytest.mark.parametrize(
    ("kind", "reload"), [(BarTable, load_full_refresh), (FileTable, load_add_files)]
)
def test_partially_staged_ticker_is_restaged_and_loaded_once(
    spark, ingest_of, tmp_path, stage, monkeypatch, kind, reload, mishap
):
    bar_dates = ["2025-08-28", "2025-08-29", "2025-09-02", "2025-09-03", "2025-09-08"]
    ingest = ingest_of(
        ("A", MULTI_WEEK_RANGE, *bar_dates), ("B", MULTI_WEEK_RANGE, *bar_dates)
    )
    tickers_df = build_ticker_universe(spark, ["A", "B"])
    table = kind(spark, tmp_path / "table")
    # Ticker A is missing its first month's file and ticker B its second.
    missing_paths = (
        stage / "A_2025-08-28_2025-08-29.parquet",
        stage / "B_2025-09-02_2025-09-03.parquet",
    )

    def delete_files_and_interrupt(*_):
        for path in missing_paths:
            path.unlink()
        raise KeyboardInterrupt

    if mishap == "stop":
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(ingest_module, "_report", delete_files_and_interrupt)
            weekly.ingest_and_load(ingest, tickers_df, table, day("2025-09-04"))
    else:
        for blocking_dir in missing_paths:
            blocking_dir.mkdir(parents=True)
        weekly.ingest_and_load(ingest, tickers_df, table, day("2025-09-04"))
        assert table.bars().isEmpty() and list_relative_files(stage) == [
            "B_2025-08-28_2025-08-29.parquet"
        ]
        for blocking_dir in missing_paths:
            blocking_dir.rmdir()
    expected = [
        (ticker, parse_timestamp(bar_date)) for ticker in "AB" for bar_date in bar_dates
    ]
    weekly.ingest_and_load(ingest, tickers_df, table, SATURDAY)
    assert collect_sorted_rows(table.bars(), "ticker", "ohlc_date") == expected
    reload(table, FolderStage(spark, stage))
    assert collect_sorted_rows(table.bars(), "ticker", "ohlc_date") == expected


def test_due_date_filter_runs_before_deduplication(spark, ingest_of, monkeypatch):
    physical_plans = []

    def spy(bars_df, *args):
        physical_plans.append(get_physical_plan(bars_df))
        return write_named_files(bars_df, *args)

    monkeypatch.setattr(ingest_module, "write_named_files", spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        ingest = ingest_of(("A", MULTI_WEEK_RANGE, "2025-09-02"))
        ingest.increment(
            build_ticker_universe(spark, ["A"]),
            make_df(spark, "daily_bars", []),
            SATURDAY,
        )
    expected_plan_pattern = (
        r"(?s)partial_max\(struct.*Filter .* >= first#.*from_json.*SortMergeJoin"
    )
    assert re.search(expected_plan_pattern, *physical_plans)


@pytest.fixture
def written(monkeypatch):
    """Capture the bar DataFrames passed to the file writer."""
    captured_dfs = []

    def spy(bars_df, *args):
        captured_dfs.append(bars_df)
        return write_named_files(bars_df, *args)

    monkeypatch.setattr(ingest_module, "write_named_files", spy)
    return captured_dfs


@pytest.mark.parametrize("broadcast_bytes", [-1, "10m"])
def test_yearly_backfill_shuffles_bars_once_and_pre_aggregates_skewed_ticker(
    spark, tmp_path, stage, written, broadcast_bytes
):
    january_bars = [make_api_bar(f"2024-01-{n:02d}") for n in range(1, 31)]
    tickers = [*"ABCDEFGH", *["HOT"] * 50]
    responses = [
        make_response(i, ticker, JANUARY, january_bars)
        for i, ticker in enumerate(tickers)
    ]
    responses_df = spark.read.parquet(
        str(
            write_test_file(
                tmp_path, "landed", make_arrow_table("api_responses", responses)
            )
        )
    )
    ingest = Ingest(
        lambda requests_df: responses_df, str(stage), str(tmp_path / "reports")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        run = ingest.backfill_years(build_ticker_universe(spark, tickers), SATURDAY)
        assert run.summary.rows_written == 9 * 30
        assert count_shuffled_rows(*written) < 1.5 * run.summary.rows_written


@pytest.mark.parametrize("copies", [1, 5])
def test_yearly_backfill_handles_nulls_ties_and_duplicates(
    spark, tmp_path, stage, copies
):
    date_range = "2023-09-14 2025-09-13"
    year_boundary_bars = [
        make_api_bar("2024-12-31", 1.0),
        make_api_bar("2025-01-02", 2.0),
    ]
    responses = [
        make_response(
            1,
            "A",
            date_range,
            [
                make_api_bar("2023-09-13"),
                *year_boundary_bars,
                make_api_bar("2025-09-14"),
                {"c": 9},
            ],
        ),
        make_response(
            2,
            "A",
            JANUARY,
            [make_api_bar("2025-01-02", 3.0), make_api_bar("2025-01-02", None)],
        ),
        # Ties on response ID are broken by the higher open price.
        make_response(3, "B", JANUARY, [make_api_bar("2024-01-02", 4.0, o=11)]),
        make_response(
            3,
            "B",
            JANUARY,
            [make_api_bar("2024-01-02", 5.0)],
            start_date=None,
            end_date=None,
        ),
        make_response(4, None, date_range, year_boundary_bars),
        make_response(5, "UNLISTED", date_range, year_boundary_bars),
        make_response(6, "BLANK", date_range, [], body=None),
    ]
    feed = create_replay_feed(make_df(spark, "api_responses", responses * copies))
    ingest = Ingest(feed, str(stage), str(tmp_path / "reports"))
    assert ingest.backfill_years(
        build_ticker_universe(spark, []), SATURDAY
    ).files.isEmpty()
    tickers_df = build_ticker_universe(spark, ["A", "B", "BLANK", None])
    ingest.backfill_years(tickers_df.union(tickers_df), SATURDAY)
    tables_by_file = {
        name: pq.read_table(stage / name) for name in list_relative_files(stage)
    }
    assert {
        name: bars["CLOSE_PRICE"].to_pylist() for name, bars in tables_by_file.items()
    } == {
        "A_2024.parquet": [1.0],
        "A_2025.parquet": [None],
        "B_2024.parquet": [4.0],
    }


@pytest.mark.parametrize("copies", [1, 5])
def test_tickers_in_same_bucket_are_filtered_by_their_own_ranges(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(hot_keys, "_KEY_BUCKETS", 1)
    dates = [f"2024-01-{n:02d}" for n in range(1, 6)]
    responses = [
        make_response(1, ticker, JANUARY, [make_api_bar(d) for d in dates])
        for ticker in "ABC" * copies
    ]
    index_ranges = ("A", 0, 1), ("A", 1, 1), ("A", 4, 4), ("B", 2, 2)
    ranges_df = spark.createDataFrame(
        [
            (ticker, day(dates[start]), day(dates[end]))
            for ticker, start, end in index_ranges
        ],
        "ticker string, start_date date, end_date date",
    )
    bars_df = get_latest_bars_in_ranges(
        make_df(spark, "api_responses", responses), ranges_df, by_ticker=True
    )
    assert collect_sorted_rows(bars_df, "ticker", "bar_no") == [
        ("A", 0),
        ("A", 1),
        ("A", 4),
        ("B", 2),
    ]


def test_run_reports_match_recorded_run_summary(spark, ingest_of, tmp_path):
    record_store = RunRecordStore(spark, tmp_path / "records", "desk")
    response_specs = ("A", MULTI_WEEK_RANGE, "2025-08-29", "2025-09-02"), (
        "../OUT",
        MULTI_WEEK_RANGE,
        "2025-09-02",
    )
    ingest = replace(ingest_of(*response_specs), records=record_store)
    tickers_df = build_ticker_universe(spark, ["A", "DONE", "SILENT", "../OUT"])
    stored_bars_df = make_df(
        spark, "daily_bars", [make_stored_bar("DONE", "2025-09-12")]
    )
    summary = ingest.increment(tickers_df, stored_bars_df, SATURDAY).summary
    (summary_row,) = runs.run_summary(spark, record_store.folder).collect()
    shared_fields = (
        "tickers_due",
        "tickers_succeeded",
        "files_written",
        "success_rate",
        "status",
    )
    assert [summary_row[name] for name in shared_fields] == [
        getattr(summary, name) for name in shared_fields
    ]
    assert summary_row.failed_tickers == ["../OUT", "SILENT"]
    (report,) = runs.scheduled_run_report(spark, record_store.folder).collect()
    assert report[1:6] == (
        4,
        1,
        2,
        "from 2023-09-14 to 2025-09-12",
        summary.coverage_rate,
    )
    assert (
        json.loads(next(tmp_path.glob("records/reports/*")).read_text())
        == report.asDict()
    )
    eta_rows = collect_sorted_rows(
        runs.running_eta(spark, record_store.folder), "ticker_no", "ticker"
    )
    assert eta_rows == [(1, "../OUT"), (2, "A"), (3, "SILENT")]

    def failing_feed(requests_df):
        # The API key is a dummy value.
        raise ConnectionError("No answer at /bars?apikey=MADE_UP")

    with pytest.raises(ConnectionError):
        replace(ingest, feed=failing_feed).backfill_years(tickers_df, SATURDAY)
    (failure_report,) = runs.failed_run_report(spark, record_store.folder).collect()
    assert (
        failure_report.run_id > report.run_id
        and failure_report.error_message.endswith("apikey=***")
    )
