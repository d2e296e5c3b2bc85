"""Test table and stage maintenance: clustering, compaction, rollback, repair, validation, purge."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from barmill import hot_keys
from barmill.functions.times import utc_now
from barmill.plans import maintenance, screening, verification
from barmill.plans.load import load_full_ingest
from barmill.plans.purge import purge_stage
from barmill.sources.bar_table import BarTable
from barmill.sources.datasets import read_table
from barmill.sources.stage import FolderStage
from barmill.sources.versioned import PartitionSpec
from tests.builders import (
    make_arrow_table,
    day,
    list_relative_files,
    make_df,
    write_test_file,
    make_response,
    collect_sorted_rows,
    settings,
    count_shuffled_rows,
    make_staged_bar,
    make_stored_bar,
    make_api_bar,
)


def make_cloned_table(spark, base_dir, bars, ledger=()):
    """Return a table cloned from a source that has one Parquet file per row."""
    for i, bar in enumerate(bars):
        write_test_file(
            base_dir, f"old/{i}.parquet", make_arrow_table("daily_bars", [bar])
        )
    ledger_path = write_test_file(
        base_dir, "ledger.parquet", make_arrow_table("load_results", ledger)
    )
    return BarTable.clone(spark, base_dir / "table", base_dir / "old", ledger_path)


def test_clustered_output_is_sorted_complete_and_partition_pruned(
    spark, awkward_dir, tmp_path
):
    bars_df = read_table(spark, awkward_dir, "daily_bars")
    path = f"{tmp_path}/clustered"
    maintenance.write_clustered(bars_df, path)
    assert collect_sorted_rows(
        maintenance.read_clustered(spark, path), *bars_df.columns
    ) == collect_sorted_rows(bars_df)
    for file in tmp_path.rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["ticker"], row["ohlc_date"]) for row in rows]
        assert keys == sorted(keys)
        # Corrupt the other month partitions so that the read fails unless they are pruned.
        if file.parent.name not in ("bar_month=12", "bar_month=1"):
            file.write_bytes(b"unreadable")
    date_range = day("2024-12-30"), day("2025-01-02")
    expected = collect_sorted_rows(
        bars_df.filter(bars_df.ohlc_date.cast("date").between(*date_range))
    )
    assert (
        collect_sorted_rows(
            maintenance.read_clustered(spark, path, date_range), *bars_df.columns
        )
        == expected
        != []
    )


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, tmp_path):
    bars = [
        make_stored_bar("A", f"2025-0{n % 2 + 1}-03", load_id=n // 4) for n in range(10)
    ]
    table = make_cloned_table(spark, tmp_path, bars)
    before_df = table.bars()
    assert collect_sorted_rows(
        maintenance.describe_month_partitions(table), "n_files"
    ) == [(5,), (5,)]
    maintenance.compact(table)
    partition_stats = collect_sorted_rows(maintenance.describe_month_partitions(table))
    assert partition_stats == [("2025-01", 5, 3, 50, 1), ("2025-02", 5, 3, 50, 1)]
    assert (len(before_df.inputFiles()), len(table.bars().inputFiles())) == (10, 2)
    assert collect_sorted_rows(table.bars()) == collect_sorted_rows(before_df)


def test_second_compaction_rewrites_only_fragmented_partitions(spark, tmp_path):
    table = make_cloned_table(
        spark,
        tmp_path,
        [make_stored_bar("A", "2025-01-03"), make_stored_bar("A", "2025-02-03")],
    )
    maintenance.compact(table)
    january_files = [
        path for path in table.bars().inputFiles() if "bar_month=1/" in path
    ]
    write_test_file(
        tmp_path, "stage/A_2025.parquet", [make_staged_bar("A", "2025-02-04")]
    )
    load_full_ingest(table, FolderStage(spark, tmp_path / "stage"))
    expected = collect_sorted_rows(table.bars()), collect_sorted_rows(table.ledger())
    maintenance.compact(table)
    files = table.bars().inputFiles()
    assert len(files) == 2 and set(january_files) < set(files)
    assert (
        collect_sorted_rows(table.bars()),
        collect_sorted_rows(table.ledger()),
    ) == expected
    obsolete_dirs = [
        directory.split("/")[-2:] for directory in table.obsolete_folders()
    ]
    assert [dataset for dataset, _ in obsolete_dirs] == ["bars", "ledger"]
    assert not any(
        name in str(files + table.ledger().inputFiles()) for _, name in obsolete_dirs
    )


def test_cached_latest_dates_reflect_loads_and_rollbacks(spark, tmp_path):
    bars = [
        make_stored_bar("A", "2025-01-02", load_id=1),
        make_stored_bar("A", "2025-01-09", load_id=2),
    ]
    table = make_cloned_table(
        spark, tmp_path, bars, [{"load_id": 1, "load_status": "LOADED"}]
    )

    def get_latest_days():
        return [
            (ticker, timestamp.day, load_id)
            for ticker, timestamp, load_id in collect_sorted_rows(table.latest_days())
        ]

    table.remember_latest_days()
    assert get_latest_days() == [("A", 9, 2)]
    load_runs_df = make_df(spark, "load_runs", [{"load_id": 1, "success": True}])
    maintenance.rollback_incomplete_loads(table, load_runs_df)
    assert get_latest_days() == [("A", 2, 1)]
    table.remember_latest_days()
    write_test_file(
        tmp_path, "stage/B_2025.parquet", [make_staged_bar("B", "2025-01-03")]
    )
    load_full_ingest(table, FolderStage(spark, tmp_path / "stage"))
    assert get_latest_days() == [("A", 2, 1), ("B", 3, 3)]


def test_compaction_that_loses_rows_is_not_committed(spark, tmp_path, monkeypatch):
    table = make_cloned_table(spark, tmp_path, [make_stored_bar("A", "2025-01-03")] * 2)
    monkeypatch.setattr(
        PartitionSpec, "arrange", lambda spec, df: spec.add_columns(df.distinct())
    )
    with pytest.raises(maintenance.RowsChangedError):
        maintenance.compact(table)
    assert table.bars().count() == 2


def test_rollback_removes_only_incomplete_loads_and_is_idempotent(spark, tmp_path):
    days_by_load = [(1, "02"), (2, "02"), (2, "03"), (2, "03"), (3, "03"), (4, "02")]
    bars = [
        make_stored_bar("A", f"2025-01-{n}", load_id=load_id)
        for load_id, n in days_by_load
    ]
    ledger = [{"load_id": load_id, "load_status": "LOADED"} for load_id in (1, 2, 4)]
    load_runs_df = make_df(
        spark, "load_runs", [{"load_id": n, "success": n != 2} for n in (1, 2, 3)]
    )
    table = make_cloned_table(spark, tmp_path, bars, ledger)
    write_test_file(
        tmp_path, "stage/B_2025.parquet", [make_staged_bar("B", "2025-01-02")]
    )
    load_full_ingest(table, FolderStage(spark, tmp_path / "stage"))
    assert collect_sorted_rows(
        maintenance.rollback_incomplete_loads(table, load_runs_df)
    ) == [
        (2, "failed", 3, 1),
        (3, "no_ledger", 1, 1),
        (4, "unrecorded", 1, 0),
    ]
    assert maintenance.rollback_incomplete_loads(table, load_runs_df).isEmpty()
    assert collect_sorted_rows(table.bars(), "ticker", "load_id") == [
        ("A", 1),
        ("B", 5),
    ]
    assert table.rolled_back().count() == 5
    table_without_ledger = BarTable.clone(spark, tmp_path / "other", tmp_path / "old")
    with pytest.raises(ValueError, match="without its ledger"):
        maintenance.rollback_incomplete_loads(table_without_ledger, load_runs_df)


def test_gap_repair_is_idempotent_and_requests_remaining_gaps(spark, tmp_path):
    dates = [f"2025-01-{n:02d}" for n in (2, 3, 6, 7, 8)]
    table = make_cloned_table(
        spark,
        tmp_path,
        [make_stored_bar("A", dates[0]), make_stored_bar("A", dates[-1])],
    )
    calendar_df = make_df(
        spark, "trading_days", [{"trade_date": day(date_str)} for date_str in dates]
    )
    api_bars = [
        make_api_bar(dates[0], 77.0),
        make_api_bar(dates[2], None),
        make_api_bar(dates[3], 7.0),
    ]
    responses_df = make_df(
        spark,
        "api_responses",
        [make_response(1, "A", f"{dates[0]} {dates[-1]}", api_bars)],
    )
    for _ in range(2):
        result = maintenance.repair_gaps(
            table, calendar_df, responses_df, tmp_path / "reports"
        )
        assert collect_sorted_rows(result.requests) == [
            ("A", day(dates[1]), day(dates[2]))
        ]
        assert collect_sorted_rows(table.bars(), "close_price", "load_id") == [
            (7, 2),
            (10, 1),
            (10, 1),
        ]


def test_verification_reports_failed_files_tickers_and_recent_keys(spark, tmp_path):
    keys = [f"T{i:02d}_2025.parquet" for i in range(12)]
    for key in keys:
        write_test_file(
            tmp_path / "stage",
            key,
            b"" if key == keys[1] else [make_staged_bar("T", "2025-01-02")],
        )
    stage = FolderStage(spark, tmp_path / "stage")
    result = verification.verify_stage(stage, utc_now(), tmp_path / "reports")
    assert (result.overall_status, result.exit_code) == ("FAILED", 2)
    assert result.checks["freshness"]["recent_keys"] == keys[:10]
    files_df = spark.read.parquet(f"{result.folder}/files")
    assert collect_sorted_rows(files_df.filter("status = 'FAILED'"), "file_key") == [
        (keys[1],)
    ]
    assert files_df.filter("readable").first().column_types[:2] == [
        "string",
        "timestamp[us]",
    ]
    ticker_rows = spark.read.parquet(f"{result.folder}/tickers").collect()
    assert [row.ticker for row in ticker_rows] == [key[:3] for key in keys]

    next_week = utc_now() + timedelta(days=7)
    spot_check_result = verification.verify_stage(
        stage, next_week, tmp_path / "reports", spot_check=True
    )
    assert (
        spot_check_result.checks["format"]["files_passed"],
        spot_check_result.overall_status,
    ) == (3, "WARNING")


def test_error_in_one_check_does_not_fail_other_checks(spark, tmp_path, monkeypatch):
    write_test_file(
        tmp_path, "stage/A_2025.parquet", [make_staged_bar("A", "2025-01-02")]
    )
    monkeypatch.setattr(
        verification, "inspect_files", lambda files_df: files_df.select("absent")
    )
    stage = FolderStage(spark, tmp_path / "stage")
    result = verification.verify_stage(stage, utc_now(), tmp_path / "reports")
    assert [check["status"] for check in result.checks.values()] == [
        "PASSED",
        "FAILED",
        "PASSED",
    ]


def test_rejected_responses_are_quarantined_with_body(spark, tmp_path):
    date_range = "2025-01-02 2025-01-02"
    responses = [
        make_response(1, "A", date_range, [make_api_bar("2025-01-02")]),
        make_response(2, "A", date_range, [], body="{"),
    ]
    screening.validate_responses(make_df(spark, "api_responses", responses), tmp_path)
    quarantine_df = spark.read.parquet(str(next(tmp_path.glob("*/quarantined=true"))))
    assert collect_sorted_rows(quarantine_df, "response_id", "outcome", "body") == [
        (2, "malformed", "{")
    ]


def test_rule_check_reports_violation_counts_per_rule(spark, tmp_path):
    rows = [
        make_staged_bar("A", "2025-01-02", close) for close in (10.0, None, 0.0, 100.0)
    ]
    assert (
        screening.check_bar_rules(make_df(spark, "staged_bars", rows), tmp_path).count()
        == 3
    )
    assert json.loads(next(tmp_path.glob("*/summary.json")).read_text()) == {
        "rows_checked": 4,
        "missing_value": 1,
        "price_not_positive": 1,
        "low_too_high": 1,
        "high_too_low": 1,
        "negative_volume": 0,
    }


def test_reload_replaces_restated_dates_and_requests_remaining_dates(spark, tmp_path):
    dates = [f"2025-01-{n:02d}" for n in range(6, 12)]
    table = make_cloned_table(
        spark,
        tmp_path,
        [
            make_stored_bar(ticker, bar_date, 20)
            for ticker in "AAB"
            for bar_date in dates
        ],
    )
    restated_dates = {"A": [*dates[:5], "2025-01-13"], "B": dates[:4]}
    responses = [
        make_response(
            response_id,
            ticker,
            "2025-01-01 2025-01-31",
            [make_api_bar(bar_date) for bar_date in restated_dates[ticker]],
        )
        for response_id, ticker in enumerate(restated_dates)
    ]
    for _ in range(2):
        responses_df = make_df(spark, "api_responses", responses)
        maintenance.reload_restated(table, responses_df, tmp_path / "reports")
        counts = collect_sorted_rows(
            table.bars().groupBy("ticker", "close_price").count()
        )
        assert counts == [("A", 10, 5), ("A", 20, 2), ("B", 20, 6)]
    requests_df = spark.read.parquet(f"{tmp_path}/reports/*/requests")
    assert collect_sorted_rows(requests_df) == [("A", day(dates[5]), day(dates[5]))]


def test_reload_excludes_unaffected_tickers_from_joins(spark, tmp_path, monkeypatch):
    dates = [f"2025-01-{n:02d}" for n in range(6, 11)]
    tickers = "ABCDEFGHIJ"
    stored_bars = [
        make_stored_bar(ticker, bar_date, 20 if ticker == "A" else 10)
        for ticker in tickers
        for bar_date in dates
    ]
    date_range = "2025-01-01 2025-01-31"
    api_bars = [make_api_bar(bar_date) for bar_date in dates]
    responses = [
        make_response(response_id, ticker, date_range, api_bars)
        for response_id, ticker in enumerate(tickers)
    ]
    captured_dfs = {}
    original_newest_bars = maintenance.newest_bars
    original_arrange = PartitionSpec.arrange
    monkeypatch.setattr(
        maintenance,
        "newest_bars",
        lambda df: original_newest_bars(captured_dfs.setdefault("served", df)),
    )
    monkeypatch.setattr(
        PartitionSpec,
        "arrange",
        lambda spec, df: original_arrange(spec, captured_dfs.setdefault("written", df)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        responses_df = make_df(spark, "api_responses", responses)
        maintenance.reload_restated(
            make_cloned_table(spark, tmp_path, stored_bars),
            responses_df,
            tmp_path / "reports",
        )
        assert count_shuffled_rows(captured_dfs["written"]) < 3 * len(dates)
    assert captured_dfs["written"].count() == len(stored_bars)
    assert set(collect_sorted_rows(captured_dfs["served"], "ticker")) == {("A",)}


@pytest.mark.parametrize("one_bucket", [False, True])
def test_reload_handles_nulls_ties_and_stale_responses(
    spark, tmp_path, monkeypatch, one_bucket
):
    if one_bucket:
        monkeypatch.setattr(hot_keys, "_KEY_BUCKETS", 1)
    dates = [f"2025-01-{n:02d}" for n in range(6, 11)]
    # Each tuple is (response_id, open, close). Ties on response_id resolve to the higher open.
    history_by_ticker = {
        "DOWN": [(1, 10, 20.0), (2, 10, -1.0), (3, 10, 10.0)],
        "UP": [(4, 10, 20.0), (5, 10, 40.0), (5, 10, 40.0)],
        "TIED": [(6, 11, 10.0), (6, 10, 20.0)],
        "TIED_BACK": [(7, 11, 20.0), (7, 10, 40.0)],
        "UNDONE": [(8, 10, 10.0), (9, 10, 20.0)],
        "BLANK": [(10, 10, 10.0), (11, 10, 0.0), (12, 10, None)],
        "EDGE": [(13, 10, 16.0)],
        None: [(14, 10, 10.0)],
    }
    responses = [
        make_response(
            response_id,
            ticker,
            "2025-01-01 2025-01-31",
            [make_api_bar(bar_date, close_price, o=open_price) for bar_date in dates],
        )
        for ticker, history in history_by_ticker.items()
        for response_id, open_price, close_price in history
    ]
    bars = [
        {},
        {"ticker": "UP"},
        *(
            make_stored_bar(ticker, bar_date, 20)
            for ticker in history_by_ticker
            for bar_date in dates
        ),
    ]
    source_path = write_test_file(
        tmp_path, "old.parquet", make_arrow_table("daily_bars", bars * 2)
    )
    table = BarTable.clone(spark, tmp_path / "table", source_path)
    reports_dir = tmp_path / "reports"
    noop_result = maintenance.reload_restated(
        table, make_df(spark, "api_responses", []), reports_dir
    )
    assert noop_result.days.isEmpty() and table.current().number == 1
    result = maintenance.reload_restated(
        table, make_df(spark, "api_responses", responses), reports_dir
    )
    assert collect_sorted_rows(result.requests) == [("UP", None, None)]
    assert collect_sorted_rows(
        table.bars().groupBy("ticker", "close_price", "load_id").count()
    ) == [
        (None, None, None, 2),
        (None, 20, 1, 10),
        ("BLANK", 20, 1, 10),
        ("DOWN", 10, 2, 5),
        ("EDGE", 20, 1, 10),
        ("TIED", 10, 2, 5),
        ("TIED_BACK", 20, 1, 10),
        ("UNDONE", 20, 1, 10),
        ("UP", None, None, 2),
        ("UP", 40, 2, 5),
    ]


def test_purge_deletes_only_loaded_file_versions_and_defaults_to_dry_run(
    spark, tmp_path
):
    stage_dir = tmp_path / "stage"
    bars = [make_staged_bar("A", "2025-01-02")]
    for name in ("done", "locked", "rewritten"):
        write_test_file(stage_dir, f"{name}.parquet", bars)
    write_test_file(stage_dir, "failed.parquet", b"")
    stage = FolderStage(spark, stage_dir)
    table = BarTable(spark, tmp_path / "table")
    load_full_ingest(table, stage)
    write_test_file(stage_dir, "rewritten.parquet", bars * 50)

    def delete_batch(batch):
        keys = [file.file_key for file in batch]
        if keys == ["locked.parquet"]:
            raise PermissionError("still held")
        assert keys == ["done.parquet", "locked.parquet"]
        (stage_dir / "done.parquet").unlink()
        return {"locked.parquet": "PermissionError: held"}

    dry_run_df = purge_stage(stage, table.ledger(), tmp_path / "reports")
    assert dry_run_df.filter("outcome = 'PURGEABLE'").count() == 2
    assert len(list_relative_files(stage_dir)) == 4
    outcomes_df = purge_stage(stage, table.ledger(), tmp_path / "reports", delete_batch)
    assert collect_sorted_rows(outcomes_df, "file_key", "outcome", "error") == [
        ("done.parquet", "DELETED", None),
        ("failed.parquet", "KEPT", None),
        ("locked.parquet", "KEPT", "PermissionError: held"),
        ("rewritten.parquet", "KEPT", None),
    ]
    rerun_df = purge_stage(stage, table.ledger(), tmp_path / "reports", delete_batch)
    assert rerun_df.filter("outcome = 'DELETED'").isEmpty()
    assert collect_sorted_rows(rerun_df.dropna(), "batch_no", "error") == [
        (1, "PermissionError: still held")
    ]
