"""Tests for loading staged files: idempotency, forced reloads, rejects, atomicity and isolation."""

import os

import pyarrow as pa
import pytest

from barmill.functions.times import utc_now
from barmill.operators.history import get_rows_as_of
from barmill.operators.ledger import check_load_counts
from barmill.plans import load
from barmill.sources import bar_table, versioned
from barmill.sources.bar_table import BarTable, FileTable
from barmill.sources.stage import FolderStage
from tests.builders import (
    make_arrow_table,
    day,
    list_relative_files,
    get_physical_plan,
    parse_timestamp,
    write_test_file,
    collect_sorted_rows,
    settings,
    make_staged_bar,
    make_staged_table,
    make_stored_bar,
)

INCREMENTAL_LOADS = [
    (load.load_full_ingest, BarTable),
    (load.load_new_keys, BarTable),
    (load.load_merge, BarTable),
    (load.load_add_files, FileTable),
]


@pytest.fixture
def folder(tmp_path):
    bars = [
        make_staged_bar("A", "2025-01-02", 1.0),
        make_staged_bar("A", "2025-02-03", 2.0),
    ]
    os.utime(write_test_file(tmp_path / "stage", "A_2025.parquet", bars), (0, 0))
    return tmp_path / "stage"


@pytest.fixture
def stage(spark, folder):
    return FolderStage(spark, folder)


@pytest.fixture
def table(spark, tmp_path):
    return BarTable(spark, tmp_path / "table")


def collect_close_prices(bars_df):
    return [
        float(close)
        for _, close in collect_sorted_rows(bars_df, "ohlc_date", "close_price")
    ]


@pytest.mark.parametrize(
    ("job", "kind"), [*INCREMENTAL_LOADS, (load.load_full_refresh, BarTable)]
)
def test_load_is_atomic_and_idempotent(spark, tmp_path, stage, monkeypatch, job, kind):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = kind(spark, tmp_path / "table")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versioned, "write_json", raise_interrupt)
        job(table, stage)
    assert list_relative_files(tmp_path / "table")
    assert table.bars().isEmpty() and table.ledger().isEmpty()
    for _ in range(2):
        job(table, stage)
        assert collect_close_prices(table.bars()) == [1, 2]
    count_checks_df = check_load_counts(table.loads(), table.ledger(), table.bars())
    assert collect_sorted_rows(count_checks_df, "load_id", "status") == [
        (1, "PASSED"),
        (2, "PASSED"),
    ]
    assert list_relative_files(tmp_path / "stage") == ["A_2025.parquet"]


def test_reloads_files_when_forced_or_modified(table, stage, folder):
    load.load_full_ingest(table, stage)
    after_first_load = utc_now()
    load.load_full_ingest(table, stage, force=True)
    write_test_file(folder, "A_2025.parquet", [make_staged_bar("A", "2025-03-03", 3.0)])
    load.load_full_ingest(table, stage)
    assert collect_close_prices(table.bars()) == [1, 1, 2, 2, 3]
    assert collect_close_prices(
        get_rows_as_of(table.bars(), table.loads(), after_first_load)
    ) == [1, 2]


def test_file_modified_after_listing_is_deferred_to_next_load(
    spark, table, stage, folder
):
    stale_stage = FolderStage(spark, folder, inventory=stage.listing())
    write_test_file(folder, "A_2025.parquet", [make_staged_bar("A", "2025-03-03", 3.0)])
    stale_result = load.load_full_ingest(table, stale_stage)
    assert collect_sorted_rows(stale_result.files, "load_status") == [("LOAD_FAILED",)]
    load.load_full_ingest(table, stage)
    assert collect_close_prices(table.bars()) == [3]


def test_invalid_rows_and_files_are_recorded_without_failing_load(table, stage, folder):
    mixed_validity_bars = [
        make_staged_bar("B", "2025-03-03", close) for close in (3.0, 1e9, None)
    ]
    write_test_file(folder, "B_2025.parquet", mixed_validity_bars)
    write_test_file(folder, "C_2025.parquet", b"")
    write_test_file(folder, "D_2025.parquet", [])
    write_test_file(folder, "notes.txt", b"ignored")
    result = load.load_full_ingest(table, stage)
    assert collect_sorted_rows(
        result.files, "file_key", "load_status", "rows_loaded", "first_error"
    ) == [
        ("A_2025.parquet", "LOADED", 2, None),
        ("B_2025.parquet", "LOADED", 1, "overflow"),
        ("C_2025.parquet", "LOAD_FAILED", 0, "Parquet file size is 0 bytes"),
        ("D_2025.parquet", "LOAD_FAILED", 0, "no_rows"),
    ]
    assert collect_sorted_rows(
        table.quarantine(), "row_no", "close_price", "reject_reason"
    ) == [
        (1, 1e9, "overflow"),
        (2, None, "null_value"),
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [(load.load_full_refresh, BarTable), (load.load_add_files, FileTable)],
)
def test_unreachable_file_fails_load_and_leaves_table_unchanged(
    spark, tmp_path, stage, job, kind
):
    table = kind(spark, tmp_path / "table")
    job(table, stage)
    listing_df = stage.listing().replace("A_2025.parquet", "unreachable.parquet")
    with pytest.raises(Exception, match="Cannot reach"):
        job(table, FolderStage(spark, stage.root, inventory=listing_df))
    assert (collect_close_prices(table.bars()), table.current().number) == ([1, 2], 1)


def test_file_with_no_valid_rows_is_quarantined_once_per_version(table, stage, folder):
    for close in (1e9, 2e9):
        write_test_file(
            folder, "B_2025.parquet", [make_staged_bar("B", "2025-03-03", close)]
        )
        for _ in range(2):
            load.load_full_ingest(table, stage)
    assert collect_close_prices(table.quarantine()) == [1e9, 2e9]
    load.load_full_refresh(table, stage)
    assert collect_close_prices(table.quarantine()) == [2e9]


def test_merge_does_not_overwrite_newer_rows_with_older_file(table, stage, folder):
    os.utime(
        write_test_file(
            folder, "corrected.parquet", [make_staged_bar("A", "2025-01-02", 20.0)]
        ),
        (0, 200),
    )
    load.load_merge(table, stage)
    stale_bars = [
        make_staged_bar("A", bar_date, 10.0)
        for bar_date in ("2025-01-02", "2025-02-03")
    ]
    os.utime(write_test_file(folder, "stale.parquet", stale_bars), (0, 100))
    assert collect_sorted_rows(load.load_merge(table, stage).files, "rows_loaded") == [
        (1,)
    ]
    assert collect_close_prices(table.bars()) == [20, 10]


def test_full_refresh_from_empty_stage_leaves_table_unchanged(
    spark, table, stage, tmp_path
):
    load.load_full_ingest(table, stage)
    with pytest.raises(load.EmptyStageError):
        load.load_full_refresh(table, FolderStage(spark, tmp_path / "nothing"))
    assert collect_close_prices(table.bars()) == [1, 2]
    load.load_full_refresh(
        table, FolderStage(spark, write_test_file(tmp_path, "notes/a.txt", b"").parent)
    )
    assert table.bars().isEmpty()


def test_merge_rewrites_only_affected_partitions_and_preserves_snapshots(
    table, stage, folder
):
    for _ in range(2):
        load.load_full_ingest(table, stage, force=True)
    snapshot_df = table.bars()
    january_range = day("2025-01-01"), day("2025-01-31")
    january_files = sorted(table.bars_between(*january_range).inputFiles())
    write_test_file(
        folder,
        "A_2025_02.parquet",
        [make_staged_bar("A", f"2025-02-0{n}", 5.0) for n in (3, 4)],
    )
    load.load_merge(table, stage)
    assert collect_close_prices(table.bars()) == [1, 1, 5, 5]
    assert collect_close_prices(snapshot_df) == [1, 1, 2, 2]
    assert sorted(table.bars_between(*january_range).inputFiles()) == january_files
    assert ["bar_month=1/" in path for path in january_files] == [True, True]


def test_clone_continues_load_id_sequence_and_leaves_source_unchanged(
    spark, tmp_path, stage
):
    source_bars = make_arrow_table(
        "daily_bars", [make_stored_bar("A", "2025-01-02", 9, load_id=2**40)]
    )
    source_path = write_test_file(tmp_path, "old/bars.parquet", source_bars)
    original_bytes = source_path.read_bytes()
    table = BarTable.clone(spark, tmp_path / "clone", source_path)
    assert load.load_merge(table, stage).load_id == 2**40 + 1
    assert collect_close_prices(table.bars()) == [1, 2]
    assert (list_relative_files(source_path.parent), source_path.read_bytes()) == (
        ["bars.parquet"],
        original_bytes,
    )
    with pytest.raises(FileExistsError):
        BarTable.clone(spark, tmp_path / "clone", source_path)


def test_add_files_copies_valid_files_byte_for_byte(spark, tmp_path, stage, folder):
    lowercase_column_table = make_staged_table([]).rename_columns({"TICKER": "ticker"})
    write_test_file(folder, "B_2025.parquet", lowercase_column_table)
    result = load.load_add_files(FileTable(spark, tmp_path / "table"), stage)
    copied_contents = [path.read_bytes() for path in tmp_path.glob("table/files/*/*")]
    assert copied_contents == [(folder / "A_2025.parquet").read_bytes()]
    errors = collect_sorted_rows(result.files, "first_error")
    assert errors == [(None,), ("Missing or mistyped columns: TICKER",)]


def test_added_files_are_scanned_with_predicate_pushdown_and_column_pruning(
    spark, tmp_path, stage
):
    table = FileTable(spark, tmp_path / "table")
    load.load_add_files(table, stage)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            table.bars().filter("ticker = 'A'").select("close_price")
        )
    assert (
        "EqualTo(TICKER,A)" in plan
        and "struct<TICKER:string,CLOSE_PRICE:double" in plan
    )
    assert "Arrow" not in plan and "Join" not in plan
    assert table.bars(after_load=1).isEmpty()


def test_many_small_added_files_are_listed_and_read_on_executors(
    spark, tmp_path, stage, folder
):
    content = (folder / "A_2025.parquet").read_bytes()
    for n in range(2000):
        write_test_file(folder, f"A_{n}.parquet", content)
    table = FileTable(spark, tmp_path / "table")
    load.load_add_files(table, stage)
    bars_df = table.bars()
    assert not [path for path in bars_df.inputFiles() if "/table/files/" in path]
    assert collect_sorted_rows(bars_df.groupBy("close_price").count()) == [
        (1, 2001),
        (2, 2001),
    ]


def test_added_files_return_same_rows_regardless_of_directory_layout(
    spark, tmp_path, stage, folder, monkeypatch
):
    for n in range(8):
        write_test_file(
            folder,
            f"B_{n}.parquet",
            [make_staged_bar("B", "2025-03-09 02:30", float(n) or None)],
        )
    external_bars = make_staged_table([make_staged_bar("C", "2025-03-09 02:30")])
    utc_timestamps = external_bars["OHLC_DATE"].cast(pa.timestamp("us", "UTC"))
    write_test_file(
        folder,
        "C_zoned.parquet",
        external_bars.set_column(1, "OHLC_DATE", utc_timestamps),
    )
    write_test_file(
        folder,
        "C_namesakes.parquet",
        external_bars.append_column("ticker", pa.array([1])),
    )
    write_test_file(folder, "C_empty.parquet", [])
    table = FileTable(spark, tmp_path / "table")
    load.load_add_files(table, stage)
    monkeypatch.setattr(bar_table, "_MANY_FILES", 2)
    monkeypatch.setattr(bar_table, "_FILES_PER_FOLDER", 4)
    load.load_add_files(table, stage, force=True)
    load_dirs = list(tmp_path.glob("table/files/000002-*"))
    assert len(load_dirs) > 1 and table.obsolete_folders() == []
    # Simulate a partially written temp file left behind by a failed task.
    write_test_file(load_dirs[0], ".lost.draft", b"PAR1")
    first_df = table.bars().filter("load_id = 1")
    second_df = table.bars(after_load=1)
    assert (
        collect_sorted_rows(first_df, "load_id")
        + collect_sorted_rows(second_df, "load_id")
        == [(1,)] * 12 + [(2,)] * 12
    )
    assert first_df.drop("load_id").exceptAll(second_df.drop("load_id")).isEmpty()


@pytest.mark.parametrize("extra_column", ["ticker", "venue"])
def test_externally_written_files_load_identically_in_both_modes(
    spark, tmp_path, table, extra_column
):
    bars = make_staged_table([make_staged_bar("A", "2025-03-09 02:30", 7.0)])
    external_bars = (
        bars.set_column(
            0, "TICKER", bars["TICKER"].cast(pa.large_string()).dictionary_encode()
        )
        .set_column(1, "OHLC_DATE", bars["OHLC_DATE"].cast(pa.timestamp("us", "UTC")))
        .append_column(extra_column, pa.array([1]))
    )
    stage = FolderStage(
        spark, write_test_file(tmp_path, "foreign/A_2025.parquet", external_bars).parent
    )
    file_table = FileTable(spark, tmp_path / "files")
    load.load_full_ingest(table, stage)
    load.load_add_files(file_table, stage)
    columns = "ticker", "ohlc_date", "close_price"
    expected = [("A", parse_timestamp("2025-03-09 02:30"), 7)]
    assert (
        collect_sorted_rows(table.bars(), *columns)
        == collect_sorted_rows(file_table.bars(), *columns)
        == expected
    )
    load.load_add_files(file_table, stage, force=True)
    assert collect_sorted_rows(file_table.bars(), "load_id", "file_key") == [
        (n, "A_2025.parquet") for n in (1, 2)
    ]


def test_load_modes_cannot_be_mixed_in_one_table(spark, table, stage):
    load.load_full_ingest(table, stage)
    with pytest.raises(ValueError, match="FULL_INGEST"):
        load.load_add_files(FileTable(spark, table.root), stage)


def test_both_load_modes_report_same_row_counts(spark, tmp_path, stage):
    report_df = load.compare_load_modes(spark, stage, tmp_path / "reports")
    assert collect_sorted_rows(
        report_df, "load_mode", "files_loaded", "total_rows", "counts_agree"
    ) == [
        ("ADD_FILES_COPY", 1, 2, True),
        ("FULL_INGEST", 1, 2, True),
    ]
    assert all(row.rows_per_second > 0 for row in report_df.collect())


def test_second_concurrent_commit_is_rejected(table):
    first_txn = versioned.Transaction(table)
    second_txn = versioned.Transaction(table)
    first_txn.commit()
    with pytest.raises(versioned.ConcurrentModificationError):
        second_txn.commit()
