"""Test raw-file queries against direct PyArrow reads, and test directory-backed stages."""

import io
import os
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barmill.plans.screening import scan_stage
from barmill.plans.upgrade import migrate_stage_schema
from barmill.queries import loads, stage, streams
from barmill.schemas import BAR_COLUMNS, STAGED_FILE_SCHEMA
from barmill.sources import filesystem, parquet_files
from barmill.sources.file_writers import CopyDestinations, copy_valid_files
from barmill.sources.log_files import read_log_files
from barmill.sources.parquet_files import inspect_files, read_files, scan_files
from barmill.sources.stage import FolderStage
from tests.builders import (
    list_relative_files,
    to_parquet_bytes,
    write_test_file,
    collect_sorted_rows,
    settings,
    make_staged_bar,
    make_staged_table,
)
from tests.comparison import assert_same_rows

ROW_SCHEMA = pa.schema(
    [
        ("file_key", pa.string()),
        ("row_no", pa.int64()),
        *zip(BAR_COLUMNS, STAGED_FILE_SCHEMA.types),
    ]
)
STAGED_PRICE_COLUMNS = {
    name for name in STAGED_FILE_SCHEMA.names if name.endswith("PRICE")
}


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_raw_files(data_dir):
    return pq.read_table(f"{data_dir}/raw_files.parquet").to_pylist()


def read_parquet_objects(data_dir):
    """Yield (file, table) for each .parquet object, with table set to None if it is unreadable."""
    for file in read_raw_files(data_dir):
        if file["file_key"].endswith(".parquet"):
            try:
                yield file, pq.ParquetFile(io.BytesIO(file["file_bytes"])).read()
            except (OSError, pa.ArrowInvalid):
                yield file, None


def is_valid_table(table):
    return (
        table is not None
        and table.num_rows > 0
        and STAGED_PRICE_COLUMNS <= set(table.column_names)
    )


def build_expected_rows(data_dir, get_column_values):
    rows = []
    for file, table in read_parquet_objects(data_dir):
        if table is not None:
            columns = [
                get_column_values(table, field) or [None] * len(table)
                for field in STAGED_FILE_SCHEMA
            ]
            rows += [(file["file_key"], n, *row) for n, row in enumerate(zip(*columns))]
    return pa.Table.from_pylist(
        [dict(zip(ROW_SCHEMA.names, row)) for row in rows], ROW_SCHEMA
    )


def test_scan_matches_columns_by_exact_name_and_type(spark, data_dir):
    def get_matching_column(table, field):
        return table[field.name].to_pylist() if field in list(table.schema) else None

    assert_same_rows(
        stage.staged_scan_by_name(spark, data_dir),
        build_expected_rows(data_dir, get_matching_column),
    )


def test_schema_migration_converts_every_schema_version(spark, data_dir):
    def to_timestamp(value, stored_type):
        if isinstance(value, str):
            value = int(value) if value.isascii() and value.isdigit() else None
        if not isinstance(value, int):
            return value
        unit = "seconds" if stored_type == pa.int32() else "milliseconds"
        return datetime(1970, 1, 1) + timedelta(**{unit: value})

    def get_migrated_column(table, field):
        column = {name.upper(): table[name] for name in table.column_names}.get(
            field.name
        )
        if column is None or field.name != "OHLC_TIMESTAMP":
            return column and column.to_pylist()
        return [to_timestamp(value, column.type) for value in column.to_pylist()]

    assert_same_rows(
        stage.schema_upgrade(spark, data_dir),
        build_expected_rows(data_dir, get_migrated_column),
    )


def test_format_check_reports_lenient_and_strict_statuses(spark, data_dir):
    def build_expected_row(file, table):
        key_and_size = file["file_key"], len(file["file_bytes"])
        if table is None:
            return (*key_and_size, False, None, None, None, "FAILED", "FAILED")
        missing_columns = [
            name for name in STAGED_FILE_SCHEMA.names if name not in table.column_names
        ]
        check_results = (
            is_valid_table(table),
            is_valid_table(table) and not missing_columns,
        )
        statuses = ("PASSED" if passed else "FAILED" for passed in check_results)
        return (*key_and_size, True, *table.shape, missing_columns, *statuses)

    actual = collect_sorted_rows(stage.file_format_check(spark, data_dir))
    assert actual == sorted(
        build_expected_row(*entry) for entry in read_parquet_objects(data_dir)
    )


def test_format_report_includes_value_ranges_for_valid_files(spark, data_dir):
    def build_expected_row(file, table):
        if not is_valid_table(table):
            return file["file_key"], "FAILED", *[None] * 8
        columns = table.to_pydict()
        columns["day"] = [
            timestamp and timestamp.date() for timestamp in columns.get("OHLC_DATE", [])
        ]
        column_groups = ["day"], STAGED_PRICE_COLUMNS, ["TRADING_VOLUME"]
        group_values = (
            [x for name in names for x in columns.get(name, [])]
            for names in column_groups
        )
        valid_values = (
            [x for x in values if x is not None and x == x] for values in group_values
        )
        ranges = (
            agg_func(values, default=None)
            for values in valid_values
            for agg_func in (min, max)
        )
        return (
            file["file_key"],
            "PASSED",
            len(table),
            columns.get("TICKER", [None])[0],
            *ranges,
        )

    actual = collect_sorted_rows(stage.format_range_report(spark, data_dir))
    assert actual == sorted(
        build_expected_row(*entry) for entry in read_parquet_objects(data_dir)
    )


def test_bulk_load_and_stream_ingest_each_file_exactly_once(spark, data_dir):
    def is_loadable(row):
        if None in row.values() or len(row["TICKER"]) > 10:
            return False
        prices_in_range = all(
            abs(row[name]) < 99_999_999.99995 for name in STAGED_PRICE_COLUMNS
        )
        return prices_in_range and abs(row["TRADING_VOLUME"]) < 2**63

    def build_expected_row(file, table):
        matches_schema = table is not None and set(STAGED_FILE_SCHEMA) <= set(
            table.schema
        )
        rows = filter(
            is_loadable,
            (
                table.select(STAGED_FILE_SCHEMA.names).to_pylist()
                if matches_schema
                else []
            ),
        )
        decimal_closes = (Decimal(repr(row["CLOSE_PRICE"])) for row in rows)
        closes = [
            close.quantize(Decimal("0.0001"), ROUND_HALF_UP) for close in decimal_closes
        ]
        loader = "bulk" if file["last_modified"] < datetime(2025, 8, 16) else "stream"
        outcome = ("LOADED", loader) if closes else ("LOAD_FAILED", None)
        return file["file_key"], len(table or []), len(closes), sum(closes), *outcome

    actual = collect_sorted_rows(streams.stream_file_arrivals(spark, data_dir))
    assert actual == sorted(
        build_expected_row(*entry) for entry in read_parquet_objects(data_dir)
    )


def test_verification_counts_all_staged_objects(spark, data_dir):
    objects = read_raw_files(data_dir)
    parquet_objects = list(read_parquet_objects(data_dir))
    file_names = [file["file_key"].split("/")[-1] for file, _ in parquet_objects]
    assert collect_sorted_rows(stage.stage_verification(spark, data_dir)) == [
        (
            len(objects),
            len({name.split("_")[0] for name in file_names if "_" in name}),
            "PASSED",
            len(parquet_objects),
            sum(is_valid_table(table) for _, table in parquet_objects),
            "PARTIAL",
            sum(file["last_modified"] > datetime(2025, 9, 12, 20) for file in objects),
            sum(
                "2025" in file["file_key"] and "09" in file["file_key"]
                for file in objects
            ),
            "PASSED",
            "FAILED",
            2,
        )
    ]


def test_consecutive_loads_add_each_conforming_file_once(spark, data_dir):
    def build_expected_row(file, table):
        if table is None or not set(STAGED_FILE_SCHEMA) <= set(table.schema):
            return file["file_key"], "LOAD_FAILED", None, 0
        load_no = 1 if file["last_modified"] < datetime(2025, 9, 6) else 2
        return file["file_key"], "LOADED", load_no, table.num_rows

    actual = collect_sorted_rows(loads.load_add_files(spark, data_dir))
    assert actual == sorted(
        build_expected_row(*entry) for entry in read_parquet_objects(data_dir)
    )


def test_folder_stage_lists_empty_hidden_and_nested_files(spark, tmp_path):
    sizes = {
        ".hidden": 1,
        "_SUCCESS": 0,
        "a/b/c/[x]*.parquet": 3,
        "süd 2/A%20B.parquet": 2,
    }
    for key, size in sizes.items():
        os.utime(write_test_file(tmp_path, key, b"x" * size), (0, 1_700_000_000.25))
    modified_at = datetime(2023, 11, 14, 22, 13, 20, 250_000)
    listing_df = FolderStage(spark, tmp_path).listing().drop("file_path")
    assert collect_sorted_rows(listing_df) == [
        (key, size, modified_at) for key, size in sizes.items()
    ]
    assert FolderStage(spark, tmp_path / "absent").listing().isEmpty()


def test_folder_stage_scan_reports_unreadable_files(spark, tmp_path):
    write_test_file(
        tmp_path, "stage/_x/_A_2025.parquet", [make_staged_bar("A", "2025-01-02")]
    )
    write_test_file(tmp_path, "stage/B_2025.parquet", b"")
    folder_stage = FolderStage(spark, tmp_path / "stage")
    scanned_df = scan_stage(folder_stage, tmp_path / "reports")
    assert collect_sorted_rows(scanned_df, "file_key", "row_no", "ticker") == [
        ("_x/_A_2025.parquet", 0, "A")
    ]
    report_df = spark.read.parquet(f"{tmp_path}/reports/*/unreadable")
    assert collect_sorted_rows(report_df, "file_key") == [("B_2025.parquet",)]
    with pytest.raises(Exception, match="Cannot read B_2025.parquet"):
        read_files(folder_stage.listing()).count()


def test_large_file_is_read_in_splits_and_rejected_if_any_is_corrupt(spark, tmp_path):
    bars = make_staged_table(
        make_staged_bar("A", "2025-01-02", float(n)) for n in range(100)
    )
    content = to_parquet_bytes(bars, row_group_size=7)
    write_test_file(tmp_path, "sound.parquet", content)
    # The first page is corrupted on purpose; the footer and the other row groups are intact.
    write_test_file(
        tmp_path, "damaged.parquet", content[:4] + b"\xff" * 30 + content[34:]
    )
    files_df = FolderStage(spark, tmp_path).listing()
    scan = scan_files(files_df, piece_bytes=3000)
    expected = [("sound.parquet", n, float(n)) for n in range(100)]
    assert (
        collect_sorted_rows(scan.rows, "file_key", "row_no", "close_price") == expected
    )
    assert collect_sorted_rows(scan.unreadable, "file_key") == [("damaged.parquet",)]
    row_counts = collect_sorted_rows(
        inspect_files(files_df, piece_bytes=3000), "file_key", "n_rows"
    )
    assert row_counts == [("damaged.parquet", None), ("sound.parquet", 100)]
    destinations = CopyDestinations(f"{tmp_path}/copies", f"{tmp_path}/copies")
    copied_df = copy_valid_files(
        files_df.withColumn("copy_name", files_df.file_key), destinations, 3000
    )
    assert sorted(file.n_rows for file in copied_df.collect()) == [0, 100]
    assert list_relative_files(tmp_path / "copies") == ["sound.parquet"]


def test_storage_failure_during_read_is_not_treated_as_corruption(monkeypatch):
    class FailingReader(pa.BufferReader):
        def read(self, size=None):
            raise TimeoutError("The store did not answer.")

    monkeypatch.setattr(
        parquet_files, "open_file", lambda location: FailingReader(b"x" * 99)
    )
    with pytest.raises(parquet_files.StorageError):
        pq.ParquetFile(
            parquet_files.open_input_file({"file_path": "A.parquet", "size_bytes": 99})
        )


def test_schema_migration_is_idempotent(spark, tmp_path):
    legacy_table = pa.table(
        {"ticker": ["A"], "close_price": [2.0], "OHLC_timestamp": [1704171600000]}
    )
    write_test_file(tmp_path, "old/A_2024.parquet", legacy_table)
    first_df = migrate_stage_schema(
        FolderStage(spark, tmp_path / "old"), f"{tmp_path}/once"
    ).rows
    second_df = migrate_stage_schema(
        FolderStage(spark, tmp_path / "once/bars"), f"{tmp_path}/twice"
    ).rows
    expected = [("A", None, None, None, None, 2.0, None, datetime(2024, 1, 2, 5))]
    assert (
        collect_sorted_rows(first_df, *BAR_COLUMNS)
        == collect_sorted_rows(second_df, *BAR_COLUMNS)
        == expected
    )


def test_interrupted_atomic_write_preserves_existing_file(tmp_path):
    target = write_test_file(tmp_path, "A.parquet", b"old")
    with pytest.raises(KeyboardInterrupt), filesystem.atomic_output(
        str(target)
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert (list_relative_files(tmp_path), target.read_bytes()) == (
        ["A.parquet"],
        b"old",
    )


def test_log_files_preserve_line_order_across_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 5 else "" for n in range(1, 400)]
    write_test_file(
        tmp_path, "ingest 20250913_06.log", "\n".join(lines).encode() + b"\n"
    )
    write_test_file(tmp_path, "old/run7.log", b"only\r\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        actual = collect_sorted_rows(read_log_files(spark, str(tmp_path)))
    assert actual == [(7, 1, "only")] + [
        (2025091306, n, text) for n, text in enumerate(lines, 1)
    ]
