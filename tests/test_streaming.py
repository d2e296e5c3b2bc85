"""Test that stream output is independent of micro-batch boundaries and recovers from crashes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barmill.plans.load import load_full_ingest
from barmill.sources import versioned
from barmill.sources.bar_table import BarTable
from barmill.sources.datasets import read_table
from barmill.sources.stage import FolderStage
from barmill.streaming import arrivals, bars, monitors
from barmill.streaming.arrivals import read_table_stream
from barmill.streaming.sinks import MergeOnReadTable
from tests.builders import (
    make_arrow_table,
    make_df,
    write_test_file,
    make_response,
    collect_sorted_rows,
    make_staged_bar,
    make_api_bar,
)
from tests.comparison import assert_same_rows

# Stream name -> (source table, sink table class, stream runner, getter for the outputs to compare).
STREAM_CASES = {
    "stage_load": (
        "staged_bars",
        BarTable,
        lambda stream_df, table, _: bars.load_row_stream(stream_df, table),
        lambda table: [
            table.traced_bars().drop("load_id"),
            table.quarantine().drop("load_id"),
        ],
    ),
    "new_days": (
        "api_responses",
        bars.IncrementalBarTable,
        lambda stream_df, table, stored_df: bars.append_new_days(
            stream_df, stored_df, table
        ),
        lambda table: [table.bars(), table.marks()],
    ),
    "latest_bars": (
        "api_responses",
        bars.LatestBarTable,
        lambda stream_df, table, _: bars.upsert_bars(stream_df, table),
        lambda table: [table.bars()],
    ),
    "service_health": (
        "api_responses",
        monitors.ApiHealthTable,
        lambda stream_df, table, _: monitors.watch_service(stream_df, table),
        lambda table: [table.rows()],
    ),
    "run_progress": (
        "run_logs",
        monitors.RunProgressTable,
        lambda stream_df, table, _: monitors.follow_runs(stream_df, table),
        lambda table: [table.runs()],
    ),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_result_is_independent_of_batching_and_crashes(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source, table_cls, run_stream, get_outputs = STREAM_CASES[name]
    stored_df = read_table(spark, awkward_dir, "daily_bars")
    single_batch_table = table_cls(spark, tmp_path / "at-once")
    run_stream(
        read_table_stream(spark, awkward_dir, source), single_batch_table, stored_df
    )

    rows = pq.read_table(Path(awkward_dir, f"{source}.parquet"))
    if name == "new_days":
        rows = rows.sort_by("response_id")
    batch_offsets = [0, 3, len(rows) // 2, len(rows) - 2, len(rows)]
    multi_batch_table = table_cls(spark, tmp_path / "piecemeal")
    original_write_json = versioned.write_json

    def write_input_batch(batch_index):
        batch = rows[batch_offsets[batch_index] : batch_offsets[batch_index + 1]]
        write_test_file(tmp_path, f"in/{source}.parquet/{batch_index}.parquet", batch)

    def process_available():
        run_stream(
            read_table_stream(spark, f"{tmp_path}/in", source, files_per_batch=1),
            multi_batch_table,
            stored_df,
        )

    def crash_before_commit(location, document):
        raise OSError("crash")

    def crash_after_commit(location, document):
        original_write_json(location, document)
        raise OSError("crash")

    for batch_index, crash in enumerate(
        [None, crash_before_commit, crash_after_commit, None]
    ):
        write_input_batch(batch_index)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(versioned, "write_json", crash)
                process_available()
        process_available()
    process_available()
    # The new_days stream commits two versions: one to buffer the rows and one to apply them.
    assert multi_batch_table.current().number == (8 if name == "new_days" else 4)
    if isinstance(multi_batch_table, MergeOnReadTable):
        multi_batch_table.compact()
    for actual_df, expected_df in zip(
        get_outputs(multi_batch_table), get_outputs(single_batch_table)
    ):
        assert_same_rows(actual_df, expected_df.toArrow())


def write_response_file(directory, response_id, *dates):
    response = make_response(
        response_id,
        "A",
        "2025-01-01 2025-03-31",
        [make_api_bar(bar_date, response_id) for bar_date in dates],
    )
    write_test_file(
        directory,
        f"api_responses.parquet/{response_id}.parquet",
        make_arrow_table("api_responses", [response]),
    )


def test_unsorted_files_in_bounded_batches_are_applied_in_id_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "BYTES_PER_BATCH", 1)
    table = bars.IncrementalBarTable(spark, tmp_path / "table")
    stored_df = make_df(spark, "daily_bars", [])
    write_response_file(tmp_path, 9, "2025-01-03", "2025-01-06")
    write_response_file(tmp_path, 5, "2025-01-02", "2025-01-03")
    bars.append_new_days(
        read_table_stream(spark, tmp_path, "api_responses"), stored_df, table
    )
    assert table.current().number == 3
    write_response_file(tmp_path, 7, "2025-01-04")
    bars.append_new_days(
        read_table_stream(spark, tmp_path, "api_responses"), stored_df, table
    )
    assert [
        close
        for _, close in collect_sorted_rows(table.bars(), "ohlc_date", "close_price")
    ] == [5, 5, 9]
    counts = collect_sorted_rows(
        table.marks(), "rows_appended", "rows_skipped", "days_out_of_order"
    )
    assert counts == [(3, 2, 1)]


def test_small_upsert_writes_only_delta_until_compaction(spark, tmp_path):
    table = bars.LatestBarTable(spark, tmp_path / "table")

    def upsert_and_compact(response_id, *dates):
        write_response_file(tmp_path, response_id, *dates)
        bars.upsert_bars(read_table_stream(spark, tmp_path, "api_responses"), table)
        parts_after_upsert = table.current().parts("rows")
        table.compact()
        return parts_after_upsert, table.current().parts("rows")

    _, (january, february) = upsert_and_compact(
        1, "2025-01-02", "2025-02-03", "2025-02-04"
    )
    (*base_parts, delta_part), compacted_parts = upsert_and_compact(2, "2025-02-03")
    assert (
        base_parts == [january, february]
        and table.read_parts([delta_part], table.schema).count() == 1
    )
    assert (
        january in compacted_parts
        and february not in compacted_parts
        and len(compacted_parts) == 2
    )
    assert [
        close
        for _, close in collect_sorted_rows(table.bars(), "ohlc_date", "close_price")
    ] == [1, 2, 1]


def test_streaming_and_bulk_loads_can_alternate_on_same_stage(spark, tmp_path):
    stage_dir = tmp_path / "main stage"
    table = BarTable(spark, tmp_path / "table")
    keys = ["A_2025.parquet", "süd 2/B+%20_2025.parquet", "süd 2/C_2025.parquet"]

    def run_stream():
        bars.load_file_stream(str(stage_dir), table)

    def run_bulk_load():
        load_full_ingest(table, FolderStage(spark, stage_dir))

    for key, run_load in zip(keys, [run_bulk_load, run_stream, run_bulk_load]):
        write_test_file(stage_dir, key, [make_staged_bar("A", "2025-01-02")])
        run_load()
    write_test_file(stage_dir, "D_2025.parquet", b"made-up content that is not Parquet")
    run_stream()
    assert collect_sorted_rows(table.ledger().filter("load_id = 4"), "load_status") == [
        ("LOAD_FAILED",)
    ]
    expected = [(key, load_id) for load_id, key in enumerate(keys, 1)]
    assert collect_sorted_rows(table.traced_bars(), "file_key", "load_id") == expected
    assert not any(
        metadata_key.endswith("/None") for metadata_key in table.current().facts
    )
