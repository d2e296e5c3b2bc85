"""Write Parquet files with explicit file names, which Spark's native writer does not support.

Both writers return a lazy DataFrame with one result row per file. Materialize it to write the
files. Writes are atomic, so lost or retried tasks never leave a partial output file.
"""

import shutil
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.schemas import (
    BAR_COLUMNS,
    FILE_VERSION_COLUMNS,
    FILE_LISTING_SCHEMA,
    STAGED_FILE_SCHEMA,
)
from barmill.sources.filesystem import (
    atomic_output,
    safe_join,
    get_file_info,
    get_file_version,
)
from barmill.sources.parquet_files import (
    FILE_ERRORS,
    SPLIT_BYTES,
    count_decoded_rows,
    has_staged_column,
    inspect_files,
    open_input_file,
)
from barmill.workspace import repartition_files

_PARQUET_OPTIONS = {
    "compression": "snappy",
    "use_dictionary": ["TICKER"],
    "store_schema": False,
}
_RESULTS_PER_BATCH = 4096
_WRITE_RESULT_SCHEMA = pa.schema(
    [
        ("file_key", pa.string()),
        ("ticker", pa.string()),
        ("file_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("last_modified", pa.timestamp("us")),
        ("n_rows", pa.int64()),
        ("error", pa.string()),
    ]
)


class CopyDestinations(NamedTuple):
    """Destination folders for copied files.

    Files with column names that differ only in case go to ``ambiguous``, as Spark cannot read them.
    """

    plain: str
    ambiguous: str


class _PlannedFile(NamedTuple):
    file_key: str
    file_ticker: str
    file_rows: int


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_PlannedFile, pa.RecordBatch]]:
    for batch in batches:
        bars = pa.RecordBatch.from_arrays(
            batch.select(BAR_COLUMNS).columns, schema=STAGED_FILE_SCHEMA
        )
        ends = pc.run_end_encode(batch["file_key"]).run_ends.to_pylist()
        starts = [0, *ends[:-1]]
        file_records = batch.select(_PlannedFile._fields).take(starts).to_pylist()
        for record, start, end in zip(file_records, starts, ends):
            yield _PlannedFile(**record), bars[start:end]


def _write_file(
    root: str, file: _PlannedFile, batches: Iterable[pa.RecordBatch]
) -> dict[str, Any]:
    try:
        path, n_rows = safe_join(root, file.file_key), 0
        with atomic_output(path) as stream:
            with pq.ParquetWriter(
                stream, STAGED_FILE_SCHEMA, **_PARQUET_OPTIONS
            ) as writer:
                for batch in batches:
                    writer.write_batch(batch)
                    n_rows += batch.num_rows
            # Check the row count: a Python worker can mistake executor failure for end of input.
            if n_rows != file.file_rows:
                raise EOFError(
                    f"{file.file_key} got {n_rows} of its {file.file_rows} rows."
                )
        result = {
            "file_path": path,
            **get_file_version(get_file_info(path)),
            "n_rows": n_rows,
        }
    except FILE_ERRORS as error:
        result = {"error": str(error)}
    return {"file_key": file.file_key, "ticker": file.file_ticker, **result}


def write_named_files(
    bars_df: DataFrame, root: str, stop_ticker_on_error: bool = False
) -> DataFrame:
    """Write staged bars to one file per ``file_key``, overwriting any existing file.

    A file's rows must be contiguous within one partition, and each must include ``file_ticker``
    and the expected row count ``file_rows``. Rows are streamed, so a file need not fit in memory.
    A failed write is reported in ``error`` and does not affect other files. With
    ``stop_ticker_on_error``, subsequent files for the same ticker are skipped to avoid gaps.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, failure = [], None
        for file, slices in groupby(_split_batches_by_file(batches), key=itemgetter(0)):
            if (
                stop_ticker_on_error
                and failure
                and failure["ticker"] == file.file_ticker
            ):
                skip_reason = f"Held back, because {failure['file_key']} failed."
                results.append(
                    failure | {"file_key": file.file_key, "error": skip_reason}
                )
            else:
                results.append(_write_file(root, file, map(itemgetter(1), slices)))
                failure = results[-1] if "error" in results[-1] else None
            if len(results) == _RESULTS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)
                results = []
        yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)

    return bars_df.select(*_PlannedFile._fields, *BAR_COLUMNS).mapInArrow(
        write_partition,
        "file_key string, ticker string, file_path string, size_bytes bigint, "
        "last_modified timestamp_ntz, n_rows bigint, error string",
    )


def _check_schema(schema: pa.Schema) -> tuple[list[str], bool]:
    """Return missing or mistyped staged columns, and whether any names differ only in case."""
    if schema.equals(STAGED_FILE_SCHEMA):
        return [], False
    invalid_columns = [
        field.name
        for field in STAGED_FILE_SCHEMA
        if not has_staged_column(schema, field)
    ]
    match_count = sum(name.upper() in STAGED_FILE_SCHEMA.names for name in schema.names)
    return invalid_columns, match_count > len(STAGED_FILE_SCHEMA)


def _copy_if_valid(
    file: dict[str, Any], destinations: CopyDestinations
) -> tuple[int, str | None]:
    """Validate and copy a file, returning its row count and any validation error.

    Only invalid content rejects a file. Storage errors on read or write fail the task.
    """
    if file.get("error"):
        return 0, file["error"]
    with ExitStack() as stack:
        try:
            source = stack.enter_context(open_input_file(file))
            parquet_file = pq.ParquetFile(source)
            invalid_columns, is_ambiguous = _check_schema(parquet_file.schema_arrow)
            if invalid_columns:
                return 0, f"Missing or mistyped columns: {', '.join(invalid_columns)}"
            row_groups = range(parquet_file.num_row_groups)
            n_rows = file.get("n_rows") or count_decoded_rows(parquet_file, row_groups)
        except FILE_ERRORS as error:
            return 0, str(error)
        folder = destinations.ambiguous if is_ambiguous else destinations.plain
        source.seek(0)
        with atomic_output(safe_join(folder, file["copy_name"])) as target:
            shutil.copyfileobj(source, target)
    return n_rows, None


def copy_valid_files(
    files_df: DataFrame, destinations: CopyDestinations, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Copy each readable file that matches the staged schema to its ``copy_name``, byte for byte.

    Returns each file's version columns and ``n_rows``, plus an ``error`` if it was rejected. Files
    larger than ``piece_bytes`` are validated in parallel splits, then copied by a single task.
    """

    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [_copy_if_valid(file, destinations) for file in batch.to_pylist()]
            yield (
                batch.select(FILE_VERSION_COLUMNS)
                .append_column(
                    "n_rows", pa.array([n_rows for n_rows, _ in results], pa.int64())
                )
                .append_column(
                    "error", pa.array([error for _, error in results], pa.string())
                )
            )

    if "file_bytes" not in files_df.columns:
        profiles_df = inspect_files(
            files_df.filter(F.col("size_bytes") > piece_bytes), piece_bytes
        )
        validation_df = profiles_df.select("file_key", "n_rows", "error")
        # Repartitioning on the join key alone would reuse the join's few coalesced partitions.
        files_df = repartition_files(
            files_df.join(validation_df, "file_key", "left"), "copy_name"
        )
    return files_df.mapInArrow(
        copy_partition, f"{FILE_LISTING_SCHEMA}, n_rows bigint, error string"
    )
