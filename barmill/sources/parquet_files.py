"""Read staged Parquet files individually, each with its own schema.

Spark's reader applies one schema to all files, matches column names case-insensitively, hides empty
and underscore-prefixed files, and cannot report which files it skipped. These limitations rule it
out for staged files, so Spark distributes the files and Arrow decodes them inside the tasks.

Input DataFrames have ``file_key`` and ``size_bytes``, and either ``file_path`` or ``file_bytes``.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.functions.times import EARLIEST_EPOCH_MS, LATEST_EPOCH_MS
from barmill.hot_keys import skew_filter_join
from barmill.schemas import (
    BAR_COLUMNS,
    PRICE_COLUMNS,
    STAGED_FILE_SCHEMA,
    STAGED_ROW_SCHEMA,
)
from barmill.sources.filesystem import open_file
from barmill.workspace import materialize, materialize_if_large, repartition_files

# Files larger than this are split across tasks by row group.
SPLIT_BYTES = 64 * 1024 * 1024
# Exceptions caused by invalid file content. Storage and memory errors fail the task instead.
FILE_ERRORS = (OSError, ValueError, NotImplementedError)

_BATCH_ROWS = 10_000
# Files up to this size are fetched in a single request instead of one request per column.
_SINGLE_READ_BYTES = 1024 * 1024
_DECODED_COLUMNS = ["file_key", "row_no", *BAR_COLUMNS, "error"]
# Min/max statistics in a file profile, each with its data type and source columns.
_RANGE_SPECS = {
    "date": (pa.date32(), ["OHLC_DATE"]),
    "price": (pa.float64(), [name.upper() for name in PRICE_COLUMNS]),
    "volume": (pa.float64(), ["TRADING_VOLUME"]),
}
RANGE_COLUMNS = [f"{bound}_{name}" for name in _RANGE_SPECS for bound in ("min", "max")]
_FILE_PROFILE_SCHEMA = pa.schema(
    [
        ("file_key", pa.string()),
        ("size_bytes", pa.int64()),
        ("n_rows", pa.int64()),
        ("column_names", pa.list_(pa.string())),
        ("column_types", pa.list_(pa.string())),
        ("first_ticker", pa.string()),
        *((column, _RANGE_SPECS[column[4:]][0]) for column in RANGE_COLUMNS),
        ("error", pa.string()),
    ]
)

ColumnMatcher = Callable[[pa.Table, pa.Field], pa.ChunkedArray | None]


class StorageError(RuntimeError):
    """A file could not be accessed. This does not imply corruption, so Spark retries the task."""


@dataclass(frozen=True)
class ScanResult:
    """Rows from readable files, and the ``file_key`` and ``error`` of each unreadable file."""

    rows: DataFrame
    unreadable: DataFrame


def has_staged_column(schema: pa.Schema, wanted: pa.Field) -> bool:
    """Return whether the schema has a staged column with the exact name and an equivalent type."""
    field_index = schema.get_field_index(wanted.name)
    if field_index < 0:
        return False
    actual_type = schema.field(field_index).type
    if pa.types.is_dictionary(actual_type):
        actual_type = actual_type.value_type
    if pa.types.is_timestamp(actual_type):
        actual_type = pa.timestamp(actual_type.unit)
    if pa.types.is_large_string(actual_type) or pa.types.is_string_view(actual_type):
        actual_type = pa.string()
    return actual_type == wanted.type


def exact_column(table: pa.Table, wanted: pa.Field) -> pa.ChunkedArray | None:
    """Match a column by case-sensitive name and staged type, or return None."""
    return (
        table[wanted.name].cast(wanted.type)
        if has_staged_column(table.schema, wanted)
        else None
    )


def column_of_any_generation(
    table: pa.Table, wanted: pa.Field
) -> pa.ChunkedArray | None:
    """Match a column by case-insensitive name, converting legacy timestamp encodings."""
    names = table.column_names
    if wanted.name not in names:
        names = [name.upper() for name in names]
    if wanted.name not in names:
        return None
    column = table.column(names.index(wanted.name))
    if pa.types.is_timestamp(wanted.type):
        column = _decode_timestamp(column)
    return column.cast(wanted.type, safe=False)


def _decode_timestamp(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """Parse int32 as epoch seconds, and int64 or digit strings as epoch milliseconds."""
    if pa.types.is_temporal(column.type):
        return column
    if column.type == pa.int32():
        millis = pc.multiply(column.cast(pa.int64()), 1000)
    elif column.type == pa.int64():
        millis = column
    else:
        text = column.cast(pa.string())
        is_numeric = pc.match_substring_regex(text, r"\A0*[0-9]{1,18}\z")
        millis = pc.if_else(is_numeric, text, None).cast(pa.int64())
    in_range = pc.and_(
        pc.greater_equal(millis, EARLIEST_EPOCH_MS),
        pc.less_equal(millis, LATEST_EPOCH_MS),
    )
    return pc.if_else(in_range, millis, None).cast(pa.timestamp("ms"))


def _iter_file_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        yield from batch.to_pylist()


class _StorageFileWrapper(io.RawIOBase):
    """File wrapper that raises ``StorageError`` to distinguish I/O errors from Arrow decode errors."""

    def __init__(self, location: str):
        self._location, self._file = location, None
        with self._reaching():
            self._file = open_file(location)
            self.size = self._file.size()

    @contextmanager
    def _reaching(self) -> Iterator[None]:
        try:
            yield
        except OSError as error:
            raise StorageError(f"Cannot reach {self._location}: {error}") from error

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        with self._reaching():
            return self._file.read(None if size < 0 else size)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def open_input_file(file: dict[str, Any]) -> pa.NativeFile:
    """Open the file described by one row of a file listing.

    Rejects a file whose size changed since listing, as it would be loaded again as a new version.
    """
    if "file_bytes" in file:
        return pa.BufferReader(file["file_bytes"])
    source = _StorageFileWrapper(file["file_path"])
    if source.size != file["size_bytes"]:
        source.close()
        raise ValueError("The file has changed since it was listed.")
    if source.size > _SINGLE_READ_BYTES:
        return pa.PythonFile(source, "r")
    with source:
        return pa.BufferReader(source.read())


def _pieces(files_df: DataFrame, piece_bytes: int) -> DataFrame:
    if "file_bytes" in files_df.columns:
        single_split_columns = F.lit(1).alias("pieces"), F.lit(0).alias("piece")
        return files_df.select(
            "file_key", "size_bytes", "file_bytes", *single_split_columns
        )
    num_splits = F.greatest(F.ceil(F.col("size_bytes") / piece_bytes), F.lit(1))
    splits_df = files_df.select(
        "file_key",
        "size_bytes",
        "file_path",
        num_splits.alias("pieces"),
        F.explode(F.sequence(F.lit(0), num_splits - 1)).alias("piece"),
    )
    return repartition_files(splits_df, "piece")


@contextmanager
def _open_split(piece: dict[str, Any]) -> Iterator[tuple[pq.ParquetFile, range]]:
    with open_input_file(piece) as source:
        parquet_file = pq.ParquetFile(source)
        yield parquet_file, range(
            piece["piece"], parquet_file.num_row_groups, piece["pieces"]
        )


def _read_row_group(
    parquet_file: pq.ParquetFile, group: int, columns: list[str] | None = None
) -> pa.Table:
    return parquet_file.read_row_group(group, columns, use_threads=False)


def count_decoded_rows(parquet_file: pq.ParquetFile, row_groups: Iterable[int]) -> int:
    """Count rows by decoding one row group at a time. Raises if a page is corrupt."""
    return sum(_read_row_group(parquet_file, group).num_rows for group in row_groups)


class _DecodedChunk(NamedTuple):
    """Consecutive rows of a file in the staged schema, or a single null row with an error."""

    file_key: str
    first_row: int
    bars: pa.Table
    error: str | None = None


def _conform_to_staged_schema(table: pa.Table, match: ColumnMatcher) -> pa.Table:
    if table.schema.equals(STAGED_FILE_SCHEMA):
        return table
    columns = [
        (
            pa.nulls(table.num_rows, field.type)
            if (column := match(table, field)) is None
            else column
        )
        for field in STAGED_FILE_SCHEMA
    ]
    return pa.Table.from_arrays(columns, schema=STAGED_FILE_SCHEMA)


def _decode_split(
    piece: dict[str, Any], match: ColumnMatcher, columns: list[str] | None
) -> Iterator[_DecodedChunk]:
    """Yield one chunk per row group. On corruption, an error chunk follows any earlier chunks."""
    file_key = piece["file_key"]
    try:
        with _open_split(piece) as (parquet_file, row_groups):
            preceding_groups = map(
                parquet_file.metadata.row_group, range(parquet_file.num_row_groups - 1)
            )
            row_offsets = list(
                accumulate((group.num_rows for group in preceding_groups), initial=0)
            )
            for group in row_groups:
                table = _read_row_group(parquet_file, group, columns)
                yield _DecodedChunk(
                    file_key,
                    row_offsets[group],
                    _conform_to_staged_schema(table, match),
                )
    except FILE_ERRORS as error:
        yield _DecodedChunk(
            file_key, 0, pa.Table.from_pylist([{}], STAGED_FILE_SCHEMA), str(error)
        )


def _chunks_to_batches(chunks: list[_DecodedChunk]) -> list[pa.RecordBatch]:
    file_keys, first_rows, tables, errors = zip(*chunks)
    row_counts = np.array([table.num_rows for table in tables])
    chunk_ids = np.repeat(np.arange(len(row_counts)), row_counts)
    row_no = (
        np.arange(len(chunk_ids))
        + (np.array(first_rows) + row_counts - row_counts.cumsum())[chunk_ids]
    )
    bar_columns = pa.concat_tables(tables).combine_chunks().columns
    file_key, error = (
        pa.array(values, pa.string()).take(chunk_ids) for values in (file_keys, errors)
    )
    return pa.table(
        [file_key, row_no, *bar_columns, error], _DECODED_COLUMNS
    ).to_batches(2 * _BATCH_ROWS)


def _decode(
    files_df: DataFrame,
    match: ColumnMatcher,
    piece_bytes: int,
    columns: list[str] | None = None,
) -> DataFrame:
    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer rows from small files to amortize the fixed cost of sending a batch to Spark.
        buffer, buffered_rows = [], 0
        for piece in _iter_file_records(batches):
            for chunk in _decode_split(piece, match, columns):
                buffer.append(chunk)
                buffered_rows += chunk.bars.num_rows
                if buffered_rows >= _BATCH_ROWS:
                    yield from _chunks_to_batches(buffer)
                    buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from _chunks_to_batches(buffer)

    return _pieces(files_df, piece_bytes).mapInArrow(
        decode_partition, f"{STAGED_ROW_SCHEMA}, error string"
    )


def scan_files(
    files_df: DataFrame,
    match: ColumnMatcher = exact_column,
    piece_bytes: int = SPLIT_BYTES,
) -> ScanResult:
    """Decode each file once, tagging every row with its ``file_key`` and position ``row_no``.

    Columns that ``match`` does not find are null, and extra columns are dropped. A file with any
    corruption contributes no rows and is reported as unreadable.
    """
    observation = Observation()
    observed_df = _decode(files_df, match, piece_bytes).observe(
        observation, F.count("error").alias("errors")
    )
    decoded_df = materialize(observed_df, "decoded")
    if not observation.get["errors"]:
        return ScanResult(
            decoded_df.drop("error"),
            decoded_df.select("file_key", "error").filter(F.lit(False)),
        )
    errors_df = materialize_if_large(
        decoded_df.select("file_key", "error").dropna(), "unreadable"
    )
    unreadable_df = errors_df.groupBy("file_key").agg(F.min("error").alias("error"))
    return ScanResult(
        skew_filter_join(decoded_df.drop("error"), errors_df, "file_key", "anti"),
        unreadable_df,
    )


def read_files(files_df: DataFrame, columns: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Read the given columns from files expected to be valid. An unreadable file fails the query."""
    error_message = F.concat(F.lit("Cannot read "), "file_key", F.lit(": "), "error")
    decoded_df = _decode(
        files_df, exact_column, SPLIT_BYTES, [name.upper() for name in columns]
    )
    valid_df = decoded_df.filter(
        F.assert_true(F.col("error").isNull(), error_message).isNull()
    )
    return valid_df.select("file_key", "row_no", *columns)


def _extract_range_values(table: pa.Table, name: str) -> list[pa.Array]:
    """Return a column's dates or numbers, or an empty list if it is missing or mistyped."""
    field_index = table.schema.get_field_index(name)
    if (
        field_index < 0
        or table.column(field_index).type.id != STAGED_FILE_SCHEMA.field(name).type.id
    ):
        return []
    column = table.column(field_index)
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp(column.type.unit)).cast(pa.date32())
    return column.chunks


def _profile_row_group(table: pa.Table, is_first_group: bool) -> dict[str, Any]:
    """Compute a row group's row count and min/max statistics, ignoring nulls and NaN."""
    profile: dict[str, Any] = {"n_rows": table.num_rows}
    if (
        is_first_group
        and table.num_rows
        and has_staged_column(table.schema, STAGED_FILE_SCHEMA.field(0))
    ):
        profile["first_ticker"] = table["TICKER"][0].as_py()
    for name, (data_type, columns) in _RANGE_SPECS.items():
        chunks = [
            chunk
            for column in columns
            for chunk in _extract_range_values(table, column)
        ]
        for bound, value in pc.min_max(pa.chunked_array(chunks, data_type)).items():
            if pc.equal(value, value).as_py():
                profile[f"{bound}_{name}"] = value
    return profile


def _profile_split(piece: dict[str, Any]) -> Iterator[dict[str, Any]]:
    """Yield a split's schema, a profile for each of its row groups, and any error."""
    try:
        with _open_split(piece) as (parquet_file, row_groups):
            schema = parquet_file.schema_arrow
            all_groups = range(parquet_file.num_row_groups)
            column_types = [str(column_type) for column_type in schema.types]
            yield {
                "n_rows": 0,
                "column_names": schema.names,
                "column_types": column_types,
            }
            first_nonempty = next(
                (i for i in all_groups if parquet_file.metadata.row_group(i).num_rows),
                None,
            )
            yield from (
                _profile_row_group(
                    _read_row_group(parquet_file, i), i == first_nonempty
                )
                for i in row_groups
            )
    except FILE_ERRORS as error:
        yield {"error": str(error)}


def inspect_files(files_df: DataFrame, piece_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Decode each file once and return its profile, or an ``error`` if it is unreadable.

    A profile has ``n_rows``, ``column_names``, ``column_types``, ``first_ticker`` and the min/max
    statistics in ``RANGE_COLUMNS``.
    """
    group_columns = ["file_key", "size_bytes"]

    def profile_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [
                piece | profile
                for piece in batch.to_pylist()
                for profile in _profile_split(piece)
            ]
            yield pa.RecordBatch.from_pylist(profiles, _FILE_PROFILE_SCHEMA)

    profiles_df = _pieces(files_df, piece_bytes).mapInArrow(
        profile_partition, from_arrow_schema(_FILE_PROFILE_SCHEMA)
    )
    aggregations = {
        "n_rows": F.sum("n_rows"),
        **{
            name: F.max(name)
            for name in ("column_names", "column_types", "first_ticker")
        },
        **range_aggregations(),
    }
    stats_if_valid = (
        F.when(F.count("error") == 0, agg).alias(name)
        for name, agg in aggregations.items()
    )
    return profiles_df.groupBy(*group_columns).agg(
        *stats_if_valid, F.min("error").alias("error")
    )


def range_aggregations() -> dict[str, Column]:
    """Return aggregate expressions that merge the min/max statistics of multiple profiles."""
    return {
        name: (F.min if name.startswith("min") else F.max)(name)
        for name in RANGE_COLUMNS
    }
