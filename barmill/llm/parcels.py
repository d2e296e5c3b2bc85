"""Shuffle many small records by batching them into a few rows of packed arrays.

A *parcel* is a row holding all records sent from a shard of one table to a shard of another:
``shard`` is the destination, ``sender`` is the source, and every other field is a compressed array.
Responses list their values in request order, so they need no join keys.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.llm.ragged import to_list_array, lengths_to_offsets, find_runs


def _compress_slices(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress consecutive array slices. They stay compressed in shuffles, sorts and files."""
    compress, records = zstandard.ZstdCompressor(
        level=1
    ).compress, np.ascontiguousarray(records)
    slices = (records[start:end] for start, end in pairwise(lengths_to_offsets(sizes)))
    return pa.array(map(compress, slices), pa.binary())


def parcel_schema(*fields: str) -> str:
    """Return the DDL schema for parcels with the given fields."""
    return ", ".join(
        ["shard long", "sender long", *(f"{name} binary" for name in fields)]
    )


def shard_schema(*fields: str, outbox: str | None = None) -> str:
    """Return the DDL schema for a table with each shard's arrays and outgoing parcels in one row."""
    outbox_columns = [f"outbox array<struct<{outbox}>>"] if outbox else []
    return ", ".join(
        ["shard long", *(f"{name} binary" for name in fields), *outbox_columns]
    )


def shard_row(
    shard: int, outbox: pa.Table | None = None, **fields: np.ndarray
) -> pa.Table:
    """Build a single-row table matching ``shard_schema``."""
    columns = {
        name: _compress_slices(values, [len(values)]) for name, values in fields.items()
    }
    if outbox is not None:
        outbox_arrays = [column.combine_chunks() for column in outbox.columns]
        parcels = pa.StructArray.from_arrays(outbox_arrays, outbox.column_names)
        columns["outbox"] = to_list_array(parcels, [len(parcels)])
    return pa.table({"shard": [shard], **columns})


def outgoing_parcels(shards: DataFrame) -> DataFrame:
    """Explode each shard's outbox into one row per parcel."""
    return shards.select(F.inline("outbox"))


def apply_per_shard(
    shards: DataFrame, parcels: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Call ``func`` with each shard's id, its rows and its incoming parcels sorted by sender."""

    def process_shard(key: tuple, shard_rows: pa.Table, inbox: pa.Table) -> pa.Table:
        return func(key[0].as_py(), shard_rows, inbox.sort_by("sender"))

    # Re-alias the columns to avoid self-join ambiguity, since parcels may be derived from shards.
    grouped_parcels = parcels.toDF(*parcels.columns).groupBy("shard")
    return (
        shards.groupBy("shard")
        .cogroup(grouped_parcels)
        .applyInArrow(process_shard, schema)
    )


def unpack_field(rows: pa.Table, field: str, dtype: type = np.int64) -> np.ndarray:
    """Decompress a field's arrays and concatenate them in row order, skipping nulls."""
    buffers = map(
        zstandard.ZstdDecompressor().decompress, rows[field].drop_null().to_pylist()
    )
    return np.frombuffer(b"".join(buffers), dtype)


def field_lengths(parcels: pa.Table, field: str) -> np.ndarray:
    """Return the number of 64-bit values in the given field of each parcel."""
    return (
        np.fromiter(
            map(zstandard.frame_content_size, parcels[field].to_pylist()), np.int64
        )
        // 8
    )


def build_parcels(
    sender: int, receivers: np.ndarray, sizes: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Split record arrays into one parcel per receiver."""
    compressed = {
        name: _compress_slices(values, sizes) for name, values in fields.items()
    }
    return pa.table(
        {"shard": receivers, "sender": np.full(len(sizes), sender), **compressed}
    )


class HashRouter:
    """Hash-partition a shard's records across destination shards."""

    def __init__(self, hashes: np.ndarray, n_shards: int) -> None:
        shard_ids = (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))
        self._order = np.argsort(shard_ids, kind="stable")
        starts, self._sizes = find_runs(shard_ids[self._order])
        self._receivers = shard_ids[self._order[starts]].astype(np.int64)

    def send(self, sender: int, **fields: np.ndarray) -> pa.Table:
        """Group the records into one parcel per destination shard."""
        sorted_fields = {name: values[self._order] for name, values in fields.items()}
        return build_parcels(sender, self._receivers, self._sizes, **sorted_fields)

    def restore(self, responses: np.ndarray) -> np.ndarray:
        """Reorder the responses from all receivers to match the original record order."""
        restored = np.empty_like(responses)
        restored[self._order] = responses
        return restored
