"""Pack documents into training sequences using online, bounded-space bin packing.

Each partition is tokenized and packed in a single pass with a fixed number of open windows (bins),
which avoids shuffling token ids. Only the windows still open at the end are shuffled: these
leftovers are repacked in a tree merge with bounded fan-in until a single packer remains.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.llm.ragged import to_binary_array
from barmill.llm.scratch import materialise_wide
from barmill.llm.texts import select_id_and_text, text_batches
from barmill.llm.vocabularies import broadcast_vocabulary
from barmill.llm.word_memo import CACHE_BATCH_BYTES

_ID_BYTES = 4
_PIECES_PER_BATCH = 1024
_PLACEMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("packer", pa.int32()),
        ("window", pa.int64()),
        ("offset", pa.int64()),
        ("leftover", pa.bool_()),
    ]
)
_FREE_SPACE_KEY = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous span of a document's token ids, stored as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> "Piece":
        """Return the token slice ``[begin, end)``, relative to the start of this piece."""
        ids = self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        return Piece(self.doc_id, self.start + begin, self.doc_tokens, ids)


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit packer for sequences of ``capacity`` tokens, with up to ``open_windows`` open at once.

    A window is closed with at most ``max_padding`` unused slots. If more remain, the piece that fits
    in no open window is split to fill them. Set ``max_padding`` to ``capacity`` to avoid splitting
    short documents.
    """

    capacity: int = 2048
    open_windows: int = 32
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Packing needs room for an id, an open window and a padding limit."
            )

    def windows(self, pieces: Iterable[Piece]) -> Iterator[tuple[list[Piece], bool]]:
        """Yield each window's pieces and whether it was still open at the end of the input."""
        windows_by_free_space: list[_Window] = []
        for input_piece in pieces:
            for start in range(0, input_piece.length, self.capacity):
                piece = input_piece.part(start, start + self.capacity)
                yield from (
                    (closed, False)
                    for closed in self._place(piece, windows_by_free_space)
                )
        yield from ((window.pieces, True) for window in windows_by_free_space)

    def _place(self, piece: Piece, windows: list[_Window]) -> Iterator[list[Piece]]:
        at_window_limit = len(windows) == self.open_windows
        if at_window_limit and windows[-1].room < piece.length < self.capacity:
            fullest = windows.pop(0)
            if fullest.room > self.max_padding:
                fullest.pieces.append(piece.part(0, fullest.room))
                piece = piece.part(fullest.room, piece.length)
            yield fullest.pieces
        best_fit_index = bisect_left(windows, piece.length, key=_FREE_SPACE_KEY)
        window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else _Window(self.capacity)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(windows, window, key=_FREE_SPACE_KEY)
        else:
            yield window.pieces


def _pack_to_batches(
    method: BestFitPacker, pieces: Iterable[Piece]
) -> Iterator[pa.RecordBatch]:
    def generate_placements() -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        for window_index, (window_pieces, is_leftover) in enumerate(
            method.windows(pieces)
        ):
            offset = 0
            for piece in window_pieces:
                yield *piece, partition_id, window_index, offset, is_leftover
                offset += piece.length

    rows = generate_placements()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=_PLACEMENT_SCHEMA)


def _repack(
    method: BestFitPacker, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _pack_to_batches(
        method, (Piece(**row) for batch in batches for row in batch.to_pylist())
    )


def _merge_leftovers(
    placements: DataFrame, method: BestFitPacker, fan_in: int
) -> DataFrame:
    """Repack leftovers and return all final placements, tagged with their merge ``level``."""
    closed_by_level: list[DataFrame] = []
    n_packers = (placements.agg(F.max("packer")).first()[0] or 0) + 1
    while not closed_by_level or n_packers > 1:
        closed_by_level.append(placements.filter(~F.col("leftover")))
        n_packers = -(-n_packers // fan_in)
        # The final packer fills windows one at a time, so at most one is left underfilled.
        merge_packer = method if n_packers > 1 else replace(method, open_windows=1)
        leftovers = (
            placements.filter("leftover")
            .repartitionById(n_packers, F.floor(F.col("packer") / fan_in).cast("int"))
            .sortWithinPartitions("packer", "window", "offset")
            .select(*Piece._fields)
        )
        placements = materialise_wide(
            leftovers.mapInArrow(partial(_repack, merge_packer), placements.schema),
            "merged",
        )
    closed_by_level.append(placements)
    level_dfs = (
        df.withColumn("level", F.lit(level)) for level, df in enumerate(closed_by_level)
    )
    return reduce(DataFrame.unionByName, level_dfs)


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    method: BestFitPacker = BestFitPacker(),
    fan_in: int = 16,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences as pieces.

    Returns one row per piece with ``doc_id``, its ``start`` in the document, ``length``, ``ids``
    (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and its ``offset`` in the
    sequence. Sequence ids and offsets are zero-based and contiguous. Which documents share a
    sequence depends on the input partitioning.

    A null or empty text produces only ``end_id``, and a long text fills whole sequences first.
    Duplicate rows and null ids are processed normally, extra columns are ignored, and empty input
    returns no rows. Each merge task holds the leftovers of at most ``fan_in`` packers.
    """
    if fan_in < 2:
        raise ValueError(
            "Merging needs the leftovers of at least two packers at a time."
        )
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in text_batches(batches, CACHE_BATCH_BYTES):
            encoded = to_binary_array(
                *vocabulary_bc.value.encode_documents(batch["text"], end_id)
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
                yield Piece(doc_id, 0, len(ids) // _ID_BYTES, ids)

    placements = select_id_and_text(docs).mapInArrow(
        lambda batches: _pack_to_batches(method, tokenize_documents(batches)),
        from_arrow_schema(_PLACEMENT_SCHEMA),
    )
    pieces = _merge_leftovers(materialise_wide(placements, "packed"), method, fan_in)
    # One row per task, regardless of the number of sequences, keeps the broadcast size bounded.
    window_counts = pieces.groupBy("level", "packer").agg(
        (F.max("window") + 1).alias("n_windows")
    )
    preceding_windows = F.sum("n_windows").over(
        Window.orderBy("level", "packer")
    ) - F.col("n_windows")
    first_sequence_ids = F.broadcast(
        window_counts.withColumn("first_sequence", preceding_windows)
    )
    return pieces.join(first_sequence_ids, ["level", "packer"]).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
        "doc_tokens",
        (F.col("first_sequence") + F.col("window")).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return ``n_tokens``, piece ``offsets`` and concatenated ``ids`` for each ``sequence_id``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    length = F.sum("length")
    padded_length = (
        F.when(F.bit_count(length) == 1, length).otherwise(capacity).cast("int")
    )
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return pieces.groupBy("sequence_id").agg(
        length.alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
        F.rpad(concatenated_ids, padded_length * _ID_BYTES, padding).alias("ids"),
    )
