"""Read and write a tokenized corpus as binary shards, each compressed with its own grammar.

A folder contains ``shards/*.rpr`` and a Parquet ``manifest`` that lists them in order. The manifest
is written last and references only files from successful tasks, so executor loss does not affect it.

Shard layout (all values are little-endian):

====================  =======================================================================
header                ``RPR1``, then as 32-bit integers: the symbol width in bytes, the counts of
                      documents, alphabet ids, rules and symbols, and the body's CRC-32
documents             each a 64-bit id, a 32-bit end offset and a 32-bit flag (1 if it has an id)
alphabet              the distinct 32-bit token ids
expansion lengths     32 bits per rule
rules                 two symbols each
sequence              the symbols that expand to the concatenated documents
====================  =======================================================================
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barmill.llm.grammar import Grammar, build_grammar
from barmill.llm.ragged import to_binary_array, slices_by_weight
from barmill.llm.texts import select_id_and_text, text_batches
from barmill.llm.vocabularies import Vocabulary, broadcast_vocabulary
from barmill.llm.word_memo import CACHE_BATCH_BYTES
from barmill.sources.filesystem import (
    atomic_output,
    safe_join,
    exists,
    open_file,
    qualify_uri,
)
from barmill.workspace import materialize, estimate_task_count

_MAGIC = b"RPR1"
_HEADER_FORMAT = "<4s6I"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<u4"), ("has_id", "<u4")])
_SHARD_STAT_COLUMNS = (
    "task",
    "number",
    "first_id",
    "last_id",
    "n_docs",
    "n_tokens",
    "n_rules",
    "n_bytes",
)
_WRITE_RESULT_SCHEMA = pa.schema(
    [("file", pa.string()), *((name, pa.int64()) for name in _SHARD_STAT_COLUMNS)]
)
_READ_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("n_tokens", pa.int64()),
        ("ids", pa.binary()),
    ]
)
# Roughly ten manifest rows per task.
_MANIFEST_BYTES_PER_TASK = 256


@dataclass(frozen=True)
class Shard:
    """Consecutive documents and the grammar that compresses their token ids."""

    documents: np.ndarray
    grammar: Grammar

    @classmethod
    def compress(
        cls, doc_ids: list[int | None], ids: np.ndarray, counts: np.ndarray
    ) -> "Shard":
        """Build a shard from concatenated token ids and per-document token counts."""
        entries = zip(doc_ids, np.cumsum(counts))
        documents = [(doc_id or 0, end, doc_id is not None) for doc_id, end in entries]
        return cls(np.array(documents, _DOCUMENT_DTYPE), build_grammar(ids))

    @classmethod
    def read(cls, path: str) -> "Shard":
        """Load a shard without decompressing it. Raises if the file is corrupt."""
        with open_file(path) as file:
            header = file.read(struct.calcsize(_HEADER_FORMAT))
            body = file.read()
        fields = struct.unpack(
            _HEADER_FORMAT, header.ljust(struct.calcsize(_HEADER_FORMAT))
        )
        magic, width, n_docs, n_ids, n_rules, n_symbols, checksum = fields
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"{path} is not an intact token shard.")
        dtypes = (_DOCUMENT_DTYPE, "<u4", "<u4", f"<u{width}", f"<u{width}")
        sections: list[np.ndarray] = []
        for dtype, count in zip(
            dtypes, (n_docs, n_ids, n_rules, 2 * n_rules, n_symbols)
        ):
            sections.append(
                np.frombuffer(
                    body, dtype, count, sum(section.nbytes for section in sections)
                )
            )
        documents, alphabet, lengths, rules, sequence = sections
        return cls(
            documents, Grammar(alphabet, rules.reshape(-1, 2), lengths, sequence)
        )

    def write(self, path: str) -> int:
        """Write the shard and return its size in bytes."""
        grammar = self.grammar
        sections = (
            self.documents,
            grammar.alphabet,
            grammar.lengths,
            grammar.rules,
            grammar.sequence,
        )
        body = b"".join(section.tobytes() for section in sections)
        sizes = map(
            len, (self.documents, grammar.alphabet, grammar.rules, grammar.sequence)
        )
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, grammar.sequence.itemsize, *sizes, zlib.crc32(body)
        )
        with atomic_output(path) as stream:
            return stream.write(header + body)

    def rows(self, first: int, stop: int, start: int = 0) -> pa.RecordBatch:
        """Decode documents ``[first, stop)``. ``start`` is the shard's token offset in the corpus."""
        selected = self.documents[first:stop]
        offsets = np.append(0, self.documents["end"])[first : stop + 1]
        counts = np.diff(offsets)
        doc_ids = pa.array(selected["doc_id"], mask=selected["has_id"] == 0)
        ids = to_binary_array(self.grammar.expand(offsets[0], offsets[-1]), counts)
        return pa.record_batch(
            [doc_ids, start + offsets[:-1], counts, ids], schema=_READ_SCHEMA
        )

    def indices_between(self, min_id: int, max_id: int) -> tuple[int, int]:
        """Return the half-open index range of documents with ids in ``[min_id, max_id]``."""
        n_null_ids = np.count_nonzero(self.documents["has_id"] == 0)
        non_null_ids = self.documents["doc_id"][n_null_ids:]
        first = np.searchsorted(non_null_ids, min_id)
        return n_null_ids + first, n_null_ids + max(
            first, np.searchsorted(non_null_ids, max_id, "right")
        )


def _build_shards(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    shard_tokens: int,
) -> Iterator[Shard]:
    doc_ids = []
    ids = np.empty(0, "<u4")
    counts = np.empty(0, np.int64)
    for batch in text_batches(batches, CACHE_BATCH_BYTES):
        batch_ids, batch_counts = vocabulary.encode_documents(batch["text"], end_id)
        doc_ids += batch["doc_id"].to_pylist()
        ids = np.concatenate([ids, batch_ids])
        counts = np.concatenate([counts, batch_counts])
        for shard_slice in list(slices_by_weight(counts, shard_tokens))[:-1]:
            n_docs = shard_slice.stop - shard_slice.start
            n_tokens = counts[:n_docs].sum()
            yield Shard.compress(doc_ids[:n_docs], ids[:n_tokens], counts[:n_docs])
            doc_ids = doc_ids[n_docs:]
            ids = ids[n_tokens:]
            counts = counts[n_docs:]
    if doc_ids:
        yield Shard.compress(doc_ids, ids, counts)


def _write_shard(shard: Shard, folder: str, shard_index: int) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    file = f"shards/{partition_id:06d}-{shard_index:05d}-{uuid.uuid4().hex[:8]}.rpr"
    doc_ids = shard.documents["doc_id"][shard.documents["has_id"] == 1].tolist() or [
        None
    ]
    sizes = len(shard.documents), len(shard.grammar), len(shard.grammar.rules)
    row = (
        file,
        partition_id,
        shard_index,
        doc_ids[0],
        doc_ids[-1],
        *sizes,
        shard.write(safe_join(folder, file)),
    )
    return pa.record_batch([[value] for value in row], schema=_WRITE_RESULT_SCHEMA)


def _add_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's starting token offset. Only per-task totals go through the global window."""
    n_tokens = F.col("n_tokens")
    totals = shards.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
    task_offsets = totals.select(
        "task", (F.sum(n_tokens).over(Window.orderBy("task")) - n_tokens).alias("start")
    )
    offset_in_task = (
        F.sum(n_tokens).over(Window.partitionBy("task").orderBy("number")) - n_tokens
    )
    return shards.join(task_offsets, "task").withColumn(
        "start", F.col("start") + offset_in_task
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Write all documents in ascending id order to a new folder, and return its manifest.

    Each document is terminated by ``end_id``, so null or empty text encodes to just that id. A
    document longer than ``shard_tokens`` gets its own shard. Null ids sort first, and rows with
    duplicate ids are all written, ordered by a hash of their text. Extra columns are ignored, and
    an empty DataFrame produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = qualify_uri(spark, folder)
    if exists(safe_join(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds a tokenized corpus.")
    vocabulary_bc = broadcast_vocabulary(spark, vocabulary_file)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, shard in enumerate(
            _build_shards(batches, vocabulary_bc.value, end_id, shard_tokens)
        ):
            yield _write_shard(shard, folder, shard_index)

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(
        sorted_docs.mapInArrow(
            write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        ),
        "shards",
    )
    _add_start_offsets(shards).drop("task", "number").write.parquet(
        safe_join(folder, "manifest")
    )
    return spark.read.parquet(safe_join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document: ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids``.

    Token ids are little-endian 32-bit integers. With ``between``, only documents whose id is in
    that inclusive range are decoded, and only the shards that contain them are opened.
    """
    folder = qualify_uri(spark, folder)
    manifest = spark.read.parquet(safe_join(folder, "manifest"))
    if between:
        min_id, max_id = between
        manifest = manifest.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = Shard.read(safe_join(folder, entry["file"]))
            index_range = (
                shard.indices_between(*between)
                if between
                else (0, len(shard.documents))
            )
            yield shard.rows(*index_range, entry["start"])

    files = manifest.select("file", "start")
    repartitioned = files.repartition(
        estimate_task_count(files, _MANIFEST_BYTES_PER_TASK)
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_READ_SCHEMA))
