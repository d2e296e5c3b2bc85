"""Helpers for passing text to Python workers and splitting it into words in size-bounded batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.ragged import (
    dictionary_encode,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slices_by_weight,
)

# Added to each row's text size so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 16


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, and ``counts`` are per text."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def padded(self, min_lengths: int | np.ndarray) -> "Words":
        """Right-pad each text with empty words to at least ``min_lengths`` words."""
        counts = np.maximum(self.counts, min_lengths)
        codes = np.full(counts.sum(), len(self.distinct))
        codes[concat_ranges(lengths_to_offsets(counts)[:-1], self.counts)] = self.codes
        pad_word = pa.array([""], self.distinct.type)
        return Words(codes, pa.concat_arrays([self.distinct, pad_word]), counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, text index and ID of each n-gram of ``width`` words.

        Two n-grams have the same ID if and only if they consist of the same word sequence.
        """
        n_windows = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(lengths_to_offsets(self.counts)[:-1], n_windows)
        ngram_ids = self.codes[starts]
        base = len(self.distinct)
        for offset in range(1, width):
            if (int(ngram_ids.max(initial=0)) + 1) * base >= 1 << 63:
                ngram_ids, _ = dictionary_encode(ngram_ids)
            ngram_ids = ngram_ids * base + self.codes[starts + offset]
        return starts, parent_indices(n_windows), dictionary_encode(ngram_ids)[0]


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, for use in Python workers."""
    return F.make_valid_utf8(text_or_empty())


def text_sha256() -> Column:
    """Return the 32-byte SHA-256 digest of the document text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def document_id() -> Column:
    """Return the document ID as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, the only columns that Python workers need."""
    return docs.select(document_id(), valid_utf8_text().alias("text"))


def slice_texts_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each. An oversized text gets its own slice."""
    return slices_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Spark's Arrow batches by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["text"], max_bytes):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offset into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = word_lists.value_lengths().to_numpy().astype(np.int64)
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if not is_non_empty.all():
        words = words.filter(is_non_empty)
        counts = list_sums(is_non_empty, counts)
    return Words(*dictionary_encode(words), counts)
