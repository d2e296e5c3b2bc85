"""Count tokens exactly in documents of any size by aligning overlapping chunks.

A tokenizer needs memory on the order of a hundred times the text size, so very large documents are
encoded in chunks. Tokens near the edges of a chunk may be incorrect, so adjacent chunks overlap and
are spliced at a point where they provably agree.

Correctness: the left chunk is correct from its previous splice point up to a safety margin before
its end. Suppose both chunks contain the same complete word, with the same offsets and token IDs,
before that margin. That word then starts at a true boundary. The pre-tokenizer is stateless between
words and merges never cross word boundaries, so the right chunk is also correct from that word on.
"""

import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barmill.llm.texts import select_id_and_text, text_batches
from barmill.llm.vocabularies import Vocabulary, broadcast_vocabulary
from barmill.llm.word_memo import CACHE_BATCH_BYTES

_OUTPUT_COLUMNS = ("doc_id", "n_bytes", "n_tokens", "n_chunks", "n_widenings")
# Maximum lookahead of a pre-tokenizer regex past the end of a word, e.g. for the suffix 'll.
_LOOKAHEAD_CHARS = 4


class TokenSegment(NamedTuple):
    """The token IDs contributed by one chunk, and the number of times its overlap was doubled."""

    ids: list[int]
    widenings: int


class _EncodedChunk:
    """The tokenizer output for ``text[start:end]``."""

    def __init__(self, vocabulary: Vocabulary, text: str, start: int, end: int) -> None:
        self.start = start
        self.end = end
        self.text = text[start:end]
        self.is_last = end >= len(text)
        self.encoding = vocabulary.tokenizer.encode(self.text, add_special_tokens=False)
        self.ids = self.encoding.ids

    def whole_words(
        self, range_start: int, range_end: int
    ) -> Iterator[tuple[tuple, int]]:
        """Yield the offsets and IDs of each complete word in range, with its first token index."""
        token_to_chars = self.encoding.token_to_chars
        token_to_word = self.encoding.token_to_word
        token_indices = range(len(self.ids))
        start_token = bisect_left(
            token_indices,
            range_start - self.start,
            key=lambda token: token_to_chars(token)[0],
        )
        words = groupby(token_indices[start_token:], token_to_word)
        next(words, None)
        for _, word_tokens in words:
            word_tokens = list(word_tokens)
            first, last = word_tokens[0], word_tokens[-1]
            start = token_to_chars(first)[0]
            end = token_to_chars(last)[1]
            if self.start + end > range_end:
                return
            # Normalization can expand one character into several words and reorder combining marks.
            if (
                token_to_chars(first - 1)[1] <= start
                and unicodedata.category(self.text[start])[0] != "M"
            ):
                yield (
                    self.start + start,
                    self.start + end,
                    *self.ids[first : last + 1],
                ), first


def _find_stable_boundary(
    left: _EncodedChunk, right: _EncodedChunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index in each chunk of the first word they agree on, or None."""
    overlap = right.start, left.end - margin
    left_words = dict(left.whole_words(*overlap))
    matches = (
        (left_words[word], index)
        for word, index in right.whole_words(*overlap)
        if word in left_words
    )
    return next(matches, None)


def encode_in_chunks(
    vocabulary: Vocabulary, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[TokenSegment]:
    """Yield the token IDs of a text in segments, keeping two chunks in memory at a time.

    If adjacent chunks share no stable boundary, e.g. inside a very long word, the overlap is
    doubled until they do or until the left chunk reaches the end of the text.
    """
    margin = vocabulary.longest_special + _LOOKAHEAD_CHARS
    left = _EncodedChunk(vocabulary, text, 0, chunk_chars + overlap_chars)
    right_start = chunk_chars
    start_token = 0
    widenings = 0
    while not left.is_last:
        right = _EncodedChunk(vocabulary, text, right_start, left.end + chunk_chars)
        if boundary := _find_stable_boundary(left, right, margin):
            yield TokenSegment(left.ids[start_token : boundary[0]], widenings)
            left = right
            right_start = right.end - overlap_chars
            start_token = boundary[1]
            widenings = 0
        else:
            widenings += 1
            left = _EncodedChunk(
                vocabulary, text, left.start, right_start + (overlap_chars << widenings)
            )
    yield TokenSegment(left.ids[start_token:], widenings)


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    chunk_chars: int = 32_000,
    overlap_chars: int = 128,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``n_widenings``.

    Token counts match encoding each text in a single pass without adding special tokens. A text of
    up to ``chunk_chars`` characters is a single chunk, which needs no offset tracking. Null and
    empty texts have no tokens. Duplicate rows and rows with a null ``doc_id`` are counted normally.
    Extra columns are ignored, and an empty DataFrame produces no rows. No shuffle is required.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def count_batch_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_broadcast.value
        for batch in text_batches(batches, CACHE_BATCH_BYTES):
            texts = batch["text"]
            is_single_chunk = pc.utf8_length(texts).to_numpy() <= chunk_chars
            n_tokens, n_chunks, n_widenings = np.zeros((3, len(texts)), np.int64)
            n_tokens[is_single_chunk], n_chunks[is_single_chunk] = (
                vocabulary.memo.count(texts.filter(is_single_chunk)),
                1,
            )
            for row in np.flatnonzero(~is_single_chunk):
                text = texts[row].as_py()
                for segment in encode_in_chunks(
                    vocabulary, text, chunk_chars, overlap_chars
                ):
                    n_tokens[row] += len(segment.ids)
                    n_chunks[row] += 1
                    n_widenings[row] += segment.widenings
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], n_bytes, n_tokens, n_chunks, n_widenings],
                _OUTPUT_COLUMNS,
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, ", ".join(f"{name} long" for name in _OUTPUT_COLUMNS)
    )
