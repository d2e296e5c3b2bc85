"""Tokenize texts word by word with a cache, so a repeated word costs only a lookup.

Texts are split at word boundaries (*seams*): adjacent byte pairs where the tokenizer always starts
a new token and uses no context from the other side. The result therefore matches uncached encoding.
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from barmill.llm.ragged import (
    dictionary_encode,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
)
from barmill.llm.texts import slice_texts_by_size, get_utf8_buffers

# Preferred input batch size, chosen to amortize rehashing the cached words on every batch.
CACHE_BATCH_BYTES = 4 * 1024 * 1024
_MEMO_BYTES = 16 * 1024 * 1024
_BYTES_PER_CALL = 16 * 1024
# Non-ASCII whitespace. U+180E is whitespace in older Unicode versions.
_NON_ASCII_SPACES = [*filter(str.isspace, map(chr, range(0x80, 0x3001))), "\u180e"]


def byte_pairs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's adjacent byte pairs as an index into a 256x256 boundary table."""
    content = np.frombuffer(text.encode(), np.uint8)
    return content[:-1], content[1:]


def _follows_non_ascii_space(content: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """For each position just after a non-ASCII character, check whether that character is whitespace."""
    spaces = [int.from_bytes(space.encode()) for space in _NON_ASCII_SPACES]
    last_two = content[positions - 2].astype(np.int32) << 8 | content[positions - 1]
    last_three = content[np.maximum(positions - 3, 0)].astype(np.int32) << 16 | last_two
    return np.isin(last_two, spaces) | np.isin(last_three, spaces)


def _split_at_boundaries(
    texts: pa.Array, boundaries: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words and per-text word counts. Never splits a text after non-ASCII whitespace."""
    content, offsets = get_utf8_buffers(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = boundaries.ravel()[
        content[:-1].astype(np.uint16) << 8 | content[1:]
    ]
    after_non_ascii = np.flatnonzero(is_boundary[1:] & (content >= 0x80)) + 1
    is_boundary[after_non_ascii[_follows_non_ascii_space(content, after_non_ascii)]] = (
        False
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
    return words, np.diff(np.searchsorted(word_offsets, offsets))


class WordTokenCache:
    """A size-bounded, per-worker cache from words to token ids."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        boundaries: np.ndarray,
    ) -> None:
        self._encode_words = encode_words
        self._seams = boundaries
        self._words = pa.array([], pa.large_string())
        self._ids = self._lengths = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text token counts."""
        codes, n_words = self._look_up(texts)
        lengths = self._lengths[codes]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[codes], lengths)
        ]
        return ids, list_sums(lengths, n_words)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        codes, n_words = self._look_up(texts)
        return list_sums(self._lengths[codes], n_words)

    def _make_room(self) -> None:
        """Evict the most recently added words, since frequent words tend to be cached early."""
        while self._words.nbytes > _MEMO_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._lengths = (
                self._words[:n_retained],
                self._lengths[:n_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._make_room()
        words, n_words = _split_at_boundaries(texts, self._seams)
        n_cached = len(self._words)
        codes, all_words = dictionary_encode(pa.concat_arrays([self._words, words]))
        ids = [self._ids]
        lengths = [self._lengths]
        new_words = all_words[n_cached:]
        for chunk in slice_texts_by_size(new_words, _BYTES_PER_CALL):
            encoded = self._encode_words(
                new_words[chunk].to_numpy(zero_copy_only=False).tolist()
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            lengths.append(np.fromiter(map(len, encoded), np.int32))
        self._words, self._ids, self._lengths = (
            all_words,
            np.hstack(ids),
            np.hstack(lengths),
        )
        return codes[n_cached:], n_words
