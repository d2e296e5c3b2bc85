"""Word, character, line and repetition counts used to assess text quality."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.llm.ragged import dictionary_encode, list_sums, parent_indices, find_runs
from barmill.llm.texts import Words, split_words, slice_texts_by_size, get_utf8_buffers

_BATCH_BYTES = 1024 * 1024
_REPEAT_WINDOW = 3
# Characters to count, keyed by output field name.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".!?",
}
STATISTIC_FIELDS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)


def _count_distinct_per_text(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    packed_keys = np.sort(text_indices << 32 | codes)
    return np.bincount(packed_keys[find_runs(packed_keys)[0]] >> 32, minlength=n_texts)


def _count_repeated_ngram_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    starts, text_indices, ngram_ids = words.windows(_REPEAT_WINDOW)
    candidates = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    text_ngram_ids, _ = dictionary_encode(
        text_indices[candidates] << 32 | ngram_ids[candidates]
    )
    repeated_starts = starts[
        candidates[np.bincount(text_ngram_ids)[text_ngram_ids] > 1]
    ]
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return list_sums(in_repeated_ngram, words.counts)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    codes, distinct_lines = dictionary_encode(lines.flatten())
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(distinct_lines)).to_numpy() > 0
    )[codes]
    text_indices = parent_indices(lines.value_lengths().to_numpy())[is_non_blank]
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = _count_distinct_per_text(codes[is_non_blank], text_indices, len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    data, offsets = get_utf8_buffers(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": list_sums(word_lengths[words.codes], words.counts),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_distinct_words": _count_distinct_per_text(
            words.codes, parent_indices(words.counts), len(texts)
        ),
        **_count_lines(texts),
    }
    for name, chars in _CHARACTER_CLASSES.items():
        positions = np.flatnonzero(np.isin(np.arange(256), list(chars)).take(data))
        counts[name] = np.diff(np.searchsorted(positions, offsets))
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTIC_FIELDS], STATISTIC_FIELDS
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTIC_FIELDS`` for non-null text. Words split on ASCII whitespace."""

    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTIC_FIELDS))
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_statistics(texts[row_slice])
                for row_slice in slice_texts_by_size(texts, _BATCH_BYTES)
            ]
        )

    return statistics(text)
