"""Test chunked and per-word encoding against full-text encoding by the tokenizers library."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barmill.llm import queries, word_memo
from barmill.llm.token_counts import count_tokens, encode_in_chunks
from barmill.llm.vocabularies import (
    Vocabulary,
    read_vocabulary,
    resolve_vocabulary_path,
)
from tests.llm.corpus import sort_rows, generate_text, read_document_texts

FRAGMENTS = [
    *"ab1'!<|İﬁ中😀 \n\t\x00\x1c\x85\u00a0\u2003\u3000\u0301\u0323\u0338\u1100\u1161\u11a8",
    *(
        "'ll",
        "'s",
        "  ",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "a" * 30,
        " " * 30,
        "…",
    ),
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)


@pytest.fixture(
    scope="module", params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def vocabulary(request):
    return Vocabulary(resolve_vocabulary_path(request.param))


def encode_whole_text(vocabulary, text):
    return vocabulary.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_counts_match_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text in read_document_texts(corpus)
        for count in [len(tokenizer.encode(text, add_special_tokens=False))]
    ]
    actual = queries.token_counts(spark, corpus).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert all(
        row.n_chunks > 1 or row.n_widenings for row in actual if row.n_bytes >= 40_000
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=tricky_texts, chunk=st.integers(8, 60), overlap=st.integers(1, 8))
def test_chunked_encoding_matches_full_text_encoding(vocabulary, text, chunk, overlap):
    text *= 3
    segments = encode_in_chunks(vocabulary, text, chunk, overlap)
    assert [
        token for segment in segments for token in segment.ids
    ] == encode_whole_text(vocabulary, text)


def test_overlap_widens_only_for_words_longer_than_overlap(vocabulary):
    text = f"{generate_text(0, 200)} {'ab' * 700} {generate_text(1, 200)}"
    segments = list(encode_in_chunks(vocabulary, text, 200, 64))
    assert [
        token for segment in segments for token in segment.ids
    ] == encode_whole_text(vocabulary, text)
    assert sum(segment.widenings > 0 for segment in segments) == 1 and len(segments) > 8


@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=st.lists(tricky_texts, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    ids, counts = vocabulary.memo.encode(pa.array(["sliced off", *texts])[1:])
    expected = [encode_whole_text(vocabulary, text) for text in texts]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_full_cache_evicts_newest_words(monkeypatch):
    monkeypatch.setattr(word_memo, "_MEMO_BYTES", 30)
    cache_misses = []

    def encode_as_length(words):
        cache_misses.extend(words)
        return [[len(word)] for word in words]

    cache = word_memo.WordTokenCache(
        encode_as_length, np.tile(np.arange(256) == ord(" "), (256, 1))
    )
    texts = "a bb bb", "a ccc dddd", "a dddd"
    actual = [cache.encode(pa.array([text]))[0].tolist() for text in texts]
    assert actual == [[1, 3, 3], [1, 4, 5], [1, 5]]
    assert cache_misses == ["a", " bb", " ccc", " dddd", " dddd"]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff").alias("text")
    )
    (row,) = count_tokens(
        docs, resolve_vocabulary_path(queries.BYTE_VOCABULARY)
    ).collect()
    assert (row.n_bytes, row.n_tokens) == (5, 2)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    tokenizer_config = json.loads(
        read_vocabulary(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    )
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="independently"):
        Vocabulary(str(tmp_path / "whole.json"))
