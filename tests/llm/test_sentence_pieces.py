"""Test the prefix-table encoder and the decoder against the SentencePiece library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barmill.llm import queries
from barmill.llm.sentence_pieces import PieceModel, decode_pieces
from barmill.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import sort_rows, read_document_texts

FRAGMENTS = [
    *"abt=-.▁中😀 \n\t\x00\u00a0\ufffd",
    "<s>",
    "<unk>",
    "<0x41>",
    "ing",
    " " * 7,
    "=" * 9,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.read(resolve_vocabulary_path(queries.PIECE_MODEL))


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_round_trip_digests_match_sentencepiece(spark, corpus, library):
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids) or ""),
        )
        for doc_id, text in read_document_texts(corpus)
        for ids in [library.encode(text)]
    ]
    assert sort_rows(queries.piece_round_trip(spark, corpus).collect()) == sort_rows(
        expected
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
def test_encode_matches_sentencepiece(model, library, text):
    assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_adjacent_piece_merges_match_sentencepiece_across_vocabulary(model, library):
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    texts = ["".join(pieces[offset::97]) for offset in range(97)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.sampled_from([0, 1, 2, 35, 28705]), min_size=1
    )
)
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([ids])).to_pylist() == [library.decode(ids)]


def test_decode_pieces_decodes_ids_and_treats_null_as_empty(spark, library):
    id_lists = [None, [], library.encode("é a")]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    actual = decode_pieces(
        ids_df, resolve_vocabulary_path(queries.PIECE_MODEL)
    ).collect()
    assert sort_rows(actual) == [(0, ""), (1, ""), (2, "é a")]
