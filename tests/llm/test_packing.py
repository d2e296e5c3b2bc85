"""Tests that every token is packed exactly once, into sequences with minimal padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm import queries
from barmill.llm.packing import BestFitPacker, Piece, assemble_sequences, pack_documents
from barmill.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import documents, generate_text, read_document_texts


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
    )


def collect_windows(packer, lengths):
    pieces = (
        Piece(doc_id, 0, length, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    )
    return list(packer.windows(pieces))


def sequence_lengths(pieces):
    """Return each sequence's token count, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    return [token_counts.pop(sequence_id) for sequence_id in range(len(token_counts))]


def test_pieces_cover_every_document_exactly_once(spark, corpus, encode):
    pieces = queries.packed_pieces(spark, corpus).collect()
    lengths = sorted(sequence_lengths(pieces))
    assert all(2048 - 16 <= length <= 2048 for length in lengths[1:])
    encoded = [(doc_id, encode(text)) for doc_id, text in read_document_texts(corpus)]
    tokens_by_doc = {(doc_id, len(tokens)): tokens for doc_id, tokens in encoded}
    coverage = {
        key: np.zeros(len(tokens), int) for key, tokens in tokens_by_doc.items()
    }
    for piece in pieces:
        key, span = (piece.doc_id, piece.doc_tokens), slice(
            piece.start, piece.start + piece.length
        )
        assert zlib.crc32(tokens_by_doc[key][span]) == piece.ids_crc32
        coverage[key][span] += 1
    row_counts = Counter((doc_id, len(tokens)) for doc_id, tokens in encoded)
    assert all((coverage[key] == count).all() for key, count in row_counts.items())


def test_packer_uses_best_fit_window_or_evicts_fullest():
    windows = collect_windows(
        BestFitPacker(10, open_windows=2, max_padding=10), [5, 7, 2, 8, 5]
    )
    lengths = [
        ([piece.length for piece in pieces], is_leftover)
        for pieces, is_leftover in windows
    ]
    assert lengths == [([7, 2], False), ([5, 5], False), ([8], True)]


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 50)), st.integers(1, 4), st.integers(0, 16))
def test_packer_respects_window_and_padding_limits(lengths, open_windows, max_padding):
    windows = collect_windows(BestFitPacker(16, open_windows, max_padding), lengths)
    sizes = [
        (sum(piece.length for piece in pieces), is_leftover)
        for pieces, is_leftover in windows
    ]
    assert sum(size for size, _ in sizes) == sum(lengths)
    assert sum(is_leftover for _, is_leftover in sizes) <= open_windows
    assert all(
        size <= 16 and (is_leftover or 16 - size <= max_padding)
        for size, is_leftover in sizes
    )


def test_merges_leftover_windows_across_multiple_levels(spark, encode):
    rows = [(doc_id, generate_text(doc_id, 3 + doc_id % 17)) for doc_id in range(60)]
    vocabulary = resolve_vocabulary_path(queries.BYTE_VOCABULARY)
    packer = BestFitPacker(100, 3, max_padding=0)
    pieces = pack_documents(
        documents(spark, rows, 5), vocabulary, 1, packer, fan_in=2
    ).collect()
    assert set(sequence_lengths(pieces)[:-1]) == {100}
    reassembled = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {doc_id: encode(text).tobytes() for doc_id, text in rows}


def test_pads_sequences_unless_length_is_power_of_two(spark):
    piece_specs = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (*position, len(ids), np.array(ids, "<u4").tobytes())
        for *position, ids in piece_specs
    ]
    pieces_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    actual = (
        assemble_sequences(pieces_df, pad_id=9, capacity=6)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (row.offsets, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == [
        ([0, 2], [5, 6, 7, 9, 9, 9]),
        ([0], [1, 2, 3, 4]),
    ]
