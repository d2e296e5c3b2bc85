"""Test that grammars and token shards round-trip losslessly for both full and range reads."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm import queries
from barmill.llm.grammar import build_grammar
from barmill.llm.token_files import Shard, read_token_files, write_token_files
from barmill.llm.vocabularies import resolve_vocabulary_path
from tests import builders
from tests.llm.corpus import documents, sort_rows, generate_text, read_document_texts


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
    )


def test_documents_are_read_back_in_id_order(spark, corpus, encode):
    actual = queries.stored_tokens(spark, corpus).collect()
    encoded = [(doc_id, encode(text)) for doc_id, text in read_document_texts(corpus)]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert sort_rows((row[0], *row[2:]) for row in actual) == sort_rows(expected)
    actual.sort(key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.start))
    offsets = np.cumsum([0, *(row.n_tokens for row in actual)])
    assert [row.start for row in actual] == offsets[:-1].tolist()


def test_shards_written_by_multiple_tasks_support_random_access(
    spark, tmp_path, encode
):
    rows = [(i * 3, generate_text(i % 7, 40)) for i in range(50)]
    write_args = (
        documents(spark, rows),
        str(tmp_path),
        resolve_vocabulary_path(queries.WORD_VOCABULARY),
        2,
    )
    with builders.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        manifest = write_token_files(*write_args, shard_tokens=300)
    assert manifest.count() > 16
    offsets = np.cumsum([0, *(len(encode(text)) for _, text in rows)])
    expected = [
        (doc_id, offset, encode(text).tobytes())
        for (doc_id, text), offset in zip(rows, offsets)
    ]
    for id_range, expected_rows in [
        (None, expected),
        ((31, 63), expected[11:22]),
        ((1, 2), []),
    ]:
        actual = read_token_files(spark, str(tmp_path), id_range).collect()
        assert (
            sorted((row.doc_id, row.start, row.ids) for row in actual) == expected_rows
        )
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40))),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(repeats, data):
    ids = np.array(
        [token for phrase, count in repeats for token in phrase * count], np.uint32
    )
    grammar = build_grammar(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(grammar)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()
    pair_counts = Counter(zip(grammar.sequence.tolist(), grammar.sequence[1:].tolist()))
    assert max(pair_counts.values(), default=0) < 5


def test_repeated_passage_is_stored_once():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    grammar = build_grammar(np.tile(passage, 200))
    assert (
        len(grammar.sequence) + len(grammar.rules) < 600 and grammar.lengths.max() > 500
    )


@pytest.mark.parametrize(("n_ids", "symbol_bytes"), [(32_000, 2), (70_000, 4)])
def test_shard_round_trips_when_16_bit_symbols_are_exhausted(
    tmp_path, n_ids, symbol_bytes
):
    rng = np.random.default_rng(0)
    ids = np.tile(np.concatenate([rng.permutation(n_ids) for _ in range(2)]), 5).astype(
        "<u4"
    )
    Shard.compress([None, 5], ids, np.array([10, len(ids) - 10])).write(
        str(tmp_path / "a.rpr")
    )
    shard = Shard.read(str(tmp_path / "a.rpr"))
    assert shard.grammar.sequence.itemsize == symbol_bytes
    assert shard.rows(0, 2)["ids"].to_pylist() == [
        ids[:10].tobytes(),
        ids[10:].tobytes(),
    ]


@pytest.mark.parametrize("kept", [0, 10, -1])
def test_rejects_truncated_shard(tmp_path, kept):
    path = tmp_path / "a.rpr"
    Shard.compress([1], np.arange(9), np.array([9])).write(str(path))
    path.write_bytes(path.read_bytes()[:kept])
    with pytest.raises(ValueError, match="intact"):
        Shard.read(str(path))
