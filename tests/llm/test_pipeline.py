"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from barmill.llm.queries import read_documents
from barmill.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, FAKE_SECRET


def test_each_stage_affects_only_expected_rows(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus)
    schema = docs.dtypes
    ids_before = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus), name)
        rows = docs.collect()
        ids_after = Counter(row.doc_id for row in rows)
        assert docs.dtypes == schema and ids_after <= ids_before
        dropped_by_stage[name], ids_before = ids_before - ids_after, ids_after
    assert dropped_by_stage == {
        "quality_rules": Counter([None, 1, 2, 3, *range(7, 13), *range(40, 48)]),
        "exact_dedup": Counter([None, 5]),
        "near_dedup": Counter([6]),
        "secret_scan": Counter(),
    }
    (redacted_row,) = [
        row for row in rows if (row.doc_id, row.text) not in EDGE_CASE_ROWS
    ]
    assert (
        redacted_row.doc_id,
        redacted_row.text.replace("[REDACTED]", FAKE_SECRET),
    ) in EDGE_CASE_ROWS
    assert all(row.n_chars == len(row.text) and row.spans == "spans" for row in rows)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_corpus).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == ids_before


def test_sample_corpus_packs_into_nearly_full_sequences(spark, small_corpus):
    pieces = corpus_pipeline.run(spark, small_corpus).toPandas()
    assert 130 < pieces.doc_id.nunique() < 180
    assert pieces.length.sum() > 0.97 * 2048 * pieces.sequence_id.nunique()


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
