"""Test that operators with incremental output return complete results after task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barmill.llm import packing, queries, token_files
from barmill.llm.texts import text_batches
from barmill.llm.token_counts import count_tokens
from barmill.llm.vocabularies import resolve_vocabulary_path
from tests.builders import list_relative_files, collect_sorted_rows
from tests.llm.corpus import documents, generate_text


@pytest.fixture
def docs(spark, monkeypatch):
    def fail_on_first_attempt(batches, max_bytes):
        for batch_index, batch in enumerate(text_batches(batches, 1)):
            if batch_index == 8 and TaskContext.get().attemptNumber() == 0:
                raise MemoryError("The task dies halfway.")
            yield batch

    for module in (packing, token_files):
        monkeypatch.setattr(module, "text_batches", fail_on_first_attempt)
    return documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(30)])


@pytest.fixture
def vocabulary():
    return resolve_vocabulary_path(queries.BYTE_VOCABULARY)


@pytest.fixture
def lengths(docs, vocabulary):
    return collect_sorted_rows(
        count_tokens(docs, vocabulary).select("doc_id", F.col("n_tokens") + 1)
    )


def test_manifest_excludes_shards_from_failed_attempts(
    spark, tmp_path, docs, vocabulary, lengths
):
    manifest = token_files.write_token_files(
        docs, str(tmp_path), vocabulary, 2, shard_tokens=900
    )
    assert manifest.count() < len(list_relative_files(tmp_path / "shards"))
    stored_df = token_files.read_token_files(spark, str(tmp_path))
    assert collect_sorted_rows(stored_df, "doc_id", "n_tokens") == lengths


def test_retried_task_packs_each_token_exactly_once(docs, vocabulary, lengths):
    packed_df = packing.pack_documents(docs, vocabulary, 1)
    assert collect_sorted_rows(packed_df.groupBy("doc_id").sum("length")) == lengths
