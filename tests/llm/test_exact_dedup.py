"""Tests that merge-tree exact deduplication matches a plain group-by on text."""

import re

import pytest
from pyspark.sql import functions as F

from barmill.llm import queries
from barmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, sort_rows, run_reference_sql


def test_exact_duplicates_match_reference_sql(spark, corpus):
    result_df = queries.exact_copies(spark, corpus)
    assert_same_rows(result_df, run_reference_sql(corpus, "exact_copies"))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


@pytest.mark.parametrize(("fan_in", "rounds"), [(2, 3), (4, 2)])
def test_handles_skew_and_hash_collisions_across_merge_levels(spark, fan_in, rounds):
    texts = [
        "hot" if doc_id % 3 == 0 else f"text {doc_id % 100:03d}"
        for doc_id in range(600)
    ]
    docs = documents(spark, enumerate(texts), partitions=7)
    # Force hash collisions with far fewer digests than texts, still spread across all buckets.
    result_df = find_exact_duplicates(
        docs, fan_in=fan_in, digest=F.xxhash64(F.crc32("text") % 9)
    )
    assert get_physical_plan(result_df).count("Generate inline(transform") == rounds
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (doc_id, texts.index(text), texts.count(text), doc_id == texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("keep", "stays"), [("smallest", (1, "")), ("largest", (2, None))]
)
def test_keeps_exactly_one_row_per_text(spark, keep, stays):
    tied_rows = [(3, "a"), (3, "a"), (None, "a"), (3, "A"), (None, "b"), (None, "b")]
    docs = documents(spark, [(1, ""), (2, None), *tied_rows]).withColumn(
        "IDENTITY", F.lit(0)
    )
    expected = [(*row, 0) for row in (stays, (3, "a"), (3, "A"), (None, "b"))]
    assert sort_rows(drop_exact_duplicates(docs, keep).collect()) == sort_rows(expected)
