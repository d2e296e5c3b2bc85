"""Tests for the Jaccard join against a brute-force baseline, and for its MinHash error bounds."""

import math
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from barmill.llm import jaccard_join as join_module
from barmill.llm import queries
from barmill.llm.jaccard_join import jaccard_join
from barmill.llm.minhash import SimilarityConfig, probability_above_threshold
from barmill.llm.tiles import prune_tiles
from tests.builders import settings
from tests.llm.corpus import (
    documents,
    replace_words,
    sort_rows,
    generate_text,
    read_document_texts,
)


def make_shingles(text):
    words = text.lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def brute_force_clusters(rows):
    """Return each row's document ID, cluster ID and edge count by comparing all pairs."""
    shingle_sets = [make_shingles(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if 5 * n_shared >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared):
            degrees[a] += 1
            degrees[b] += 1
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    member_ids = [{rows[i][0] for i in members} - {None} for members in clusters]
    cluster_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return sort_rows(zip([row[0] for row in rows], cluster_ids, degrees))


def test_clusters_and_edge_counts_match_brute_force(spark, corpus):
    actual = queries.near_duplicates(spark, corpus).collect()
    assert sort_rows(actual) == brute_force_clusters(read_document_texts(corpus))


def test_dense_clusters_chains_and_borderline_pairs_keep_all_edges_across_tiles(spark):
    rng = Random(0)
    words = [f"w{i}" for i in range(200)]
    cluster = [
        replace_words(generate_text(1), *rng.sample(range(120), rng.randint(0, 3)))
        for _ in range(60)
    ]
    chain = [" ".join(words[start : start + 60]) for start in range(0, 140, 5)]
    # Adjacent texts are so similar that pivots are themselves assigned to other pivots.
    dense_chain = [
        " ".join(generate_text(4, 200).split()[start : start + 100])
        for start in range(90)
    ]
    borderline = [
        " ".join(generate_text(2).split()[:length]) for length in (104, 84, 83)
    ]
    boilerplate = [
        f"{generate_text(3, 80)} {generate_text(10 + seed, 20)}" for seed in range(20)
    ]
    texts = cluster + chain + dense_chain + borderline + boilerplate + cluster[:1] * 30
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = jaccard_join(documents(spark, rows), block_size=12).collect()
    assert sort_rows(row[:3] for row in actual) == brute_force_clusters(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_handles_empty_blocks_with_block_size_one(spark):
    rows = [
        (doc_id, replace_words(generate_text(1), *range(0, 9 * doc_id, 20)))
        for doc_id in range(7)
    ]
    actual = jaccard_join(documents(spark, rows), block_size=1).collect()
    assert sort_rows(row[:3] for row in actual) == brute_force_clusters(rows)


def test_counts_dense_cluster_edges_without_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_by_tile = join_module._by_tile

    def by_tile_spy(df, *sort_columns):
        row_counts.append(df.count())
        return original_by_tile(df, *sort_columns)

    monkeypatch.setattr(join_module, "_by_tile", by_tile_spy)
    cluster = [f"{generate_text(1)} page{i}" for i in range(400)]
    extra_texts = [
        replace_words(generate_text(1), 30, 60),
        replace_words(generate_text(1), 30, 60, 90),
        cluster[7],
    ]
    rows = list(enumerate(cluster + extra_texts))
    docs = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    actual = jaccard_join(docs, block_size=8).collect()
    assert sort_rows(row[:3] for row in actual) == brute_force_clusters(rows)
    assert max(row_counts) < 1.2 * SimilarityConfig().bands * len(rows)


def test_posterior_matches_beta_distribution_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    likelihood = grid**20 * (1 - grid) ** 12
    tail = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert probability_above_threshold(0.8, 20, 32) == pytest.approx(tail, rel=1e-6)


def test_false_negative_rate_at_threshold_is_negligible():
    config = SimilarityConfig()
    survival_probs = np.ones(1)
    for hash_slice, min_matches in config.looks():
        n = hash_slice.stop - hash_slice.start
        match_pmf = [math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(n + 1)]
        survival_probs = np.convolve(survival_probs, match_pmf)
        survival_probs[:min_matches] = 0
    lsh_miss_prob = (1 - 0.8**config.band_size) ** config.bands
    assert lsh_miss_prob + 1 - survival_probs.sum() < 1e-5


def test_minhash_agreement_matches_independent_trials():
    word_lists = [
        [f"{pair}-{position}" for position in range(104)] for pair in range(400)
    ]
    text_arrays = (
        pa.array([" ".join(words[:length]) for words in word_lists])
        for length in (104, 84)
    )
    (long_buckets, long_signatures), (short_buckets, short_signatures) = map(
        SimilarityConfig().sketch, text_arrays
    )
    agreement = (long_signatures == short_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 160), rel=0.15)
    assert (long_buckets == short_buckets).mean() == pytest.approx(0.8**5, abs=0.02)


def test_prunes_dissimilar_candidates_before_fetching_text():
    texts = [
        generate_text(1),
        replace_words(generate_text(1), 50),
        f"{generate_text(1, 60)} {generate_text(2, 60)}",
    ]
    signatures = [
        row.tobytes() for row in SimilarityConfig().sketch(pa.array(texts))[1]
    ]
    single_tile = dict.fromkeys(["bucket", "tile", "side"], [0] * 3)
    earlier_buckets = pa.array([[]] * 3, pa.list_(pa.int64()))
    batch = pa.record_batch(
        dict(single_tile, node=[0, 1, 2], earlier=earlier_buckets, signature=signatures)
    )
    assert [
        output["node"].to_pylist()
        for output in prune_tiles(SimilarityConfig(), [batch])
    ] == [[0, 1]]
