"""Test the sampler against exact table-count probabilities and check model invariants."""

import math
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barmill.llm import queries
from barmill.llm.pitman_yor import PitmanYor, score_documents
from barmill.llm.seating import TableCountSampler
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_text, run_reference_sql

SHORT_CHAIN = PitmanYor(burn_in=1, samples=2)


def stirling_numbers(customers, discount):
    """Return generalized Stirling numbers for 1 to ``customers`` tables, up to a common factor."""
    row, (numerator, denominator) = [1], discount.as_integer_ratio()
    for seated in range(1, customers):
        existing_terms = [
            value * (denominator * seated - numerator * tables)
            for tables, value in enumerate(row, 1)
        ]
        row = [
            existing + denominator * new
            for existing, new in zip([*existing_terms, 0], [0, *row])
        ]
    return row


def test_unigram_scores_match_reference_sql(spark, corpus):
    actual = queries.language_model_scores(spark, corpus).toArrow()
    assert_same_rows(
        actual.drop(["score", "perplexity"]),
        run_reference_sql(corpus, "unigram_scores"),
    )
    scores = actual.to_pandas()
    assert np.isfinite(scores.score).all() and (scores.score < 0).all()
    held_out = scores[scores.held_out]
    assert held_out.score.sum() >= held_out.base_score.sum()


@pytest.mark.parametrize(
    ("customers", "weight"), [(2, 0.3), (9, 2.0), (300, 5.0), (900, 0.5), (900, 60.0)]
)
@pytest.mark.parametrize("discount", [Fraction(1, 2), Fraction(4, 5)])
def test_sampled_table_counts_match_exact_distribution(customers, weight, discount):
    coefficients = stirling_numbers(customers, discount)
    log_weights = np.array(
        [
            math.log(n) + tables * math.log(weight)
            for tables, n in enumerate(coefficients, 1)
        ]
    )
    exact_probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    rng = np.random.default_rng(0)
    samples = TableCountSampler(float(discount)).draw(
        np.full(5000, customers), weight, rng
    )
    empirical_probs = np.bincount(samples, minlength=customers + 1)[1:] / len(samples)
    assert np.abs(np.cumsum(empirical_probs - exact_probs)).max() < 0.025


def test_corpus_without_repeats_matches_closed_form(spark):
    docs = documents(spark, [(0, "a b"), (1, "A z")])
    actual = (
        score_documents(docs, F.col("doc_id") == 0, SHORT_CHAIN)
        .orderBy("doc_id")
        .collect()
    )
    # Each of the three words has one customer and one table, both in the parent and as a context.
    p_unknown = (10 + 0.6 * 3) / 4 / 13
    p_known = 0.4 / 13 + p_unknown
    p_seen_bigram = (0.2 + 10.8 * p_known) / 11
    expected = [p_seen_bigram**3, p_seen_bigram * (10.8 * p_unknown / 11) * p_known]
    assert [10**row.score for row in actual] == pytest.approx(expected, rel=1e-6)


def test_text_probabilities_sum_to_one(spark):
    # Almost all training texts end after one word, so long texts have negligible probability mass.
    training_rows = [
        (-1, text) for text in [""] * 90 + ["a"] * 400 + ["b"] * 300 + ["a b"] * 9
    ]
    texts = [
        " ".join(words)
        for length in range(8)
        for words in product("ab?", repeat=length)
    ]
    docs = documents(spark, training_rows + list(enumerate(texts)))
    scores = score_documents(
        docs, F.col("doc_id") < 0, SHORT_CHAIN, shard_tokens=5000
    ).toPandas()
    assert 0.99 < (10 ** scores.score[~scores.trained]).sum() <= 1


def test_scores_are_independent_of_partitioning(spark):
    rows = [(seed, generate_text(seed % 25, 60)) for seed in range(40)]

    def compute_scores(num_partitions):
        docs = documents(spark, rows, num_partitions)
        is_training = F.col("doc_id") > 3
        scores_df = score_documents(docs, is_training, SHORT_CHAIN, shard_tokens=500)
        return dict(scores_df.select("doc_id", "score").collect())

    assert compute_scores(1) == pytest.approx(compute_scores(3), rel=1e-12)
