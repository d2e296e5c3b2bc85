"""Test text statistics against reference SQL and learned rules against held-out labels."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barmill.llm import queries
from barmill.llm.decision_lists import DecisionList, learn_decision_list
from barmill.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import sort_rows, run_reference_sql


def test_statistics_match_reference_sql(spark, corpus):
    actual = queries.quality_verdicts(spark, corpus).toArrow()
    assert_same_rows(
        actual.drop(["kept", "rejected_by"]),
        run_reference_sql(corpus, "text_statistics"),
    )
    for row in actual.to_pylist():
        assert row["kept"] == (row["rejected_by"] is None)
        assert not (row["kept"] and row["base_failed"])


def test_learned_rules_classify_held_out_documents(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    labels = queries.read_labels(spark, sample_dir)
    is_held_out = F.col("doc_id") % 3 == 0
    quality_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.filter(~is_held_out))
    )
    actual = (
        quality_df.filter("NOT base_failed")
        .join(labels.filter(is_held_out), "doc_id")
        .toPandas()
    )
    pass_rates = actual.groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.2


def test_filter_preserves_full_rows_with_edge_case_labels(spark, odd_corpus):
    docs = queries.read_documents(spark, odd_corpus)
    labels = queries.read_labels(spark, odd_corpus)
    rules = learn_quality_rules(docs, labels)
    filtered_df = drop_low_quality_documents(docs, rules)
    expected = [
        row
        for row in docs.collect()
        if ", " in (row.text or "") and "#" not in row.text
    ]
    assert filtered_df.columns == docs.columns and sort_rows(
        filtered_df.collect()
    ) == sort_rows(expected)
    assert learn_quality_rules(docs, labels, max_training_rows=2) == DecisionList()


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels(
    spark,
):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.6) & (features.b <= 0.5)) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(features)) < 0.01)
    train_features = {name: features[name].to_numpy()[:3000] for name in features}
    model = learn_decision_list(train_features, noisy_labels[:3000])
    rule_features = [
        {condition.feature for condition in rule.conditions} for rule in model.rules[:2]
    ]
    assert sorted(rule_features, key=len) == [{"c"}, {"a", "b"}]
    match_expr = model.first_match({name: F.col(name) for name in features})
    matched_rules = (
        spark.createDataFrame(features[3000:])
        .select(match_expr.alias("rule"))
        .toPandas()
        .rule
    )
    assert (matched_rules.notna() == true_labels[3000:]).mean() > 0.98
    assert set(matched_rules.dropna()) <= set(map(str, model.rules))
