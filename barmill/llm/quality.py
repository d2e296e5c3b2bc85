"""Document quality filtering: two fixed rules, followed by a decision list trained on labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.decision_lists import DecisionList, learn_decision_list
from barmill.llm.text_statistics import text_statistics
from barmill.llm.texts import document_id, select_id_and_text, valid_utf8_text

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Features available to rules in addition to the word count, as (numerator, denominator) pairs.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}


def _feature_columns(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _failed_fixed_rule(counts: Column) -> Column:
    """Return the first fixed rule that a document fails, or null if it passes both."""
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return F.when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "too repetitive"
    )


def _rejection_reason(counts: Column, rules: DecisionList) -> Column:
    return F.coalesce(
        _failed_fixed_rule(counts), rules.first_match(_feature_columns(counts))
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> DecisionList:
    """Train a decision list to reject documents whose ``quality`` is 0 in ``labels``.

    Labels are joined on ``doc_id``. At most ``max_training_rows`` labelled documents are sampled by
    id hash, which bounds both the label broadcast and the features collected to the driver.
    Documents that fail a fixed rule never reach the decision list and are excluded, as are null
    ids, null labels and ids with conflicting labels. Returns an empty decision list if there are
    no usable labels.
    """
    sample_order = F.xxhash64("doc_id"), "doc_id"
    sampled_labels = (
        labels.select(document_id(), (F.col("quality").cast("int") == 0).alias("poor"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_and("poor").alias("poor"), F.bool_or("poor").alias("ever_poor"))
        .filter(F.col("poor") == F.col("ever_poor"))
        .orderBy(*sample_order)
        .limit(max_training_rows)
    )
    counts = F.col("counts")
    features = _feature_columns(counts)
    examples = (
        select_id_and_text(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "poor", text_statistics(F.col("text")).alias("counts"))
        .orderBy(*sample_order, counts)
        .limit(max_training_rows)
        .filter(_failed_fixed_rule(counts).isNull())
        .select("poor", *(feature.alias(name) for name, feature in features.items()))
        .toArrow()
    )
    feature_values = {name: examples[name].to_numpy() for name in features}
    return learn_decision_list(feature_values, examples["poor"].to_numpy())


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Apply the fixed and learned quality rules to each row, without a shuffle.

    Returns ``doc_id``, the text statistics, ``base_failed``, ``kept`` and ``rejected_by``, which
    describes the first matching rule. Null or empty text has no words and is rejected as too short.
    Duplicate rows and null ids are evaluated like any other row, extra columns are ignored, and
    empty input returns no rows.
    """
    counts = F.col("counts")
    return docs.select(
        document_id(), text_statistics(valid_utf8_text()).alias("counts")
    ).select(
        "doc_id",
        "counts.*",
        _failed_fixed_rule(counts).isNotNull().alias("base_failed"),
        _rejection_reason(counts, rules).isNull().alias("kept"),
        _rejection_reason(counts, rules).alias("rejected_by"),
    )


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    return docs.filter(
        _rejection_reason(text_statistics(valid_utf8_text()), rules).isNull()
    )
