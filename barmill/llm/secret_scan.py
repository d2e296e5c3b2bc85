"""Detect and redact secrets with a trigram index, using native Spark functions.

Each rule's regex runs only on documents that match its trigram query. A rule with no required
trigrams, such as the rule for hexadecimal keys, runs on every document.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.expressions import (
    nested_literal,
    unique_column_name,
    let,
    regex_matches,
    prefix_scan,
)
from barmill.llm.prefilter import bloom_might_contain
from barmill.llm.secret_rules import SECRET_RULES, SecretRule
from barmill.llm.texts import document_id, text_or_empty
from barmill.llm.trigram_index import (
    build_postings,
    intersect_postings,
    posting_id,
    build_trigram_query,
)
from barmill.workspace import materialize

PLACEHOLDER = "[REDACTED]"

_RULE_TYPE = "array<struct<kind: string, pattern: string, confirm: string>>"
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def _confirmed_spans(
    text: Column, rule_indices: Column, rules: Sequence[SecretRule]
) -> Column:
    """Return the spans matched by the rules at ``rule_indices``, sorted by start, then rule."""

    def spans_for_rule(rule_index: Column) -> Column:
        rule = nested_literal([rule._asdict() for rule in rules], _RULE_TYPE)[
            rule_index
        ]
        matches = regex_matches(text, rule["pattern"])
        return F.transform(
            F.filter(
                matches, lambda match: F.regexp_like(match["found"], rule["confirm"])
            ),
            lambda match: F.struct(
                match["start"].alias("start"),
                rule_index.alias("rule"),
                match["end"].alias("end"),
                rule["kind"].alias("kind"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(rule_indices, spans_for_rule)))


def _with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], spans_col: str
) -> DataFrame:
    """Add the spans as ``spans_col``, which must be unused. Only candidate texts are shuffled."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    postings = build_postings(
        docs, set().union(*(clause for query in queries for clause in query))
    )
    candidates = materialize(intersect_postings(postings, queries), "candidates")
    maybe_candidate = bloom_might_contain(posting_id(), candidates.select("number"))
    join_key = unique_column_name(docs, "number")
    joined_df = docs.filter(maybe_candidate).join(
        candidates.toDF(join_key, spans_col).hint("merge"),
        posting_id() == F.col(join_key),
        "left",
    )
    combined_df = joined_df.drop(join_key).union(
        docs.filter(~maybe_candidate).withColumn(spans_col, F.lit(None))
    )
    unindexed_rules = [
        rule_index for rule_index, query in enumerate(queries) if not query
    ]
    rule_indices = F.concat(
        nested_literal(unindexed_rules, "array<int>"), F.coalesce(spans_col, F.array())
    )
    return combined_df.withColumn(
        spans_col, _confirmed_spans(text_or_empty(), rule_indices, rules)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``start``, ``rule``, ``end`` and ``kind``).

    Each rule yields its leftmost non-overlapping matches, so only spans from different rules can
    overlap. Offsets are in code points, and ``end`` is exclusive. Null and empty texts have no
    spans. Rows with null or duplicate IDs get the spans of their own text. Extra columns are
    ignored, and an empty DataFrame produces no rows.
    """
    return _with_spans(docs.select(document_id(), "text"), rules, "spans").drop("text")


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each group of overlapping or adjacent spans with a single placeholder."""

    def find_gaps(running_max_ends: Column) -> Column:
        starts = F.array_prepend(running_max_ends, F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(text).cast("long"))
        bounds = F.zip_with(
            starts, ends, lambda start, end: F.array(start, end).cast("array<int>")
        )
        return F.filter(
            bounds, lambda gap, i: (gap[0] < gap[1]) | (i == 0) | (i == F.size(spans))
        )

    def extract_unredacted_segments(utf32_bytes: Column) -> Column:
        def decode_segment(gap: Column) -> Column:
            segment_bytes = F.substring(
                utf32_bytes, gap[0] * 4 + 1, (gap[1] - gap[0]) * 4
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment_bytes), "UTF-32")

        return F.transform(
            let(prefix_scan(spans["end"], F.greatest), find_gaps), decode_segment
        )

    # UTF-32 uses four bytes per code point, so segments can be sliced without scanning the text.
    return F.array_join(
        let(F.encode(F.make_valid_utf8(text), "UTF-32"), extract_unredacted_segments),
        placeholder,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact every span detected by ``find_secrets``, preserving all rows and columns.

    Texts without secrets, including null texts, are left unchanged.
    """
    spans_col = unique_column_name(docs, "spans")
    text, spans = F.col("text"), F.col(spans_col)
    redacted = F.when(
        F.size(spans) > 0, _redact_spans(text, spans, placeholder)
    ).otherwise(text)
    return (
        _with_spans(docs, rules, spans_col).withColumn("text", redacted).drop(spans_col)
    )
