"""Test the indexed secret scan against a brute-force regex scan. All secrets here are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barmill.llm import queries
from barmill.llm.secret_rules import SECRET_RULES, SecretRule
from barmill.llm.secret_scan import find_secrets, redact_secrets
from barmill.llm.trigram_index import (
    build_postings,
    intersect_postings,
    build_trigram_query,
)
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    FAKE_SECRET,
    documents,
    sort_rows,
    generate_text,
    read_document_texts,
)

SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Reference definitions of the base rules: (pattern, capture group, minimum group length).
BASE = {
    "assign": (rf"""(?ai)({SECRET_KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FILLER = "Zz9" * 20
TOKEN_PREFIXES = "ghp_ github_pat_ glpat- xoxb- AIza ya29. sk_live_ npm_ pypi-AgE hf_ hvs. AccountKey="
KNOWN_FORMAT_SECRETS = [
    *(prefix + FILLER for prefix in TOKEN_PREFIXES.split()),
    f"-----BEGIN RSA PRIVATE KEY-----\n{FILLER}\n-----END RSA PRIVATE KEY-----",
    f"https://hooks.slack.com/services/{FILLER}",
    f"SG.{FILLER[:22]}.{FILLER[:43]} eyJ{FILLER}.eyJ{FILLER}.{FILLER}",
    f"Authorization: Bearer {FILLER}, AUTHORIZATION: BASIC {FILLER}",
    f"db://user:madeup@host ASIA{'A1' * 8} AKIA{'A1' * 8} Secret : '{'ab12' * 8}'",
]


def find_base_rule_spans(text):
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(BASE.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def all_spans(text):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(SECRET_RULES)
        for match in re.finditer(rule.pattern, text, re.A)
        if re.search(rule.confirm, match[0])
    )


def test_base_spans_match_reference_rules(spark, corpus):
    def build_expected_row(doc_id, text):
        base_spans = find_base_rule_spans(text)
        counts = (sum(span.startswith(kind) for span in base_spans) for kind in BASE)
        spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in all_spans(text)
        )
        return doc_id, *counts, sha256(",".join(base_spans).encode()).hexdigest(), spans

    result_df = queries.secret_spans(spark, corpus)
    assert sort_rows(result_df.collect()) == sort_rows(
        build_expected_row(*row) for row in read_document_texts(corpus)
    )
    assert not re.search("Python|Arrow|Pandas|from_json", get_physical_plan(result_df))


def test_indexed_scan_detects_every_secret_format(spark):
    texts = [
        f"😀 {generate_text(seed, 9)} {secret} é"
        for seed, secret in enumerate(KNOWN_FORMAT_SECRETS)
    ]
    texts.append(f"{FAKE_SECRET} 😀 " * 3000)
    actual = collect_sorted_rows(find_secrets(documents(spark, enumerate(texts, -9))))
    assert [list(map(tuple, spans)) for _, spans in actual] == list(
        map(all_spans, texts)
    )
    assert {span.kind for _, spans in actual for span in spans} == {
        r.kind for r in SECRET_RULES
    }


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        ("AKIA[A-Z]+", ["aki", "kia"]),
        ("(?i)gh[po]_", ["gho ghp", "ho_ hp_"]),
        ("(abc|wxyz)", ["abc wxy", "abc xyz"]),
        ("ab_?c", ["abc b_c"]),
        ("abc(def)*ghi", ["abc", "ghi"]),
        ("abc|x", []),
        ("[0-9a-f]{24,}", []),
        ("ab[^c]de(?!fgh)", []),
    ],
)
def test_query_contains_required_trigrams(pattern, clauses):
    assert [
        " ".join(sorted(clause)) for clause in build_trigram_query(pattern)
    ] == clauses


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.data())
def test_trigram_query_has_no_false_negatives(data):
    def combine_patterns(subpatterns):
        repeated = st.tuples(
            subpatterns, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"])
        )
        joined = st.tuples(
            st.sampled_from(["", "", "|"]),
            st.lists(subpatterns, min_size=2, max_size=4),
        )
        return repeated.map("({0[0]}){0[1]}".format) | joined.map(
            lambda x: f"({x[0].join(x[1])})"
        )

    atoms = st.sampled_from(["a", "Bc", "abc", "[ab]", "[^a]", "é"])
    pattern = data.draw(st.recursive(atoms, combine_patterns))
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abBcdé")).lower()
    assert all(
        any(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )


def test_only_documents_matching_all_clauses_are_candidates(spark):
    texts = {0: "TOKEN", 1: "tok oke", 3: "ken oke tok", 64: "token", 130: "other"}
    query = build_trigram_query("token")
    postings = build_postings(documents(spark, texts.items()), set().union(*query))
    assert collect_sorted_rows(intersect_postings(postings, [query])) == [
        (0, [0]),
        (3, [0]),
        (64, [0]),
    ]


def test_rules_without_trigrams_fall_back_to_full_scan(spark):
    result_df = find_secrets(
        documents(spark, [(1, "pin 1234")]), [SecretRule("pin", "[0-9]{4}")]
    )
    assert [tuple(span) for span in result_df.first().spans] == [(4, 0, 8, "pin")]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    redacted_by_text = {
        f"😀 token={'ab12' * 8}\ufeff é {FAKE_SECRET}": "😀 #\ufeff é #",
        f"{FAKE_SECRET} end": "# end",
        "nothing here": "nothing here",
        None: None,
    }
    docs = documents(spark, enumerate(redacted_by_text)).withColumn("spans", F.lit(1))
    expected = [
        (doc_id, text, 1) for doc_id, text in enumerate(redacted_by_text.values())
    ]
    assert collect_sorted_rows(redact_secrets(docs, placeholder="#")) == expected
