"""Tests that the license keyword prefilter drops no matches and overlaps resolve as documented."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm import queries
from barmill.llm.license_rules import LICENSE_RULES
from barmill.llm.license_scan import scan_licenses
from tests.builders import get_physical_plan, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, run_reference_sql

LICENSE_NOTICES = {
    "/* Released under the\n * MIT_License. */": ["mit"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License, version 2": ["agpl"],
    "GNU General Public License, version 3, or the Apache License 2.0": [
        "apache-2.0",
        "gpl-3.0",
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/": ["cc-by-nc-sa"],
    "© 2020. Tous droits réservés.": ["proprietary"],
    "Submit license forms mit dem Apache helicopter; émit license; a general public": [],
}


@pytest.fixture(scope="module")
def examples():
    """Generate sample matches for every rule as ``(rule index, text)`` pairs."""
    samples = []
    patterns = (re.compile(rule.pattern, re.A) for rule in LICENSE_RULES)
    strategies = [st.from_regex(pattern, fullmatch=True) for pattern in patterns]

    @settings(max_examples=6, deadline=None, derandomize=True, database=None)
    @given(st.data())
    def draw_samples(start, data):
        samples.extend(
            (i, data.draw(strategies[i]))
            for i in range(len(strategies))[start : start + 10]
        )

    for start in range(0, len(strategies), 10):
        draw_samples(start)
    return list(dict.fromkeys(samples))


def brute_force(text):
    """Apply every rule without the keyword prefilter and resolve overlaps pairwise."""
    normalized = re.sub(r"[^A-Za-z0-9\x80-\U0010ffff]+", " ", f" {text} ")
    detections = sorted(
        (
            *(normalized.count(" ", 0, offset) for offset in match.span()),
            i,
            rule.label,
            rule.priority,
        )
        for i, rule in enumerate(LICENSE_RULES)
        for match in re.finditer(f" ({rule.pattern})(?= )", normalized, re.I | re.A)
    )

    def suppresses(a, b):
        a_positions = set(range(*a[:2]))
        b_positions = set(range(*b[:2]))
        return bool(a_positions & b_positions) and (a[4], a_positions > b_positions) > (
            b[4],
            False,
        )

    return [
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    ]


def test_base_phrases_match_reference_sql(spark, corpus):
    result_df = queries.license_labels(spark, corpus)
    table = result_df.toArrow()
    assert_same_rows(
        table.drop(["labels", "score"]), run_reference_sql(corpus, "license_phrases")
    )
    for row in table.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) == bool(row["labels"])
    assert not re.search(
        "Python|Arrow|Pandas|Join|from_json", get_physical_plan(result_df)
    )


def test_notices_get_most_specific_label(spark):
    result_df = scan_licenses(documents(spark, enumerate(LICENSE_NOTICES)))
    assert [
        labels for _, labels in collect_sorted_rows(result_df, "doc_id", "labels")
    ] == list(LICENSE_NOTICES.values())


def test_every_match_contains_its_rule_keyword(examples):
    assert len(LICENSE_RULES) > 200
    assert [
        text for i, text in examples if LICENSE_RULES[i].keyword not in text.split()
    ] == []


def test_prefiltered_scan_matches_brute_force(spark, examples):
    phrases = [text for _, text in examples]
    texts = [",\n# ".join(phrases[start::40]).title() for start in range(40)]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "detections"
    )
    assert [list(map(tuple, detections)) for _, detections in actual] == list(
        map(brute_force, texts)
    )


def test_scans_repeated_notices_without_truncation(spark):
    docs = documents(spark, [(1, "Lesser General Public License. " * 5000)])
    (row,) = scan_licenses(docs).collect()
    assert (row.n_words, len(row.detections), row.labels) == (20_000, 10_000, ["lgpl"])
    assert row.detections[-1][:2] == (19_997, 20_000)
