"""Rule-based license detection using native Spark functions.

Text is normalized to space-separated words so that line breaks, comment markers and punctuation do
not prevent a match. A single pass extracts keywords, and only the rules for those keywords are
evaluated. When detections overlap, the higher priority wins. At equal priority, a detection
suppresses any shorter one it contains, so "Lesser General Public License" does not also count as
the General Public License.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.expressions import nested_literal, let, regex_matches, prefix_scan
from barmill.llm.license_rules import LICENSE_RULES, LicenseRule, Priority
from barmill.llm.texts import document_id, text_or_empty

# Runs of non-alphanumeric ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_KEYWORD_INDEX_TYPE = "map<string, array<struct<rule: int, label: string, priority: int, pattern: string>>>"


def _trie_regex(words: Iterable[str]) -> str:
    """Build a regex that matches any of the words, testing each shared prefix only once."""
    branches = defaultdict(list)
    for word in sorted(words):
        branches[word[:1]].append(word[1:])
    alternatives = [
        char and re.escape(char) + _trie_regex(suffixes)
        for char, suffixes in branches.items()
    ]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def _count_words(words: Column) -> Column:
    """Count words by counting spaces, assuming each word is preceded by exactly one."""
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))


def _whole_word_pattern(pattern: str) -> str:
    return f"(?i) ({pattern})(?= )"


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches of the rules whose keyword occurs in the text, sorted by start position."""
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        entry = {
            **rule._asdict(),
            "rule": rule_id,
            "pattern": _whole_word_pattern(rule.pattern),
        }
        keyword_index[entry.pop("keyword")].append(entry)

    def match_rule(rule: Column) -> Column:
        return F.transform(
            regex_matches(words, rule["pattern"], _count_words),
            lambda match: F.struct(
                *(match[name].alias(name) for name in ("start", "end")),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    keyword_hits = F.regexp_extract_all(
        words, F.lit(_whole_word_pattern(_trie_regex(keyword_index))), 1
    )
    keywords = F.array_distinct(
        F.transform(keyword_hits, lambda keyword: F.lower(keyword))
    )
    candidate_rules = F.flatten(
        F.transform(
            keywords,
            lambda keyword: nested_literal(keyword_index, _KEYWORD_INDEX_TYPE)[keyword],
        )
    )
    return F.sort_array(F.flatten(F.transform(candidate_rules, match_rule)))


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection["start"] < other["end"]) & (other["start"] < detection["end"])
    contains = (detection["start"] <= other["start"]) & (
        other["end"] <= detection["end"]
    )
    is_longer = detection["end"] - detection["start"] > other["end"] - other["start"]
    priority_diff = detection["priority"] - other["priority"]
    return overlaps & (
        (priority_diff > 0) | ((priority_diff == 0) & contains & is_longer)
    )


def _mark_suppressed(detections: Column) -> Column:
    """Flag suppressed detections, comparing only within each cluster of overlapping spans."""

    def resolve_cluster(cluster: Column) -> Column:
        def add_suppressed_flag(detection: Column) -> Column:
            return detection.withField(
                "suppressed",
                F.exists(cluster, lambda other: _suppresses(other, detection)),
            )

        return F.transform(cluster, add_suppressed_flag)

    def find_cluster_starts(running_max_end: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(detections) - 1)
        return F.filter(
            indices,
            lambda i: (i == 0)
            | (detections[i]["start"] >= F.get(running_max_end, i - 1)),
        )

    def split_into_clusters(starts: Column) -> Column:
        ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(detections))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(detections, start + 1, end - start)
        )

    clusters = let(
        let(prefix_scan(detections["end"], F.greatest), find_cluster_starts),
        split_into_clusters,
    )
    resolved = F.flatten(F.transform(clusters, resolve_cluster))
    return F.when(F.size(detections) > 0, resolved).otherwise(F.array())


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Detect licenses in each document.

    Returns one row per input row with ``doc_id``, ``n_words``, all ``detections``, the ``labels`` of
    the unsuppressed detections and a ``score``: the highest priority found divided by the maximum
    possible priority.

    Each detection has zero-based ``start`` and exclusive ``end`` word offsets, a ``rule`` index, a
    ``label``, a ``priority`` and a ``suppressed`` flag. Detections with the same span and priority
    do not suppress each other.

    Null and empty texts have no words and score 0. Duplicate rows and null ids are processed
    normally, extra columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    padded_text = F.concat(F.lit(" "), text_or_empty(), F.lit(" "))
    words = F.col("words")
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    max_priority = F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0))
    return (
        docs.select(
            document_id(),
            F.regexp_replace(padded_text, _SEPARATORS, " ").alias("words"),
        )
        .select(
            "doc_id",
            (_count_words(words) - 1).cast("long").alias("n_words"),
            let(_match_rules(words, rules), _mark_suppressed).alias("detections"),
        )
        .withColumns(
            {
                "labels": F.sort_array(F.array_distinct(unsuppressed["label"])),
                "score": max_priority / int(max(Priority)),
            }
        )
    )
