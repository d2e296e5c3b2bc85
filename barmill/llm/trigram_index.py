"""An inverted trigram index for finding the candidate documents of a regex.

Based on Cox, "Regular expression matching with a trigram index" (2012). A regex compiles to a
Boolean query: an AND of clauses, each an OR of trigrams. Posting lists are bitmaps over blocks of
64 document ids, so a frequent trigram's postings are spread over many rows, and union and
intersection are bitwise aggregates.
"""

from collections.abc import Iterable, Sequence
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.expressions import nested_literal, let
from barmill.llm.texts import text_or_empty

Clause = frozenset[str]

_MAX_CHAR_CLASS_SIZE = 6
_MAX_CLAUSE_SIZE = 24
_UNKNOWN_CLAUSE = frozenset([""])


def _expand_char_class(opcode: object, argument: object) -> set[str] | None:
    """Expand a literal or small ASCII class to lowercase characters. Return None for other nodes."""
    codes: set[int] = set()
    for member_opcode, value in (
        argument if opcode is syntax.IN else [(opcode, argument)]
    ):
        if member_opcode is syntax.LITERAL and value < 128:
            codes.add(value)
        elif member_opcode is syntax.RANGE and value[1] < 128:
            codes.update(range(value[0], value[1] + 1))
        else:
            return None
    characters = {chr(code).lower() for code in codes}
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else None


def _merge_alternatives(
    branches: Iterable[Sequence], suffixes: Clause
) -> tuple[list[Clause], Clause]:
    """Merge branches by taking unions of one clause from each, which hold whichever branch matches."""
    branch_clauses, branch_suffixes = zip(
        *(_walk(branch, suffixes) for branch in branches)
    )
    n_clauses = max(map(len, branch_clauses)) if all(branch_clauses) else 0
    unions = [
        Clause().union(*(clauses[k % len(clauses)] for clauses in branch_clauses))
        for k in range(n_clauses)
    ]
    return unions, Clause().union(*branch_suffixes)


def _walk(nodes: Sequence, suffixes: Clause) -> tuple[list[Clause], Clause]:
    """Collect the clauses of a node sequence. ``suffixes`` tracks the last two characters, if known."""
    clauses: list[Clause] = []
    for opcode, argument in nodes:
        node_clauses: list[Clause] = []
        if characters := _expand_char_class(opcode, argument):
            ngrams = Clause(
                suffix + character for suffix in suffixes for character in characters
            )
            if len(ngrams) <= _MAX_CLAUSE_SIZE and min(map(len, ngrams)) == 3:
                node_clauses = [ngrams]
            suffixes = Clause(ngram[-2:] for ngram in ngrams)
        elif opcode is syntax.SUBPATTERN:
            node_clauses, suffixes = _walk(argument[-1], suffixes)
        elif opcode is syntax.BRANCH:
            node_clauses, suffixes = _merge_alternatives(argument[1], suffixes)
        elif opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
            min_repeat, max_repeat, body = argument
            if (min_repeat, max_repeat) == (0, 1):
                node_clauses, suffixes = _merge_alternatives([[], body], suffixes)
            else:
                node_clauses, suffixes = _walk(
                    list(body) * min(min_repeat, 3), suffixes
                )
                suffixes = (
                    suffixes if min_repeat == max_repeat <= 3 else _UNKNOWN_CLAUSE
                )
        elif opcode not in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
            suffixes = _UNKNOWN_CLAUSE
        clauses += node_clauses
    return clauses, suffixes


def build_trigram_query(pattern: str) -> list[Clause]:
    """Return the clauses that any matching text satisfies once lowercased. If empty, any text may match.

    The pattern must have the same semantics in Python, which parses it here, and Java, which runs it.
    """
    clauses = list(dict.fromkeys(_walk(syntax.parse(pattern), _UNKNOWN_CLAUSE)[0]))
    return [
        clause for clause in clauses if not any(other < clause for other in clauses)
    ]


def posting_id() -> Column:
    """Return a document's id in the posting lists. Rows that share an id have their trigrams merged."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))


def build_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Index the given ASCII trigrams as rows of ``trigram``, ``block`` and a ``documents`` bitmap."""
    target_trigrams = sorted(trigrams)

    def extract_trigrams(content: Column) -> Column:
        def trigram_at(position: Column) -> Column:
            return F.substring(content, position, 3).cast("string")

        positions = F.sequence(F.lit(1), F.greatest(F.length(content) - 2, F.lit(1)))
        match_positions = F.filter(
            positions, lambda position: trigram_at(position).isin(target_trigrams)
        )
        return F.array_distinct(F.transform(match_positions, trigram_at))

    # Cast to binary so the cost of a substring does not depend on its offset.
    doc_trigrams = let(F.lower(text_or_empty()).cast("binary"), extract_trigrams)
    block = F.shiftright(posting_id(), 6)
    bit_index = posting_id().bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    # Use explode_outer: with explode, Spark would infer a filter that scans each text a second time.
    return (
        docs.select(block.alias("block"), bit.alias("bit"), doc_trigrams.alias("found"))
        .select("block", "bit", F.explode_outer("found").alias("trigram"))
        .filter(F.col("trigram").isNotNull())
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def intersect_postings(
    postings: DataFrame, queries: Sequence[Sequence[Clause]]
) -> DataFrame:
    """Return each candidate's posting id (``number``) and the indices of the ``queries`` it satisfies."""
    terms = [
        {
            "trigram": trigram,
            "query": query_index,
            "clause": clause_index,
            "n_clauses": len(clauses),
        }
        for query_index, clauses in enumerate(queries)
        for clause_index, clause in enumerate(clauses)
        for trigram in sorted(clause)
    ]
    term_type = (
        "array<struct<trigram: string, query: int, clause: int, n_clauses: int>>"
    )
    term_rows = postings.sparkSession.range(0, 1, 1, 1).select(
        F.inline(nested_literal(terms, term_type))
    )
    return (
        postings.repartition("block")
        .join(F.broadcast(term_rows), "trigram")
        .groupBy("block", "query", "n_clauses", "clause")
        .agg(F.bit_or("documents").alias("documents"))
        .groupBy("block", "query", "n_clauses")
        .agg(F.bit_and("documents").alias("documents"), F.count("*").alias("n_met"))
        .filter((F.col("n_met") == F.col("n_clauses")) & (F.col("documents") != 0))
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter(F.bit_get("documents", "place") == 1)
        .groupBy("block", "place")
        .agg(F.collect_list("query").alias("queries"))
        .select((F.col("block") * 64 + F.col("place")).alias("number"), "queries")
    )
