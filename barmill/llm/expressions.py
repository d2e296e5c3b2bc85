"""Native column expressions for processing arrays and regex matches within a row."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark does no subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``."""
    existing = {name.lower() for name in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def array_sum(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, with an initial value of 0.

    Appending to an array copies it, so the input is scanned in blocks of size sqrt(n), followed by
    a scan of the block totals. ``combine`` must be associative.
    """

    def scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)).cast("array<long>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def scan_blocks(values: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), block_size)
        return F.transform(
            starts, lambda start: scan(F.slice(values, start, block_size))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 2, F.size(block)), lambda value: combine(carry, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.size(blocks)), apply_carry)
        )

    return let(let(numbers, scan_blocks), merge_blocks)


def regex_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Return the leftmost non-overlapping matches, with ``start``, ``end`` and text (``found``).

    Offsets are zero-based and end-exclusive, measured by ``length_fn`` (code points by default).
    They are cumulative sums of match and gap lengths, so the pattern must never match an empty
    string.
    """

    def add_offsets(matched_texts: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matched_texts))
        lengths = F.zip_with(
            gaps, matched_texts, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        matches = F.zip_with(
            prefix_scan(lengths, lambda acc, x: acc + x),
            matched_texts,
            lambda end, match: F.struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("found"),
            ),
        )
        return F.when(F.size(matched_texts) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), add_offsets)
