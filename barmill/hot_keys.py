"""Skew-resistant aggregations, joins and window operations for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.workspace import estimate_size_bytes, materialize

_BROADCAST_THRESHOLD_BYTES = 10 * 1024 * 1024
# Sized so that broadcasting every bucket takes roughly the threshold above.
_KEY_BUCKETS = 2**18


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols``, compared in order.

    Returns only the keys, ``order_cols`` and ``extra_aggs``. Map-side partial aggregation avoids
    shuffling all rows of a hot key to a single task.
    """
    aggregated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("winner"), *extra_aggs
    )
    return aggregated.select(*keys, "winner.*", *aggregated.columns[len(keys) + 1 :])


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1,000 within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key so that the result can be joined back to skewed rows.

    AQE splits a skewed join only if both sides come directly from a shuffle, which a plain
    aggregate on the join key does not. Grouping by a struct forces that shuffle on the small side.
    """
    aggregated = rows.groupBy(F.struct(*keys).alias("group")).agg(*aggregates)
    return aggregated.select("group.*", *aggregated.columns[1:])


def skew_join(
    rows: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a skewed key, keeping skew handling even if the next step groups or joins on it.

    AQE will not split a skewed join whose output partitioning the next step could reuse. A
    redundant hash condition prevents that reuse.
    """
    left_key = F.col(key)
    right_key = F.col("other_key")
    condition = (left_key == right_key) & (F.hash(left_key) == F.hash(right_key))
    return rows.join(right.withColumnRenamed(key, "other_key"), condition, how).drop(
        "other_key"
    )


def skew_filter_join(
    rows: DataFrame, right: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Run :func:`skew_join` as a semi or anti join against the keys of ``right``."""
    return skew_join(rows, right.select(key), key, how)


def prefilter_by_key(
    rows: DataFrame, right: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose key may be in ``right`` (or the rest, with ``anti``) without a shuffle.

    Only the keys' hash buckets are broadcast, and their number is bounded. Hash collisions cause
    false positives, so an exact join must follow. High key cardinality only makes the filter less
    selective.
    """
    bucket = F.pmod(F.hash(key), F.lit(_KEY_BUCKETS))
    right_buckets = right.select(bucket.alias("key_bucket")).distinct()
    return rows.join(F.broadcast(right_buckets), bucket == F.col("key_bucket"), how)


def scale_size_estimate(rows: DataFrame, factor: int) -> DataFrame:
    """Hint a sort-merge join if the estimated size times ``factor`` is too large to broadcast.

    Use this on a join side that was exploded by roughly ``factor``. Spark's size estimate ignores
    the fan-out, so it could otherwise broadcast a large DataFrame.
    """
    return (
        rows
        if estimate_size_bytes(rows) * factor <= _BROADCAST_THRESHOLD_BYTES
        else rows.hint("merge")
    )


def forward_fill(
    rows: DataFrame,
    group: str,
    block: Column,
    order: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the group's last non-null ``value`` up to and including each row.

    ``block`` splits a group into blocks of bounded size and must be non-decreasing in ``order``.
    Blocks are filled in parallel; only one row per block goes through the group-wide window.
    """
    rows = rows.withColumns({"block": block, name: value})
    preceding_blocks = (
        Window.partitionBy(group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward = (
        rows.groupBy(group, "block")
        .agg(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(
                name
            )
        )
        .select(
            group, "block", F.last(name, True).over(preceding_blocks).alias("inherited")
        )
    )
    block_window = (
        Window.partitionBy(group, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(carry_forward, [group, "block"])
        .withColumn(
            name, F.coalesce(F.last(name, True).over(block_window), "inherited")
        )
        .drop("block", "inherited")
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` and its ``group_size``, globally or per group.

    Range partitioning spreads a large group across many tasks, and only one count per partition and
    group goes through the window. The partitioned rows are materialized because recomputing them
    could produce different partitions.
    """
    sort_keys = [*within, *order]
    partitioned = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        ),
        "numbered",
    )
    group_window = Window.partitionBy(*within)
    rows_before = F.sum("slice_size").over(group_window.orderBy("slice")) - F.col(
        "slice_size"
    )
    offsets = (
        partitioned.groupBy(*within, "slice")
        .agg(F.count("*").alias("slice_size"), F.min("serial").alias("first_serial"))
        .select(
            *within,
            "slice",
            (rows_before - F.col("first_serial")).alias("shift"),
            F.sum("slice_size").over(group_window).alias("group_size"),
        )
    )
    position = (F.col("serial") + F.col("shift")).alias("position")
    return partitioned.join(offsets, [*within, "slice"]).select(
        *rows.columns, position, "group_size"
    )
