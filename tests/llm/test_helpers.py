"""Tests for the Bloom prefilter, array prefix scans and scratch tables for multi-step jobs."""

from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from barmill.llm.expressions import prefix_scan
from barmill.llm.prefilter import bloom_might_contain
from barmill.llm.scratch import ScratchTables


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(-20_000, 20_000).select(
        F.nullif("id", F.lit(0)).alias("id")
    )
    is_key = F.coalesce(F.col("id") % 20 == 0, F.lit(True))
    filtered_df = values_df.filter(
        bloom_might_contain(F.col("id"), values_df.filter(is_key))
    )
    true_positives, false_positives = filtered_df.agg(
        F.count_if(is_key), F.count_if(~is_key)
    ).first()
    assert true_positives == 2000 and false_positives < 0.02 * 38_000


def test_prefix_scan_accumulates_across_blocks(spark):
    arrays = [[(n * 7) % 11 for n in range(size)] for size in (1, 2, 9, 10, 50)]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    running_sum, running_max = (
        prefix_scan(F.col("numbers"), op) for op in (lambda a, b: a + b, F.greatest)
    )
    expected = [
        (list(accumulate(numbers)), list(accumulate(numbers, max)))
        for numbers in arrays
    ]
    assert list(map(tuple, df.select(running_sum, running_max).collect())) == expected


def test_scratch_tables_discard_only_their_own_superseded_tables(spark):
    scratch = ScratchTables(spark)
    original_conf = spark.conf.getAll
    old_df, new_df = (
        scratch.store(spark.range(3).repartition(2), "numbers") for _ in range(2)
    )
    unowned_df = ScratchTables(spark).store(spark.range(3), "numbers")
    scratch.discard(old_df)
    with pytest.raises(KeyError):
        scratch.discard(unowned_df)
    files = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (old_df, new_df, unowned_df)
    )
    assert [file.exists() for file in files] == [False, True, True]
    assert original_conf.items() <= spark.conf.getAll.items()
