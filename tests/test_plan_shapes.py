"""Test physical plan properties that matter on a cluster but do not show up in small results."""

import re

import pytest
from pyspark.sql import functions as F

from barmill.hot_keys import skew_filter_join, aggregate_for_skew_join
from barmill.queries import get_query_catalog
from barmill.workspace import new_scratch_path
from tests.builders import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    def get_executed_plan(name):
        result_df = get_query_catalog()[name](spark, sample_dir)
        result_df.collect()
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            return get_physical_plan(result_df)

    return get_executed_plan


@pytest.mark.parametrize(
    "name", ["bars_normalize", "source_reconciliation", "monthly_buckets"]
)
def test_response_bodies_are_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["rate_limit_audit", "ticker_outcomes", "run_fetch_windows"]
)
def test_api_call_reports_prune_body_column(plan_of, name):
    assert "body" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["preview_rows", "daily_top_movers", "failed_run_report"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize("name", ["daily_returns", "resample_bars", "snapshot_changes"])
def test_duplicate_bars_are_partially_aggregated_before_first_shuffle(plan_of, name):
    assert "partial_max" in plan_of(name).rpartition("Exchange hashpartitioning")[2]


@pytest.mark.parametrize("name", ["table_stats", "market_beta", "failure_streaks"])
def test_repeated_table_reads_reuse_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(name)


def joined_to_its_summary(rows):
    return rows.join(
        aggregate_for_skew_join(rows, ["key"], F.count("*").alias("n")), "key"
    )


def filtered_and_grouped_by_one_key(rows):
    keys_df = rows.sparkSession.range(60_000).toDF("key")
    return skew_filter_join(rows, keys_df, "key").groupBy("key", "id").count()


@pytest.mark.parametrize(
    "operation", [joined_to_its_summary, filtered_and_grouped_by_one_key]
)
def test_aqe_optimizes_skew_join_without_force_flag(spark, operation):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, scaled_down_conf):
        joined_df = operation(skewed_df)
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "example")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert f"{checkpoint_dir.rstrip('/')}/barmill/" in scratch_path
