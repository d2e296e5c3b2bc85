"""Queries that stream the dataset's tables into new target tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.numbers import zero_if_null
from barmill.functions.times import bar_day, wall_time_literal
from barmill.plans.load import load_full_ingest
from barmill.queries.defaults import STREAM_START
from barmill.schemas import LOAD_FAILED, LOADED, VALUE_COLUMNS
from barmill.sources.bar_table import BarTable
from barmill.sources.datasets import read_table
from barmill.sources.stage import BlobStage
from barmill.streaming import bars, monitors
from barmill.streaming.arrivals import read_table_stream
from barmill.workspace import new_scratch_path, repartition_small_scan


def stream_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged rows into a table, and count loaded and rejected rows per file."""
    table = BarTable(spark, new_scratch_path(spark, "table"))
    bars.load_row_stream(read_table_stream(spark, data_dir, "staged_bars"), table)
    rejected_rows = table.quarantine().select("file_key", "reject_reason")
    return (
        table.traced_bars()
        .unionByName(rejected_rows, allowMissingColumns=True)
        .groupBy("file_key")
        .agg(
            F.count("load_id").alias("rows_loaded"),
            F.count("reject_reason").alias("rows_rejected"),
            F.coalesce(F.sum("close_price"), F.lit(0)).alias("close_sum"),
            F.max(bar_day()).alias("last_date"),
        )
    )


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, stream_start: datetime = STREAM_START
) -> DataFrame:
    """Bulk-load older raw files, stream all files into the same table, and report per file."""
    table = BarTable(spark, new_scratch_path(spark, "table"))
    blobs = repartition_small_scan(read_table(spark, data_dir, "raw_files"))
    older_blobs = blobs.filter(F.col("last_modified") < wall_time_literal(stream_start))
    bulk_load = load_full_ingest(table, BlobStage(older_blobs))
    bars.load_blob_stream(read_table_stream(spark, data_dir, "raw_files"), table)
    attempted_files = (
        table.ledger()
        .groupBy("file_key")
        .agg(F.max("rows_parsed").alias("rows_parsed"))
    )
    loaded_files = (
        table.traced_bars()
        .groupBy("file_key")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.sum("close_price").alias("close_sum"),
            F.when(F.min("load_id") == bulk_load.load_id, "bulk")
            .otherwise("stream")
            .alias("loaded_by"),
        )
    )
    status = (
        F.when(F.isnull("loaded_by"), LOAD_FAILED)
        .otherwise(LOADED)
        .alias("load_status")
    )
    totals = map(zero_if_null, ("rows_loaded", "close_sum"))
    file_results = attempted_files.join(loaded_files, "file_key", "left")
    return file_results.select("file_key", "rows_parsed", *totals, status, "loaded_by")


def stream_incremental_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append streamed bars past each ticker's advancing high-water mark, and count late bars."""
    table = bars.IncrementalBarTable(spark, new_scratch_path(spark, "table"))
    existing_bars = read_table(spark, data_dir, "daily_bars")
    bars.append_new_days(
        read_table_stream(spark, data_dir, "api_responses"), existing_bars, table
    )
    totals = table.bars().groupBy("ticker").agg(F.sum("close_price").alias("close_sum"))
    return (
        table.marks()
        .filter(F.col("rows_appended") + F.col("rows_skipped") > 0)
        .withColumnRenamed("last_stored", "final_mark")
        .join(totals, "ticker", "left")
        .select("ticker", "rows_appended", "rows_skipped", "close_sum", "final_mark")
    )


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the response stream, and return the latest version of each."""
    table = bars.LatestBarTable(spark, new_scratch_path(spark, "table"))
    bars.upsert_bars(read_table_stream(spark, data_dir, "api_responses"), table)
    trade_date = bar_day().alias("trade_date")
    return table.bars().select("ticker", trade_date, "response_id", *VALUE_COLUMNS)


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly API health metrics: calls, throttling, errors and latency."""
    table = monitors.ApiHealthTable(spark, new_scratch_path(spark, "table"))
    monitors.watch_service(read_table_stream(spark, data_dir, "api_responses"), table)
    return table.rows()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's current ticker and error count from the log stream."""
    table = monitors.RunProgressTable(spark, new_scratch_path(spark, "table"))
    monitors.follow_runs(read_table_stream(spark, data_dir, "run_logs"), table)
    return table.runs()
