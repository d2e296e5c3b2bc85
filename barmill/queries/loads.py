"""Queries that load staged files into a clone of the bar table and report on past loads."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.numbers import zero_if_null
from barmill.functions.times import wall_time_literal
from barmill.operators import conversion, ledger, load_reports
from barmill.operators.history import find_common_keys
from barmill.operators.profiling import control_total_aggregates
from barmill.plans import load
from barmill.queries.defaults import PREVIOUS_LOAD_TIME
from barmill.schemas import BAR_COLUMNS, LOAD_FAILED, LOADED
from barmill.sources.bar_table import BarTable, FileTable
from barmill.sources.datasets import read_table, read_tables, table_path
from barmill.sources.stage import BlobStage, DecodedStage
from barmill.workspace import new_scratch_path, repartition_small_scan


def _read_main_stage(spark: SparkSession, data_dir: str) -> DecodedStage:
    return DecodedStage(*read_tables(spark, data_dir, "stage_objects", "staged_bars"))


def _clone_table(spark: SparkSession, data_dir: str, with_ledger: bool) -> BarTable:
    ledger_path = table_path(data_dir, "load_results") if with_ledger else None
    bars_path = table_path(data_dir, "daily_bars")
    return BarTable.clone(
        spark, new_scratch_path(spark, "table"), bars_path, ledger_path
    )


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged files the next load would pick up, with the reason for each."""
    return ledger.classify_unloaded_files(
        *read_tables(spark, data_dir, "stage_objects", "load_results")
    )


def table_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast staged rows to the table's types, adding a reject reason for invalid rows."""
    rows = read_table(spark, data_dir, "staged_bars")
    return conversion.cast_to_table_types(conversion.add_reject_reason(rows))


def load_full_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows from files that have not been loaded yet, and return per-file load results."""
    table = _clone_table(spark, data_dir, with_ledger=True)
    result = load.load_full_ingest(table, _read_main_stage(spark, data_dir))
    appended = table.traced_bars().filter(F.col("load_id") == result.load_id)
    totals = appended.groupBy("file_key").agg(F.sum("close_price").alias("close_sum"))
    count_columns = "rows_parsed", "rows_loaded", "errors_seen"
    return result.files.join(totals, "file_key", "left").select(
        "file_key", *count_columns, "load_status", zero_if_null("close_sum")
    )


def load_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table from the stage, if non-empty, and return control totals per ticker."""
    table = _clone_table(spark, data_dir, with_ledger=True)
    with suppress(load.EmptyStageError):
        load.load_full_refresh(table, _read_main_stage(spark, data_dir))
    return table.bars().groupBy("ticker").agg(*control_total_aggregates())


def load_add_files(
    spark: SparkSession, data_dir: str, first_load_at: datetime = PREVIOUS_LOAD_TIME
) -> DataFrame:
    """Add raw staged files to a table as-is in two loads: older files first, then the rest."""
    blobs = repartition_small_scan(read_table(spark, data_dir, "raw_files"))
    table = FileTable(spark, new_scratch_path(spark, "table"))
    older_blobs = blobs.filter(
        F.col("last_modified") < wall_time_literal(first_load_at)
    )
    for stage_snapshot in (older_blobs, blobs):
        load.load_add_files(table, BlobStage(stage_snapshot))
    successful_load_id = F.max(F.when(ledger.is_loaded(), F.col("load_id"))).cast("int")
    files = table.ledger().groupBy("file_key").agg(successful_load_id.alias("load_no"))
    row_counts = table.bars().groupBy("file_key").agg(F.count("*").alias("rows_loaded"))
    status = F.when(F.isnull("load_no"), LOAD_FAILED).otherwise(LOADED)
    return files.join(row_counts, "file_key", "left").select(
        "file_key", status.alias("load_status"), "load_no", zero_if_null("rows_loaded")
    )


def append_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged bars whose keys are not yet in the table, and return the appended bars."""
    table = _clone_table(spark, data_dir, with_ledger=False)
    result = load.load_new_keys(table, _read_main_stage(spark, data_dir), suffix="")
    return table.bars().filter(F.col("load_id") == result.load_id).select(*BAR_COLUMNS)


def merge_staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged bars, and return inserted and replaced key counts and totals per ticker."""
    table = _clone_table(spark, data_dir, with_ledger=False)
    bars_before = table.bars()
    result = load.load_merge(table, _read_main_stage(spark, data_dir), suffix="")
    bars_after = table.bars()
    is_upserted = F.col("load_id") == result.load_id
    replaced_keys = find_common_keys(
        bars_before, bars_after.filter(is_upserted)
    ).select("ticker", F.lit(1).alias("held"))
    return (
        bars_after.unionByName(replaced_keys, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(
            (F.count_if(is_upserted) - F.count("held")).alias("keys_inserted"),
            F.count("held").alias("keys_replaced"),
            F.count("load_id").alias("n_rows"),
            F.sum("close_price").alias("close_sum"),
        )
    )


def check_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's reported row count with the rows it actually added."""
    tables = read_tables(spark, data_dir, "load_runs", "load_results", "daily_bars")
    return ledger.check_load_counts(*tables)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file, row and error counts and throughput for each load."""
    return load_reports.load_report(
        *read_tables(spark, data_dir, "load_runs", "load_results")
    )


def load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trial's loads with its fastest load and with the non-vectorized scanner."""
    return load_reports.compare_trial_loads(read_table(spark, data_dir, "load_runs"))


def load_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model load time by file count for each load mode, and find the break-even point."""
    return load_reports.fit_load_time_model(
        *read_tables(spark, data_dir, "load_runs", "load_results")
    )
