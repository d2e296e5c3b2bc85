"""Snapshot a live stage, table or log folder into a dataset folder for the queries to read."""

from pyspark.sql import DataFrame, SparkSession

from barmill.operators.manifest import filter_parquet_objects
from barmill.sources.bar_table import BarTable
from barmill.sources.datasets import write_table
from barmill.sources.log_files import read_log_files
from barmill.sources.stage import Stage


def _write_tables(data_dir: str, **tables: DataFrame) -> list[str]:
    for name, rows in tables.items():
        write_table(rows, data_dir, name)
    return list(tables)


def snapshot_stage(stage: Stage, data_dir: str) -> list[str]:
    """Write a stage's listing and the rows of its readable files. Returns the table names."""
    listing = stage.listing()
    rows = stage.scan(filter_parquet_objects(listing)).rows
    return _write_tables(data_dir, stage_objects=listing, staged_bars=rows)


def snapshot_table(table: BarTable, data_dir: str) -> list[str]:
    """Write a table's bars, ledger and load history. Returns the table names."""
    return _write_tables(
        data_dir,
        daily_bars=table.bars(),
        load_results=table.ledger(),
        load_runs=table.loads(),
    )


def snapshot_logs(spark: SparkSession, folder: str, data_dir: str) -> list[str]:
    """Write the numbered lines of the log files in a folder. Returns the table name in a list."""
    return _write_tables(data_dir, run_logs=read_log_files(spark, folder))
