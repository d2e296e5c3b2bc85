"""Migrate staged files from older schema versions to the current schema."""

from pyspark.sql import functions as F

from barmill.operators.manifest import filter_parquet_objects
from barmill.schemas import BAR_COLUMNS
from barmill.sources.parquet_files import (
    ScanResult,
    column_of_any_generation,
    scan_files,
)
from barmill.sources.stage import Stage
from barmill.workspace import run_concurrently, save


def migrate_stage_schema(stage: Stage, target: str) -> ScanResult:
    """Write the rows of all staged files to a new ``bars`` folder under ``target``.

    Each file is read with its own schema: column names are case-insensitive, and times may be epoch
    seconds, epoch milliseconds, numeric strings or timestamps. The output has the staged schema,
    plus each row's ``file_key`` and ``row_no``. Unreadable files are listed under ``unreadable``.
    """
    scan = scan_files(filter_parquet_objects(stage.listing()), column_of_any_generation)
    uppercase_columns = (F.col(name).alias(name.upper()) for name in BAR_COLUMNS)
    migrated = scan.rows.select("file_key", "row_no", *uppercase_columns)
    rows, unreadable = run_concurrently(
        migrated.sparkSession,
        [
            lambda: save(migrated, f"{target}/bars"),
            lambda: save(scan.unreadable, f"{target}/unreadable"),
        ],
    )
    return ScanResult(rows.toDF("file_key", "row_no", *BAR_COLUMNS), unreadable)
