"""Purge loaded files from a stage.

This package never deletes files that it did not create. It identifies the files that are safe to
delete and verifies the result; the owner of the stage supplies the batch delete function.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.hot_keys import number_rows
from barmill.operators.ledger import get_loaded_versions
from barmill.plans.load import LoadResult, load_full_ingest
from barmill.schemas import FILE_VERSION_COLUMNS
from barmill.sources.bar_table import BarTable
from barmill.sources.stage import Stage
from barmill.workspace import new_run_folder, save, estimate_task_count

# Maximum number of keys that object stores accept in one delete request.
BATCH_SIZE = 1000


class LoadedObject(NamedTuple):
    """An object's key, size and modification time as loaded, so a newer version can be skipped."""

    file_key: str
    size_bytes: int
    last_modified: datetime


# Executes one delete request and returns an error message for each key that it failed to delete.
BatchDeleter = Callable[[list[LoadedObject]], Mapping[str, str]]


def _delete_batches(deleter: BatchDeleter, batches: DataFrame) -> DataFrame:
    def delete_batch(batch: pa.Table) -> pa.Table:
        objects = sorted(
            LoadedObject(**row)
            for row in batch.select(FILE_VERSION_COLUMNS).to_pylist()
        )
        keys = [obj.file_key for obj in objects]
        try:
            errors = deleter(objects)
        except Exception as error:
            errors = dict.fromkeys(keys, f"{type(error).__name__}: {error}")
        return pa.table(
            {"file_key": keys, "error": pa.array(map(errors.get, keys), pa.string())}
        )

    repartitioned = batches.repartition(estimate_task_count(batches), "batch_no")
    return repartitioned.groupBy("batch_no").applyInArrow(
        delete_batch, "file_key string, error string"
    )


def purge_stage(
    stage: Stage,
    ledger: DataFrame,
    reports: str,
    deleter: BatchDeleter | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Purge loaded files and return every staged object with its ``outcome`` and delete ``error``.

    Only the exact version that the ledger records as loaded is eligible. Eligible objects get a
    ``batch_no`` in key order. Without ``deleter`` this is a dry run that marks them ``PURGEABLE``.
    Otherwise tasks call it for each batch, and a new listing determines ``DELETED`` or ``KEPT``.
    """
    folder = new_run_folder(ledger.sparkSession, reports, "purge")
    listing = save(stage.listing().select(*FILE_VERSION_COLUMNS), f"{folder}/listing")
    loaded_files = listing.join(
        get_loaded_versions(ledger), list(FILE_VERSION_COLUMNS), "left_semi"
    )
    batch_no = (F.floor(F.col("position") / batch_size) + 1).alias("batch_no")
    batches = number_rows(loaded_files, ["file_key"]).select(
        *FILE_VERSION_COLUMNS, batch_no
    )
    plan = listing.join(batches, list(FILE_VERSION_COLUMNS), "left")
    if deleter is None:
        outcome = F.when(F.isnull("batch_no"), "KEPT").otherwise("PURGEABLE")
        return plan.withColumns(
            {"outcome": outcome, "error": F.lit(None).cast("string")}
        )
    delete_results = save(_delete_batches(deleter, batches), f"{folder}/attempts")
    remaining_files = stage.listing().select("file_key", F.lit(True).alias("left"))
    outcomes = (
        plan.join(remaining_files, "file_key", "left")
        .join(delete_results, "file_key", "left")
        .select(
            *plan.columns,
            F.when(F.col("left"), "KEPT").otherwise("DELETED").alias("outcome"),
            F.when(F.col("left"), F.col("error")).alias("error"),
        )
    )
    return save(outcomes, f"{folder}/outcomes")


def load_and_purge_stage(
    table: BarTable, stage: Stage, reports: str, deleter: BatchDeleter | None = None
) -> tuple[LoadResult, DataFrame]:
    """Load new files before purging the stage, so a failure between the steps loses no data."""
    load_result = load_full_ingest(table, stage)
    return load_result, purge_stage(stage, table.ledger(), reports, deleter)


def build_batch_report(load_result: LoadResult, outcomes: DataFrame) -> DataFrame:
    """Summarize each delete batch: its key range, bytes freed and rows appended by the load."""
    is_deleted = F.col("outcome") == "DELETED"
    return (
        outcomes.dropna(subset="batch_no")
        .join(load_result.files.select("file_key", "rows_loaded"), "file_key", "left")
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("n_objects"),
            F.min("file_key").alias("first_key"),
            F.max("file_key").alias("last_key"),
            F.sum(F.when(is_deleted, F.col("size_bytes")).otherwise(0)).alias(
                "bytes_freed"
            ),
            F.sum(F.coalesce("rows_loaded", F.lit(0))).alias("rows_appended"),
        )
        .withColumn("objects_left", outcomes.agg(F.count_if(~is_deleted)).scalar())
    )
