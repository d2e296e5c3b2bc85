"""Operators for the load ledger, which has one row per load and file version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.file_names import SUFFIX
from barmill.operators.conversion import REJECT_REASONS
from barmill.operators.manifest import filter_parquet_objects
from barmill.schemas import FILE_VERSION_COLUMNS, LOAD_FAILED, LOADED, SUPERSEDED


def is_loaded() -> Column:
    """Return whether a ledger row records a successful load."""
    return F.col("load_status") == LOADED


def get_loaded_versions(ledger: DataFrame) -> DataFrame:
    """Return the distinct file versions that were loaded successfully."""
    return ledger.filter(is_loaded()).select(*FILE_VERSION_COLUMNS).distinct()


def get_files_to_load(
    listing: DataFrame, ledger: DataFrame, force: bool = False, suffix: str = SUFFIX
) -> DataFrame:
    """Return files matching ``suffix``, skipping superseded and (unless forced) loaded versions."""
    excluded = ledger.filter(
        F.col("load_status").isin(SUPERSEDED, *([] if force else [LOADED]))
    )
    files = listing.filter(F.col("file_key").endswith(suffix))
    return files.join(
        excluded.select(*FILE_VERSION_COLUMNS).distinct(),
        list(FILE_VERSION_COLUMNS),
        "left_anti",
    )


def classify_unloaded_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file pending load as ``failed``, ``changed`` or ``new``."""
    attempts = ledger.groupBy(*FILE_VERSION_COLUMNS).agg(
        F.bool_or(is_loaded()).alias("loaded"), F.count("*").alias("failed_attempts")
    )
    known_keys = ledger.groupBy("file_key").agg(
        F.bool_or(is_loaded()).alias("loaded_before")
    )
    reason = (
        F.when(F.col("failed_attempts") > 0, "failed")
        .when(F.col("loaded_before"), "changed")
        .otherwise("new")
    )
    return (
        filter_parquet_objects(listing)
        .join(attempts, list(FILE_VERSION_COLUMNS), "left")
        .filter(~F.col("loaded").eqNullSafe(True))
        .join(known_keys, "file_key", "left")
        .select(*FILE_VERSION_COLUMNS, "failed_attempts", reason.alias("reason"))
        .fillna({"failed_attempts": 0})
    )


def build_ledger_rows(
    files: DataFrame, validated: DataFrame, unreadable: DataFrame | None = None
) -> DataFrame:
    """Build the ledger rows for a load. A file counts as loaded if it has at least one valid row.

    ``first_error`` holds the file's read error, or else the reject reason of its first invalid row.
    """
    # Encode the row number and reason as one integer so min() finds the first reject without a sort.
    reasons = F.lit(list(REJECT_REASONS))
    n_reasons = len(REJECT_REASONS)
    reason_index = F.array_position(reasons, F.col("reject_reason")) - 1
    counts = validated.groupBy("file_key").agg(
        F.count("*").alias("rows_parsed"),
        F.count("reject_reason").alias("errors_seen"),
        F.min(F.col("row_no").cast("bigint") * n_reasons + reason_index).alias(
            "first_reject"
        ),
    )
    versions = files.select(*FILE_VERSION_COLUMNS)
    if unreadable is None:
        versions = versions.withColumn("error", F.lit(None))
    else:
        versions = versions.join(unreadable, "file_key", "left")
    rows_loaded = F.col("rows_parsed") - F.col("errors_seen")
    first_reason = F.get(reasons, F.pmod("first_reject", F.lit(n_reasons)).cast("int"))
    return (
        versions.join(counts, "file_key", "left")
        .fillna({"rows_parsed": 0, "errors_seen": 0})
        .select(
            *FILE_VERSION_COLUMNS,
            F.when(rows_loaded > 0, LOADED).otherwise(LOAD_FAILED).alias("load_status"),
            "rows_parsed",
            rows_loaded.alias("rows_loaded"),
            "errors_seen",
            F.coalesce(
                "error", first_reason, F.when(rows_loaded == 0, "no_rows")
            ).alias("first_error"),
        )
    )


def check_load_counts(
    loads: DataFrame, ledger: DataFrame, bars: DataFrame
) -> DataFrame:
    """Reconcile each load's reported row count with the rows stored in the table.

    Trial loads are excluded because they write to a different table.
    """
    combined = (
        loads.select("load_id", "trial_id")
        .unionByName(ledger.select("load_id", "rows_loaded"), allowMissingColumns=True)
        .unionByName(
            bars.select("load_id", F.lit(1).alias("stored")), allowMissingColumns=True
        )
    )
    difference = F.col("stored_rows") - F.col("reported_rows")
    return (
        combined.groupBy("load_id")
        .agg(
            F.count("trial_id").alias("trials"),
            F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("reported_rows"),
            F.count("stored").alias("stored_rows"),
        )
        .filter(F.col("trials") == 0)
        .drop("trials")
        .withColumn("difference", difference)
        .withColumn("status", F.when(difference == 0, "PASSED").otherwise("FAILED"))
    )
