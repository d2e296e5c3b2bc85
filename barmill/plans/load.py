"""Bulk loads from a stage into a table.

Each load commits its rows, rejects and ledger entries atomically. An interrupted load therefore has
no effect, and a rerun neither loses nor duplicates rows. Staged files are left in place.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.functions.file_names import SUFFIX
from barmill.hot_keys import skew_filter_join, max_row_per_key
from barmill.operators.conversion import (
    get_loadable_bars,
    get_rejected_bars,
    add_reject_reason,
)
from barmill.operators.history import find_common_keys
from barmill.operators.ledger import build_ledger_rows, get_files_to_load, is_loaded
from barmill.operators.profiling import compute_table_totals
from barmill.schemas import (
    BAR_KEY,
    FILE_VERSION_COLUMNS,
    LEDGER_SCHEMA,
    LOAD_FAILED,
    LOADED,
    SUPERSEDED,
    VALUE_COLUMNS,
)
from barmill.sources.bar_table import (
    MONTHLY_PARTITIONING,
    BAR_WITH_FILE_KEY_SCHEMA,
    BarTable,
    FileTable,
    Load,
    BaseBarTable,
)
from barmill.sources.file_writers import CopyDestinations, copy_valid_files
from barmill.sources.filesystem import exists
from barmill.sources.stage import Stage
from barmill.sources.versioned import DataFolder
from barmill.workspace import materialize, new_run_folder, save

_HAS_SUPERSEDED = "has_superseded_files"


class EmptyStageError(RuntimeError):
    """Raised when a full refresh finds no staged files. The table is left unchanged."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a committed load. ``files`` holds its ledger rows."""

    load_id: int
    mode: str
    seconds: float
    files: DataFrame


@dataclass(frozen=True)
class _LoadBatch:
    """The files selected for a load, their validated rows and their ledger rows."""

    files: DataFrame
    rows: DataFrame
    results: DataFrame


def _read_base_dataset(load: Load, dataset: str, schema: str) -> DataFrame:
    return load.table.read_parts(load.base.parts(dataset), schema)


def _select_files_to_load(
    load: Load, listing: DataFrame, force: bool, suffix: str = SUFFIX
) -> DataFrame:
    if not load.base.parts("ledger"):
        return listing.filter(F.col("file_key").endswith(suffix))
    return get_files_to_load(
        listing, _read_base_dataset(load, "ledger", LEDGER_SCHEMA), force, suffix
    )


def _exclude_already_quarantined(
    load: Load, rejects: DataFrame, files: DataFrame
) -> DataFrame:
    """Drop already quarantined file versions, since every load retries files with no valid rows."""
    if not load.base.parts("quarantine"):
        return rejects
    quarantine_keys = _read_base_dataset(
        load, "quarantine", "load_id bigint, file_key string"
    ).distinct()
    versions = _read_base_dataset(load, "ledger", LEDGER_SCHEMA).join(
        quarantine_keys, quarantine_keys.columns, "semi"
    )
    quarantined_files = files.select(*FILE_VERSION_COLUMNS).join(
        versions, list(FILE_VERSION_COLUMNS), "semi"
    )
    return skew_filter_join(rejects, quarantined_files, "file_key", "anti")


def _read_and_validate(
    load: Load, stage: Stage, files: DataFrame, afresh: bool = False
) -> _LoadBatch:
    scan = stage.scan(files)
    rows = add_reject_reason(scan.rows)
    rejects = get_rejected_bars(rows)
    load.add_rejects(
        rejects if afresh else _exclude_already_quarantined(load, rejects, files)
    )
    return _LoadBatch(files, rows, build_ledger_rows(files, rows, scan.unreadable))


def _commit_load(load: Load) -> LoadResult:
    load.commit()
    files = load.table.ledger().filter(F.col("load_id") == load.load_id)
    return LoadResult(load.load_id, load.mode, load.seconds, files)


def append_new_files(load: Load, stage: Stage, force: bool = False) -> None:
    """Add the rows, rejects and ledger rows of new files to a load that the caller commits."""
    batch = _read_and_validate(
        load, stage, _select_files_to_load(load, stage.listing(), force)
    )
    load.add_bars(get_loadable_bars(batch.rows))
    load.add_file_results(batch.results)


def load_full_ingest(table: BarTable, stage: Stage, force: bool = False) -> LoadResult:
    """Append rows from new files, cast to the table schema. ``force`` also reloads loaded files.

    Rows are not deduplicated, either within the batch or against the table.
    """
    load = Load(table)
    append_new_files(load, stage, force)
    return _commit_load(load)


def load_full_refresh(table: BarTable, stage: Stage) -> LoadResult:
    """Overwrite the table's rows and ledger from all staged files that are not superseded."""
    load, listing = Load(table), stage.listing()
    if listing.isEmpty():
        raise EmptyStageError("The stage holds no files to replace the table with.")
    for dataset in ("bars", "ledger", "quarantine", "latest_days"):
        load.retire(dataset)
    if load.facts.get(_HAS_SUPERSEDED):
        previous_ledger = _read_base_dataset(load, "ledger", LEDGER_SCHEMA)
        load.append(
            "ledger", previous_ledger.filter(F.col("load_status") == SUPERSEDED)
        )
    batch = _read_and_validate(
        load, stage, _select_files_to_load(load, listing, force=True), afresh=True
    )
    load.add_bars(get_loadable_bars(batch.rows))
    load.add_file_results(batch.results)
    return _commit_load(load)


def mark_superseded(table: BaseBarTable, files: DataFrame) -> LoadResult:
    """Mark file versions as superseded in the ledger so that their rows are never loaded."""
    load, zero = Load(table), F.lit(0).cast("bigint")
    load.facts[_HAS_SUPERSEDED] = True
    entries = files.select(
        *FILE_VERSION_COLUMNS, F.lit(SUPERSEDED).alias("load_status")
    )
    load.add_file_results(entries.withColumn("rows_loaded", zero))
    return _commit_load(load)


def _get_latest_bars_per_day(batch: _LoadBatch) -> tuple[DataFrame, set[str]]:
    """Return the latest loadable bar per ticker and day (by file time), and their partitions."""
    bars_with_mtime = get_loadable_bars(batch.rows).join(
        batch.files.select("file_key", "last_modified"), "file_key"
    )
    order_columns = [
        "last_modified",
        "file_key",
        "row_no",
        *VALUE_COLUMNS,
        "ohlc_timestamp",
    ]
    latest_bars = materialize(
        max_row_per_key(bars_with_mtime, BAR_KEY, order_columns), "winners"
    )
    return latest_bars, MONTHLY_PARTITIONING.partitions_of(latest_bars)


def _recount_rows_loaded(written_bars: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Recompute ``rows_loaded`` per file, excluding valid rows that were not written."""
    counts = written_bars.groupBy("file_key").agg(F.count("*").alias("rows_loaded"))
    return (
        ledger_rows.drop("rows_loaded")
        .join(counts, "file_key", "left")
        .fillna({"rows_loaded": 0})
    )


def load_new_keys(
    table: BarTable, stage: Stage, force: bool = False, suffix: str = SUFFIX
) -> LoadResult:
    """Insert one bar per staged ticker and day missing from the table, without updating any rows."""
    load = Load(table)
    batch = _read_and_validate(
        load, stage, _select_files_to_load(load, stage.listing(), force, suffix)
    )
    latest_bars, months = _get_latest_bars_per_day(batch)
    existing_keys = find_common_keys(
        table.read_parts(load.base.parts("bars", months), BAR_WITH_FILE_KEY_SCHEMA),
        latest_bars,
    )
    new_bars = materialize(
        latest_bars.join(existing_keys, list(BAR_KEY), "left_anti"), "new-keys"
    )
    load.add_bars(new_bars)
    load.add_file_results(_recount_rows_loaded(new_bars, batch.results))
    return _commit_load(load)


def _drop_stale_bars(
    load: Load, staged_bars: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Drop staged bars whose key has already been loaded from a newer file."""
    if not load.base.parts("ledger"):
        return staged_bars
    order_columns = ["last_modified", "file_key"]
    source_files = _read_base_dataset(load, "ledger", LEDGER_SCHEMA).select(
        "load_id", *order_columns
    )
    latest_stored = max_row_per_key(
        stored_bars.join(source_files, ["load_id", "file_key"]), BAR_KEY, order_columns
    )
    stored_versions = latest_stored.select(
        *BAR_KEY, F.struct(*order_columns).alias("held")
    )
    is_current = F.isnull("held") | (F.struct(*order_columns) >= F.col("held"))
    return materialize(
        staged_bars.join(stored_versions, list(BAR_KEY), "left").filter(is_current),
        "current",
    )


def load_merge(
    table: BarTable, stage: Stage, force: bool = False, suffix: str = SUFFIX
) -> LoadResult:
    """Upsert staged bars, replacing all stored rows for a key unless one came from a newer file.

    Only the affected month partitions are rewritten.
    """
    load = Load(table)
    batch = _read_and_validate(
        load, stage, _select_files_to_load(load, stage.listing(), force, suffix)
    )
    latest_bars, months = _get_latest_bars_per_day(batch)
    if months:
        affected_bars = table.read_parts(
            load.retire("bars", months), BAR_WITH_FILE_KEY_SCHEMA
        )
        latest_bars = _drop_stale_bars(load, latest_bars, affected_bars)
        load.add_bars(
            latest_bars,
            carried_over=affected_bars.join(latest_bars, list(BAR_KEY), "left_anti"),
        )
    load.add_file_results(_recount_rows_loaded(latest_bars, batch.results))
    return _commit_load(load)


def load_add_files(table: FileTable, stage: Stage, force: bool = False) -> LoadResult:
    """Copy new files into the table byte for byte, rejecting any not in the staged schema.

    The stage must provide direct access to the underlying files.
    """
    load = Load(table)
    files = _select_files_to_load(load, stage.listing(), force)
    is_rejected = F.isnotnull("error")
    roots = {
        dataset: f"{table.root}/{dataset}" for dataset in ("files", "ambiguous_files")
    }
    folders = table.plan_folders(load, files)
    folder = F.lit(folders)[F.pmod(F.xxhash64("file_key"), F.lit(len(folders)))]
    copy_name = F.concat_ws("/", folder, table.copy_name(F.lit(load.load_id)))
    files_to_copy = files.withColumn("copy_name", copy_name)
    ledger_rows = copy_valid_files(
        files_to_copy, CopyDestinations(*roots.values())
    ).select(
        *FILE_VERSION_COLUMNS,
        F.when(is_rejected, LOAD_FAILED).otherwise(LOADED).alias("load_status"),
        F.col("n_rows").alias("rows_parsed"),
        F.col("n_rows").alias("rows_loaded"),
        is_rejected.cast("bigint").alias("errors_seen"),
        F.col("error").alias("first_error"),
    )
    load.add_file_results(ledger_rows)
    load.flush()
    for dataset, root in roots.items():
        paths = (f"{root}/{name}" for name in folders)
        load.attach(
            dataset,
            [DataFolder(path, str(load.load_id)) for path in paths if exists(path)],
        )
    return _commit_load(load)


def _compute_mode_statistics(result: LoadResult, bars: DataFrame) -> DataFrame:
    ledger_totals = result.files.agg(
        F.struct(
            F.count_if(is_loaded()).alias("files_loaded"),
            F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_loaded"),
        )
    )
    table_totals = compute_table_totals(bars)
    return (
        table_totals.withColumn("reported", ledger_totals.scalar())
        .select(
            F.lit(result.mode).alias("load_mode"), "reported.*", *table_totals.columns
        )
        .withColumns(
            {
                "load_seconds": F.lit(result.seconds),
                "rows_per_second": F.col("rows_loaded") / result.seconds,
                "counts_agree": F.col("rows_loaded") == F.col("total_rows"),
            }
        )
    )


def compare_load_modes(spark: SparkSession, stage: Stage, reports: str) -> DataFrame:
    """Benchmark both load modes by loading the same stage into a separate empty table for each.

    The loads run sequentially so that their timings are comparable. ``counts_agree`` is false when
    the row count in a mode's ledger differs from the row count in its table.
    """
    folder = new_run_folder(spark, reports, "load-modes")
    bar_table = BarTable(spark, f"{folder}/converted")
    file_table = FileTable(spark, f"{folder}/copied")
    full_ingest_stats = _compute_mode_statistics(
        load_full_ingest(bar_table, stage), bar_table.bars()
    )
    add_files_stats = _compute_mode_statistics(
        load_add_files(file_table, stage), file_table.bars()
    )
    return save(full_ingest_stats.unionByName(add_files_stats), f"{folder}/report")
