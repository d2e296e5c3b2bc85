"""Weekly pipelines that run the incremental ingest followed by a verification or a load."""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import utc_now
from barmill.operators.ledger import get_files_to_load
from barmill.plans.ingest import Ingest, IngestRun
from barmill.plans.load import (
    LoadResult,
    load_add_files,
    load_full_ingest,
    mark_superseded,
)
from barmill.plans.verification import VerificationResult, verify_stage
from barmill.schemas import FILE_VERSION_COLUMNS
from barmill.sources.bar_table import FileTable, BaseBarTable
from barmill.sources.filesystem import exists, write_json
from barmill.sources.stage import FolderStage
from barmill.sources.versioned import Transaction
from barmill.workspace import materialize

_LOADED_RUNS_KEY = "ingest_runs_loaded"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerifiedIngestResult:
    """An ingest run and its stage verification. ``run`` is None if the ingest raised an error."""

    run: IngestRun | None
    verification: VerificationResult


def ingest_then_verify(
    ingest: Ingest,
    tickers: DataFrame,
    stored_bars: DataFrame,
    run_date: date,
    inventory: DataFrame | None = None,
) -> VerifiedIngestResult:
    """Run the incremental ingest, then verify the stage even if the ingest failed.

    The verification status reflects only the stage. Both results are written to ``run.json`` in the
    verification folder. Passing a pre-run ``inventory`` of the stage avoids listing it.
    """
    try:
        run = ingest.increment(tickers, stored_bars, run_date)
        ingest_summary = {"folder": run.folder, **asdict(run.summary)}
    except Exception as error:
        _log.exception("The ingest failed; verifying the stage all the same.")
        run, ingest_summary = None, {"status": "crashed", "error": type(error).__name__}
    if run and inventory is not None:
        unchanged_files = inventory.join(run.files, "file_key", "left_anti").select(
            *FILE_VERSION_COLUMNS
        )
        inventory = unchanged_files.union(run.files.select(*FILE_VERSION_COLUMNS))
    stage = FolderStage(tickers.sparkSession, ingest.stage, inventory)
    verification = verify_stage(stage, utc_now(), ingest.reports)
    write_json(
        f"{verification.folder}/run.json",
        {"ingest": ingest_summary, **asdict(verification)},
    )
    return VerifiedIngestResult(run, verification)


def _load_files(table: BaseBarTable, stage_path: str, files: DataFrame) -> LoadResult:
    load_fn = load_add_files if isinstance(table, FileTable) else load_full_ingest
    return load_fn(table, FolderStage(table.spark, stage_path, inventory=files))


def _load_pending_runs(ingest: Ingest, table: BaseBarTable, listing: DataFrame) -> None:
    """Load files staged by earlier runs, excluding the tickers that those runs left incomplete."""
    orphaned_files = materialize(
        ingest.leftovers(get_files_to_load(listing, table.ledger())), "leftovers"
    )
    if not orphaned_files.isEmpty():
        mark_superseded(table, orphaned_files)
    _load_files(table, ingest.stage, listing)


def ingest_and_load(
    ingest: Ingest,
    tickers: DataFrame,
    table: BaseBarTable,
    run_date: date,
    inventory: DataFrame | None = None,
) -> tuple[IngestRun, LoadResult]:
    """Stage and load each ticker's new days, advancing its high-water mark.

    A ticker's files are loaded only if its run finished and wrote all of them. Otherwise its
    high-water mark is unchanged, its days are restaged, and the orphaned files are marked as
    superseded in the ledger.

    If any run has staged files since the last complete cycle, the stage, or its ``inventory``, is
    loaded before planning. Without this, a restart on a later day would restage the same bars under
    different file names. A normal cycle loads only its own files and never lists the stage.
    """
    spark = table.spark
    stage = FolderStage(spark, ingest.stage, inventory)
    is_caught_up = table.current().facts.get(_LOADED_RUNS_KEY) == ingest.history_digest(
        spark
    )
    if not is_caught_up and exists(stage.root):
        _load_pending_runs(ingest, table, stage.listing())
    table.remember_latest_days()
    run = ingest.increment(tickers, table.latest_days(), run_date)
    load_result = _load_files(table, ingest.stage, run.complete_files())
    # Only mark the cycle complete if no orphaned or unreadable files remain for the next to handle.
    if (
        not run.summary.files_failed
        and load_result.files.filter(F.col("rows_parsed") == 0).isEmpty()
    ):
        txn = Transaction(table)
        txn.facts[_LOADED_RUNS_KEY] = ingest.history_digest(spark)
        txn.commit()
    return run, load_result
