"""Verify a stage's contents, file format and freshness after a run."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.operators import manifest, stage_checks
from barmill.sources.filesystem import write_json
from barmill.sources.parquet_files import inspect_files
from barmill.sources.stage import Stage
from barmill.workspace import new_run_folder, run_concurrently, save

MAX_RECENT_KEYS_SHOWN = 10

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerificationResult:
    """The result of verifying a stage. ``checks`` maps each check name to its status and metrics.

    It is saved in ``folder`` as ``report.json``, alongside the tables ``files`` (every checked file
    with its status, value ranges and error) and ``tickers`` (sorted).
    """

    folder: str
    overall_status: str
    exit_code: int
    checks_passed: int
    checks_warned: int
    checks_failed: int
    checks: dict[str, dict[str, Any]]


def check_files(files: DataFrame, report: str) -> DataFrame:
    """Validate each file's format and save its status, columns and ranges to the ``report`` path."""
    return save(stage_checks.add_format_status(inspect_files(files)), report)


def _run_check_safely(name: str, check: Callable[[], dict[str, Any]]) -> dict[str, Any]:
    """Run a check, reporting any exception as a failure so that the other checks still run."""
    try:
        return check()
    except Exception as error:
        _log.exception("The %s check could not run.", name)
        return {
            "check_name": name,
            "status": stage_checks.FAILED,
            "error": type(error).__name__,
        }


def _run_checks(
    listing: DataFrame, now: datetime, folder: str, spot_check: bool
) -> dict[str, dict[str, Any]]:
    def run_contents_check() -> dict[str, Any]:
        save(
            stage_checks.get_staged_tickers(listing).orderBy("ticker"),
            f"{folder}/tickers",
        )
        return stage_checks.check_contents(listing).first().asDict()

    def run_format_check() -> dict[str, Any]:
        files = (
            manifest.select_spot_check_files(listing)
            if spot_check
            else manifest.filter_parquet_objects(listing)
        )
        file_results = check_files(files, f"{folder}/files")
        return stage_checks.check_format(file_results, listing).first().asDict()

    def run_freshness_check() -> dict[str, Any]:
        recent_files = (
            listing.filter(manifest.is_recent(now))
            .select("file_key")
            .orderBy("file_key")
        )
        recent_keys = [row.file_key for row in recent_files.take(MAX_RECENT_KEYS_SHOWN)]
        return {
            **stage_checks.check_freshness(listing, now).first().asDict(),
            "recent_keys": recent_keys,
        }

    checks = {
        "contents": run_contents_check,
        "format": run_format_check,
        "freshness": run_freshness_check,
    }
    actions = [
        partial(_run_check_safely, name, check) for name, check in checks.items()
    ]
    return dict(zip(checks, run_concurrently(listing.sparkSession, actions)))


def verify_stage(
    stage: Stage, now: datetime, reports: str, spot_check: bool = False
) -> VerificationResult:
    """Run the three checks and write a report. Corrupt files are reported without aborting the run.

    Every staged file is decoded, unless ``spot_check`` limits that to the first, middle and last.
    """
    listing = stage.listing()
    spark = listing.sparkSession
    folder = new_run_folder(spark, reports, "verification")
    checks = _run_checks(listing, now, folder, spot_check)
    statuses = spark.tvf.explode(F.lit([check["status"] for check in checks.values()]))
    summary = stage_checks.aggregate_check_status(statuses.toDF("status")).first()
    verification = VerificationResult(folder=folder, checks=checks, **summary.asDict())
    write_json(f"{folder}/report.json", asdict(verification))
    return verification
