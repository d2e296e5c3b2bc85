"""Validate responses, staged files and staged bars, and record what was rejected."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barmill.operators.bar_checks import rule_count_aggregates, find_rule_violations
from barmill.operators.manifest import filter_parquet_objects
from barmill.operators.responses import OK, classify_responses
from barmill.sources.filesystem import write_json
from barmill.sources.stage import Stage
from barmill.workspace import new_run_folder, save


def validate_responses(responses: DataFrame, reports: str) -> DataFrame:
    """Record every response's ``outcome`` and ``n_results``, parsing each body once.

    Rejected responses keep their body and are written to the ``quarantined=true`` partition.
    """
    is_rejected = F.col("outcome") != OK
    classified = (
        classify_responses(responses)
        .withColumns(
            {
                "n_results": F.coalesce(F.array_size("results"), F.lit(0)),
                "body": F.when(is_rejected, F.col("body")),
                "quarantined": is_rejected,
            }
        )
        .drop("results")
    )
    folder = new_run_folder(responses.sparkSession, reports, "response-gate")
    return save(classified, folder, partition_by=["quarantined"])


def scan_stage(stage: Stage, reports: str) -> DataFrame:
    """Return the rows of all readable staged files, and list the rest under ``unreadable``."""
    scan = stage.scan(filter_parquet_objects(stage.listing()))
    save(
        scan.unreadable,
        f"{new_run_folder(scan.rows.sparkSession, reports, 'scan')}/unreadable",
    )
    return scan.rows


def check_bar_rules(rows: DataFrame, reports: str) -> DataFrame:
    """The staged bars that break a rule. The same pass writes the counts to ``summary.json``."""
    folder = new_run_folder(rows.sparkSession, reports, "bar-rules")
    observation = Observation()
    violations = save(
        find_rule_violations(rows.observe(observation, *rule_count_aggregates())),
        f"{folder}/violations",
    )
    write_json(f"{folder}/summary.json", observation.get)
    return violations
