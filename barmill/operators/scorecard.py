"""Combine stage and table data quality checks into scorecards for a cycle's overall status."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.operators import stage_checks
from barmill.operators.bar_checks import violates_any_rule
from barmill.operators.conversion import reject_reason
from barmill.operators.coverage import find_missing_days
from barmill.operators.ledger import check_load_counts
from barmill.operators.stage_checks import FAILED, PASSED, WARNING
from barmill.schemas import BAR_KEY


def _summarize_check(
    name: str, df: DataFrame, is_violation: Column, severity: str
) -> DataFrame:
    violation_count = F.count_if(is_violation)
    return df.agg(
        F.lit(name).alias("check_name"),
        F.when(violation_count > 0, severity).otherwise(PASSED).alias("status"),
        violation_count.alias("findings"),
    )


def build_stage_scorecard(
    listing: DataFrame, rows: DataFrame, now: datetime
) -> DataFrame:
    """Check that a stage is non-empty and fresh, with valid rows that fit the table schema."""
    checks = stage_checks.check_contents(listing), stage_checks.check_freshness(
        listing, now
    )
    findings = (F.col("status") != PASSED).cast("bigint").alias("findings")
    listing_checks = [
        check.select("check_name", "status", findings) for check in checks
    ]
    row_checks = [
        _summarize_check("bar_rules", rows, violates_any_rule(), WARNING),
        _summarize_check("table_types", rows, reject_reason().isNotNull(), WARNING),
    ]
    return reduce(DataFrame.union, row_checks + listing_checks)


def build_table_scorecard(
    bars: DataFrame, calendar: DataFrame, loads: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Check a table, warning on missing or duplicate days and failing on load count mismatches."""
    load_counts = check_load_counts(loads, ledger, bars)
    checks = [
        _summarize_check(
            "date_continuity", find_missing_days(bars, calendar), F.lit(True), WARNING
        ),
        _summarize_check(
            "unique_days", bars.groupBy(*BAR_KEY).count(), F.col("count") > 1, WARNING
        ),
        _summarize_check("load_counts", load_counts, F.col("status") == FAILED, FAILED),
    ]
    return reduce(DataFrame.union, checks)
