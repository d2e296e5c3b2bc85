"""Audit each run's price service calls against its fetch window and the rate limits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.times import backfill_start, fetch_end_date, since_epoch
from barmill.operators.responses import HTTP_THROTTLED
from barmill.sources.price_service import CALL_INTERVAL_SECONDS, CALLS_PER_MINUTE

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND


def audit_fetch_windows(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each run's allowed date range and the number of calls that exceeded either bound."""
    run_date = F.col("started_at").cast("date")
    fetch_windows = runs.select(
        "run_id",
        run_date.alias("run_date"),
        fetch_end_date(run_date).alias("fetch_end"),
        backfill_start(run_date).alias("backfill_start"),
    )
    requested_ranges = responses.groupBy("run_id", "start_date", "end_date").count()
    conditions = {
        "n_calls": F.isnotnull("count"),
        "calls_past_end": F.col("end_date") > F.col("fetch_end"),
        "calls_before_start": F.col("start_date") < F.col("backfill_start"),
    }
    counts = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        fetch_windows.join(requested_ranges, "run_id", "left")
        .groupBy(*fetch_windows.columns)
        .agg(*counts)
    )


def rate_limit_audit(
    responses: DataFrame,
    interval_seconds: float = CALL_INTERVAL_SECONDS,
    calls_per_minute: int = CALLS_PER_MINUTE,
) -> DataFrame:
    """Summarize throttled calls, early calls and the sliding 60-second call rate for each run.

    Events are partitioned by run and clock minute, and each call emits an expiry event 60 seconds
    later. A call's rate is the minute's calls so far plus its pending expiries, so running sums
    compute it in a single pass regardless of call density.
    """
    call_counts = responses.groupBy(
        "run_id", since_epoch("microseconds", F.col("requested_at")).alias("called_at")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("http_status") == HTTP_THROTTLED).alias("throttled"),
    )
    called_at = F.col("called_at")
    calls = F.col("calls")
    is_expiry = F.col("delay") > 0
    events = call_counts.withColumn(
        "delay", F.explode(F.lit([0, _MICROS_PER_MINUTE]))
    ).withColumn("event_at", called_at + F.col("delay"))
    minute_start = F.col("event_at") - F.pmod("event_at", F.lit(_MICROS_PER_MINUTE))
    # On ties, expiries sort before calls, so a call exactly 60 seconds old no longer counts.
    minute_window = Window.partitionBy("run_id", "minute_start").orderBy(
        "event_at", F.desc("delay")
    )
    full_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = minute_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = minute_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_minute_calls = F.sum(F.when(is_expiry, calls).otherwise(0)).over(
        full_window
    )
    rate = previous_minute_calls + F.sum(
        F.when(is_expiry, -calls).otherwise(calls)
    ).over(running_window)
    previous_call_at = F.coalesce(
        F.max(F.when(~is_expiry, called_at)).over(preceding_window),
        F.max(F.when(is_expiry, called_at)).over(full_window),
    )
    is_early = called_at - previous_call_at < interval_seconds * _MICROS_PER_SECOND
    return (
        events.withColumn("minute_start", minute_start)
        .withColumns(
            {"rate": rate, "early": F.when(is_early, calls).otherwise(calls - 1)}
        )
        .filter(~is_expiry)
        .groupBy("run_id")
        .agg(
            F.sum(calls).alias("n_calls"),
            F.sum("throttled").alias("throttled_calls"),
            F.sum("early").alias("early_calls"),
            F.max("rate").alias("peak_per_minute"),
            F.sum(calls * (F.col("rate") > calls_per_minute).cast("int")).alias(
                "calls_over_quota"
            ),
        )
    )
