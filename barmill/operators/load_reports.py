"""Load performance reports: throughput, comparisons of load settings and a load time model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.numbers import percent
from barmill.operators.ledger import is_loaded
from barmill.schemas import ADD_FILES_COPY, FULL_INGEST

# Relative tolerance within which slopes are treated as equal, to allow for floating-point error.
_PARALLEL_SLOPE_TOLERANCE = 1e-12


def load_report(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return file, row and error counts and throughput (0 if no time was recorded) per load."""
    totals = ledger.groupBy("load_id").agg(
        F.count("*").alias("files_processed"),
        F.count_if(~is_loaded()).alias("files_failed"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.sum("errors_seen").alias("errors_seen"),
    )
    count_cols = totals.columns[1:]
    seconds = F.col("execution_time_seconds")
    throughput = F.when(seconds > 0, F.col("rows_loaded") / seconds).otherwise(0.0)
    return (
        loads.join(totals, "load_id", "left")
        .fillna(0, count_cols)
        .select(
            "load_id",
            "load_mode",
            "success",
            *count_cols,
            throughput.alias("rows_per_second")
        )
    )


def compare_trial_loads(loads: DataFrame) -> DataFrame:
    """Compare each load with its trial's fastest load and its mode's non-vectorized baseline.

    Only trials with at least two loads, all successful, are included. A negative percentage means
    the load was slower.
    """
    trials = loads.filter(F.isnotnull("trial_id")).withColumnRenamed(
        "execution_time_seconds", "load_seconds"
    )
    non_vectorized_load_id = F.when(~F.col("vectorized"), F.col("load_id"))
    # Aggregate first so the window has one row per mode, regardless of the trial's load count.
    trial_window = Window.partitionBy("trial_id")
    baselines = (
        trials.groupBy("trial_id", "load_mode")
        .agg(
            F.count("*").alias("loads"),
            F.bool_and("success").alias("sound"),
            F.min(F.struct("load_seconds", "load_id")).alias("fastest"),
            F.min_by("load_seconds", non_vectorized_load_id).alias("base_seconds"),
        )
        .withColumns(
            {
                "sound": F.bool_and("sound").over(trial_window)
                & (F.sum("loads").over(trial_window) > 1),
                "fastest": F.min("fastest").over(trial_window),
            }
        )
        .filter("sound")
    )
    seconds = F.col("load_seconds")
    fastest_seconds = F.col("fastest.load_seconds")

    def percent_improvement(baseline: Column) -> Column:
        return F.when(baseline > 0, percent(baseline - seconds, baseline)).when(
            baseline.isNotNull(), 0.0
        )

    return trials.join(baselines, ["trial_id", "load_mode"]).select(
        "load_id",
        "trial_id",
        "load_mode",
        "vectorized",
        "load_seconds",
        (F.col("load_id") == F.col("fastest.load_id")).alias("is_fastest"),
        (seconds - fastest_seconds).alias("seconds_behind"),
        percent_improvement(fastest_seconds).alias("percent_vs_fastest"),
        percent_improvement(F.col("base_seconds")).alias("percent_vs_base"),
    )


def fit_load_time_model(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Fit a linear regression of load time on file count per mode and find the break-even point."""
    seconds = F.col("execution_time_seconds")
    file_count = F.col("count")
    regressions = (
        loads.filter(F.col("success") & F.col("vectorized") & (seconds > 0))
        .join(ledger.groupBy("load_id").count(), "load_id")
        .groupBy("load_mode")
        .agg(
            F.count("*").alias("n_loads"),
            F.regr_intercept(seconds, file_count).alias("base_seconds"),
            F.regr_slope(seconds, file_count).alias("seconds_per_file"),
        )
        .withColumn(
            "seconds_at_1000", F.col("base_seconds") + F.col("seconds_per_file") * 1000
        )
    )

    def pivot_by_mode(col_name: str) -> list[Column]:
        modes = FULL_INGEST, ADD_FILES_COPY
        return [
            F.max(F.when(F.col("load_mode") == mode, F.col(col_name))) for mode in modes
        ]

    ingest_intercept, copy_intercept = pivot_by_mode("base_seconds")
    ingest_slope, copy_slope = pivot_by_mode("seconds_per_file")
    break_even = F.when(
        F.abs(ingest_slope - copy_slope)
        > F.abs(ingest_slope) * _PARALLEL_SLOPE_TOLERANCE,
        (copy_intercept - ingest_intercept) / (ingest_slope - copy_slope),
    )
    return regressions.agg(
        F.collect_list(F.struct(*regressions.columns)).alias("modes"),
        break_even.alias("break_even_files"),
    ).select(F.inline("modes"), "break_even_files")
