"""File lineage from each upload to the load that ingested it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.log_lines import STAGED_LABEL
from barmill.functions.times import elapsed, since_epoch
from barmill.hot_keys import forward_fill
from barmill.operators.ledger import is_loaded
from barmill.operators.run_logs import parse_timestamped_lines
from barmill.workspace import materialize

_MICROSECONDS_PER_BLOCK = 60_000_000


def _parse_upload_events(logs: DataFrame) -> DataFrame:
    file_key = F.regexp_extract("message", rf"(?s)\A{STAGED_LABEL}[^ :]+: (.+)", 1)
    return (
        parse_timestamped_lines(
            logs.filter(F.col("line_text").contains(f" - INFO - {STAGED_LABEL}"))
        )
        .filter((F.col("log_level") == "INFO") & (file_key != ""))
        .select("run_id", F.col("logged_at").alias("at"), file_key.alias("file_key"))
        .distinct()
    )


def upload_lineage(
    logs: DataFrame, loads: DataFrame, ledger: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return each upload's ``fate``: ``loaded``, ``overwritten``, ``waiting`` or ``vanished``.

    The outcome depends on the next event for the same file key. Uploads and loads are unioned into
    one timeline per key and forward-filled in reverse time order, avoiding a many-to-many join.
    """
    uploads = materialize(_parse_upload_events(logs), "uploads")
    successful_loads = loads.filter(F.col("success") & F.isnull("trial_id"))
    loaded_files = ledger.filter(is_loaded()).join(successful_loads, "load_id")
    load_events = loaded_files.groupBy("file_key", F.col("loaded_at").alias("at")).agg(
        F.min("load_id").alias("load_id")
    )
    overwrite_events = uploads.select("file_key", "at").distinct()
    # Tie-break: an upload matches a load with the same timestamp, but not another run's upload.
    events = (
        load_events.withColumn("turn", F.lit(0))
        .unionByName(uploads.withColumn("turn", F.lit(1)), allowMissingColumns=True)
        .unionByName(
            overwrite_events.withColumn("turn", F.lit(2)), allowMissingColumns=True
        )
        .withColumn("backwards", -since_epoch("microseconds", F.col("at")))
    )
    with_next_event = forward_fill(
        events,
        group="file_key",
        block=F.call_function(
            "div", F.col("backwards"), F.lit(_MICROSECONDS_PER_BLOCK)
        ),
        order=["backwards", "turn"],
        value=F.when(F.isnull("run_id"), F.struct("at", "load_id")),
        name="next",
    )
    was_loaded = F.isnotnull("next.load_id")
    wait_seconds = elapsed("microseconds", F.col("at"), F.col("next.at")) / 1e6
    outcome = F.when(was_loaded, "loaded").when(F.isnotnull("next"), "overwritten")
    return (
        with_next_event.dropna(subset="run_id")
        .join(
            listing.select("file_key", F.lit("waiting").alias("unloaded")),
            "file_key",
            "left",
        )
        .select(
            "run_id",
            F.col("at").alias("staged_at"),
            "file_key",
            "next.load_id",
            F.when(was_loaded, wait_seconds).alias("wait_seconds"),
            F.coalesce(outcome, "unloaded", F.lit("vanished")).alias("fate"),
        )
    )
