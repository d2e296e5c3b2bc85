"""Time travel, revision tracking and deduplication for bars in an append-only table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.times import bar_day, wall_time_literal
from barmill.hot_keys import max_row_per_key
from barmill.operators.ledger import is_loaded
from barmill.schemas import BAR_KEY, TABLE_COLUMNS, VALUE_COLUMNS

# Keep the duplicate from the latest load. The other columns are only deterministic tie-breakers.
DEDUP_ORDER_COLUMNS = ("load_id", *VALUE_COLUMNS, "ohlc_timestamp")


def _filter_loads_completed_by(loads: DataFrame, as_of: datetime) -> DataFrame:
    return loads.filter(
        F.col("success") & (F.col("loaded_at") <= wall_time_literal(as_of))
    )


def get_rows_as_of(bars: DataFrame, loads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows from loads that succeeded at or before ``as_of``."""
    return bars.join(
        _filter_loads_completed_by(loads, as_of), "load_id", "left_semi"
    ).select(*bars.columns)


def snapshot_changes(
    bars: DataFrame, loads: DataFrame, old_as_of: datetime, new_as_of: datetime
) -> DataFrame:
    """Return the bars ``added`` between two snapshots, or whose close or volume was ``revised``.

    The old snapshot is a subset of the new one, so a single pass finds the latest version in both.
    """
    if old_as_of > new_as_of:
        raise ValueError("The old moment must not be after the new one.")
    visible_loads = _filter_loads_completed_by(loads, new_as_of).select(
        "load_id", (F.col("loaded_at") <= wall_time_literal(old_as_of)).alias("in_old")
    )
    version = F.struct("load_id", "close_price", "trading_volume")
    latest_versions = (
        bars.join(visible_loads, "load_id")
        .groupBy("ticker", bar_day().alias("trade_date"))
        .agg(
            F.max(F.when(F.col("in_old"), version)).alias("old"),
            F.max(version).alias("new"),
        )
    )
    is_revised = F.col("old").dropFields("load_id") != F.col("new").dropFields(
        "load_id"
    )
    return latest_versions.filter(F.isnull("old") | is_revised).select(
        "ticker",
        "trade_date",
        F.when(F.isnull("old"), "added").otherwise("revised").alias("change_kind"),
        F.col("old.close_price").alias("old_close"),
        F.col("new.close_price").alias("new_close"),
        F.col("old.trading_volume").alias("old_volume"),
        F.col("new.trading_volume").alias("new_volume"),
    )


def deduplicate(bars: DataFrame) -> DataFrame:
    """Keep the latest row per ticker and day, counting rows (``n_copies``) and distinct ``n_versions``."""
    version_key = [*BAR_KEY, *VALUE_COLUMNS]
    copy_count = F.count("*").alias("copies")
    versions = max_row_per_key(
        bars, version_key, ["load_id", "ohlc_timestamp"], copy_count
    )
    counts = F.sum("copies").alias("n_copies"), F.count("*").alias("n_versions")
    latest_bars = max_row_per_key(versions, BAR_KEY, DEDUP_ORDER_COLUMNS, *counts)
    return latest_bars.select(*TABLE_COLUMNS, "n_copies", "n_versions")


def _get_latest_per_day(bars: DataFrame, *tie_breakers: str) -> DataFrame:
    dated_bars = bars.withColumn("trade_date", bar_day())
    latest_bars = max_row_per_key(
        dated_bars, ["ticker", "trade_date"], ["load_id", *tie_breakers]
    )
    return latest_bars.drop("load_id", "ohlc_date")


def get_current_bars(bars: DataFrame) -> DataFrame:
    """Return the latest prices and volume for each ``ticker`` and ``trade_date``."""
    return _get_latest_per_day(bars, "ohlc_date", *VALUE_COLUMNS)


def get_current_closes(bars: DataFrame) -> DataFrame:
    """Return the latest ``close_price`` for each ``ticker`` and ``trade_date``."""
    return _get_latest_per_day(bars, "close_price")


def find_incomplete_loads(
    load_ids: DataFrame, loads: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return incomplete load ids with a ``reason`` of ``unrecorded``, ``failed`` or ``no_ledger``."""
    ledger_status = ledger.groupBy("load_id").agg(
        F.bool_or(is_loaded()).alias("ledgered")
    )
    reason = (
        F.when(F.isnull("success"), "unrecorded")
        .when(~F.col("success"), "failed")
        .when(~F.col("ledgered").eqNullSafe(True), "no_ledger")
    )
    return (
        load_ids.join(loads, "load_id", "left")
        .join(ledger_status, "load_id", "left")
        .select("load_id", reason.alias("reason"))
        .dropna(subset="reason")
    )


def find_common_keys(stored_bars: DataFrame, lookup_bars: DataFrame) -> DataFrame:
    """Return the distinct bar keys of ``stored_bars`` that also occur in the smaller ``lookup_bars``.

    If ``lookup_bars`` can be broadcast, Spark filters first and avoids shuffling the full table.
    """
    return (
        stored_bars.select(*BAR_KEY)
        .distinct()
        .join(lookup_bars, list(BAR_KEY), "left_semi")
    )


def summarize_rollback_losses(
    removed_bars: DataFrame, remaining_bars: DataFrame
) -> DataFrame:
    """For each rolled-back load, count the removed rows and the keys with no remaining row."""
    retained_keys = find_common_keys(remaining_bars, removed_bars).withColumn(
        "held", F.lit(True)
    )
    return (
        removed_bars.groupBy("load_id", "reason", *BAR_KEY)
        .count()
        .join(retained_keys, list(BAR_KEY), "left")
        .groupBy("load_id", "reason")
        .agg(
            F.sum("count").alias("rows_removed"),
            F.count_if(F.isnull("held")).alias("keys_lost"),
        )
    )
