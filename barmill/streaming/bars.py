"""Streaming jobs that incrementally update bar tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions.times import bar_day
from barmill.hot_keys import max_row_per_key
from barmill.operators.conversion import (
    get_loadable_bars,
    get_rejected_bars,
    add_reject_reason,
)
from barmill.operators.ranges import get_high_water_marks
from barmill.operators.responses import (
    get_accepted_responses,
    extract_dated_bars,
    newest_bars,
)
from barmill.plans.load import append_new_files
from barmill.schemas import BAR_COLUMNS, BAR_KEY, STAGED_BAR_SCHEMA, VALUE_COLUMNS
from barmill.sources.bar_table import MONTHLY_PARTITIONING, BarTable, Load
from barmill.sources.stage import BlobStage, FolderStage
from barmill.sources.versioned import Transaction, VersionedTable
from barmill.streaming.arrivals import read_listing_stream
from barmill.streaming.sinks import MergeOnReadTable, write_available_batches
from barmill.workspace import materialize, repartition_small_scan

# Deduplication order for a ticker and day: prefer the earliest response, then its last bar.
_FIRST_ARRIVAL_COLUMNS = ["earliness", "bar_no", *VALUE_COLUMNS, "ohlc_timestamp"]
_DAILY_ARRIVAL_SCHEMA = f"{STAGED_BAR_SCHEMA}, earliness bigint, bar_no int, copies bigint, last_response_id bigint"
_WATERMARK_COUNT_COLUMNS = ("rows_appended", "rows_skipped", "days_out_of_order")


def load_file_stream(
    stage: str, table: BarTable, files_per_batch: int | None = None
) -> None:
    """Load new files from a stage folder, committing each micro-batch as a separate load.

    Files are validated and recorded in the ledger as in any other load, so a corrupt file does not
    block the stream, and streaming and bulk loads can alternate on the same stage.
    """

    def load_batch(files_df: DataFrame, load: Load) -> None:
        append_new_files(load, FolderStage(table.spark, stage, inventory=files_df))

    listing_df = read_listing_stream(table.spark, stage, files_per_batch)
    write_available_batches(listing_df, table, "staged-files", load_batch, begin=Load)


def load_blob_stream(blobs_df: DataFrame, table: BarTable) -> None:
    """Like :func:`load_file_stream`, for files that arrive as table rows with ``file_bytes``."""

    def load_batch(files_df: DataFrame, load: Load) -> None:
        append_new_files(load, BlobStage(repartition_small_scan(files_df)))

    write_available_batches(blobs_df, table, "staged-blobs", load_batch, begin=Load)


def load_row_stream(staged_df: DataFrame, table: BarTable) -> None:
    """Cast incoming staged rows to the table schema and append them, quarantining invalid rows."""

    def load_batch(batch_df: DataFrame, load: Load) -> None:
        validated_df = add_reject_reason(batch_df)
        load.add_bars(get_loadable_bars(validated_df))
        load.add_rejects(get_rejected_bars(validated_df))

    write_available_batches(staged_df, table, "staged-rows", load_batch, begin=Load)


class IncrementalBarTable(VersionedTable):
    """Append-only table of bars in the staged schema, past each ticker's high-water mark."""

    def bars(self) -> DataFrame:
        """Return the appended bars."""
        return self.read("bars", STAGED_BAR_SCHEMA.upper()).toDF(*BAR_COLUMNS)

    def marks(self) -> DataFrame:
        """Return each ticker's high-water mark, last applied response ID and ingestion counts.

        ``days_out_of_order`` counts days from responses that arrived after an earlier run had
        applied a response with a higher ID. They are compared to the high-water mark at that time.
        """
        count_fields = ", ".join(f"{name} bigint" for name in _WATERMARK_COUNT_COLUMNS)
        watermark_fields = "last_stored date, last_response_id bigint"
        return self.read("marks", f"ticker string, {watermark_fields}, {count_fields}")


def _extract_bars(batch_df: DataFrame) -> DataFrame:
    return extract_dated_bars(get_accepted_responses(repartition_small_scan(batch_df)))


def _merge_watermarks(watermarks_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    max_exprs = (
        F.max(name).alias(name) for name in ("last_stored", "last_response_id")
    )
    return (
        watermarks_df.unionByName(updates_df, allowMissingColumns=True)
        .fillna(0, list(_WATERMARK_COUNT_COLUMNS))
        .groupBy("ticker")
        .agg(
            *max_exprs, *(F.sum(name).alias(name) for name in _WATERMARK_COUNT_COLUMNS)
        )
    )


def _keep_first_arrivals(bars_df: DataFrame) -> DataFrame:
    agg_exprs = F.sum("copies").alias("copies"), F.max("last_response_id").alias(
        "last_response_id"
    )
    return max_row_per_key(bars_df, BAR_KEY, _FIRST_ARRIVAL_COLUMNS, *agg_exprs)


def _flag_against_running_watermark(
    bars_df: DataFrame, watermarks_df: DataFrame
) -> DataFrame:
    """Add ``appended`` and ``out_of_order`` flags to the first bar of each ticker and day.

    If responses were processed sequentially, a day would be appended unless the high-water mark or
    an earlier response had already reached it. Equivalently, it must be past the mark with no later
    day in an earlier response. That check needs only one row per day, so a ticker's responses never
    have to be shuffled to a single task, however many there are.
    """
    current_and_later_days = Window.partitionBy("ticker").orderBy(F.desc("ohlc_date"))
    arrived_first = F.col("earliness") == F.max("earliness").over(
        current_and_later_days
    )
    is_new = F.isnull("last_stored") | (bar_day() > F.col("last_stored"))
    is_out_of_order = F.bitwise_not("earliness") < F.col("applied")
    ticker_state_df = watermarks_df.select(
        "ticker", "last_stored", F.col("last_response_id").alias("applied")
    )
    flag_columns = {"appended": arrived_first & is_new, "out_of_order": is_out_of_order}
    return bars_df.join(ticker_state_df, "ticker", "left").withColumns(flag_columns)


def _commit_pending_bars(table: IncrementalBarTable, stored_bars_df: DataFrame) -> None:
    txn = Transaction(table)
    if not txn.base.parts("arrivals"):
        return
    pending_df = _keep_first_arrivals(
        table.read_parts(txn.retire("arrivals"), _DAILY_ARRIVAL_SCHEMA)
    )
    watermarks_df = materialize(
        _merge_watermarks(table.marks(), get_high_water_marks(stored_bars_df)), "marks"
    )
    flagged_df = materialize(
        _flag_against_running_watermark(pending_df, watermarks_df), "days"
    )
    appended_count = F.col("appended").cast("bigint")
    watermark_updates_df = flagged_df.select(
        "ticker",
        bar_day().alias("last_stored"),
        "last_response_id",
        appended_count.alias("rows_appended"),
        (F.col("copies") - appended_count).alias("rows_skipped"),
        F.col("out_of_order").cast("bigint").alias("days_out_of_order"),
    )
    staged_columns = (F.col(name).alias(name.upper()) for name in BAR_COLUMNS)
    txn.append("bars", flagged_df.filter("appended").select(*staged_columns))
    txn.retire("marks")
    txn.append("marks", _merge_watermarks(watermarks_df, watermark_updates_df))
    txn.commit()


def append_new_days(
    responses: DataFrame, stored_bars_df: DataFrame, table: IncrementalBarTable
) -> None:
    """Append incoming bars past their ticker's high-water mark and count the rest as skipped.

    Each micro-batch is only deduplicated to one row per ticker and day, then buffered. After the
    last batch, all are applied together in response ID order, so the result does not depend on file
    order or batch size. High-water marks are seeded from ``stored_bars_df``, read once per run.
    """

    def buffer_batch(batch_df: DataFrame, txn: Transaction) -> None:
        arrival_columns = {
            "earliness": F.bitwise_not("response_id"),
            "copies": F.lit(1),
            "last_response_id": F.col("response_id"),
        }
        txn.append(
            "arrivals",
            _keep_first_arrivals(_extract_bars(batch_df).withColumns(arrival_columns)),
        )

    write_available_batches(responses, table, "new-days", buffer_batch)
    _commit_pending_bars(table, stored_bars_df)


class LatestBarTable(MergeOnReadTable):
    """Merge-on-read table of the latest version of each bar."""

    schema = f"{STAGED_BAR_SCHEMA}, response_id bigint, bar_no int"
    partitioning = MONTHLY_PARTITIONING

    def fold(self, df: DataFrame) -> DataFrame:
        """Deduplicate bars, keeping the highest response ID regardless of arrival order."""
        return newest_bars(df)

    def bars(self) -> DataFrame:
        """Return one bar per ticker and day, with its source ``response_id``."""
        return self.rows().select(*BAR_COLUMNS, "response_id")


def upsert_bars(responses: DataFrame, table: LatestBarTable) -> None:
    """Upsert new, late-arriving and corrected bars."""

    def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
        table.upsert(_extract_bars(batch_df), txn)

    write_available_batches(responses, table, "latest-bars", upsert_batch)
