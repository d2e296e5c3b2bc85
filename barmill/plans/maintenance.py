"""Bar table maintenance: clustering, compaction, deduplication, rollback, gap repair and reloads."""

from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barmill.functions.times import bar_day, month_key
from barmill.hot_keys import skew_filter_join, prefilter_by_key
from barmill.operators import coverage, history
from barmill.operators.conversion import get_loadable_bars, reject_reason
from barmill.operators.reconciliation import (
    find_restatement_candidates,
    detect_restatements,
)
from barmill.operators.responses import (
    get_accepted_responses,
    extract_dated_bars,
    newest_bars,
)
from barmill.schemas import BAR_KEY, LEDGER_SCHEMA, TABLE_BAR_SCHEMA, TABLE_COLUMNS
from barmill.sources.bar_table import (
    MONTHLY_PARTITIONING,
    QUARANTINE_SCHEMA,
    BAR_WITH_FILE_KEY_SCHEMA,
    BarTable,
    Load,
    date_range_predicate,
)
from barmill.sources.versioned import Transaction, DataFolder
from barmill.workspace import (
    materialize,
    new_run_folder,
    run_concurrently,
    save,
    estimate_task_count,
)

_TARGET_FILE_BYTES = 256 * 1024 * 1024


class RowsChangedError(RuntimeError):
    """Raised when a rewrite does not preserve the table's rows. The rewrite is not committed."""


def write_clustered(bars: DataFrame, path: str) -> None:
    """Write bars to a new folder, partitioned by year and month and sorted by ticker and date.

    Files within a month cover separate ticker ranges, so their statistics allow data skipping when
    filtering by ticker. Range partitioning adapts to the data and splits skewed months or tickers.
    """
    sort_columns = [*MONTHLY_PARTITIONING.columns, *BAR_KEY, "load_id"]
    (
        MONTHLY_PARTITIONING.add_columns(bars)
        .repartitionByRange(
            estimate_task_count(bars, _TARGET_FILE_BYTES), *sort_columns
        )
        .sortWithinPartitions(*sort_columns)
        .write.parquet(path, partitionBy=list(MONTHLY_PARTITIONING.columns))
    )


def read_clustered(
    spark: SparkSession, path: str, days: tuple[date, date] | None = None
) -> DataFrame:
    """Read a clustered folder, optionally filtered to a date range with partition pruning."""
    bars = spark.read.schema(
        f"{TABLE_BAR_SCHEMA}, bar_year int, bar_month int"
    ).parquet(path)
    if days is None:
        return bars
    first_month, last_month = (day.year * 12 + day.month for day in days)
    month_index = F.col("bar_year") * 12 + F.col("bar_month")
    return bars.filter(
        month_index.between(first_month, last_month) & date_range_predicate(*days)
    )


def _compute_fingerprint(bars: DataFrame) -> Row:
    """Return the row count and an order-independent checksum that is sensitive to duplicates."""
    return bars.agg(
        F.count("*"), F.sum(F.xxhash64(*TABLE_COLUMNS).cast("decimal(20,0)"))
    ).first()


def _find_fragmented_months(table: BarTable, parts: list[DataFolder]) -> set[str]:
    """Return the months that have a partition folder and also have rows in other folders."""
    folder_counts = Counter(part.partition for part in parts if part.partition)
    unpartitioned = [part for part in parts if not part.partition]
    if folder_counts and unpartitioned:
        folder_counts.update(
            MONTHLY_PARTITIONING.partitions_of(
                table.read_parts(unpartitioned, TABLE_BAR_SCHEMA)
            )
        )
    return {month for month, count in folder_counts.items() if count > 1}


def compact(table: BarTable) -> None:
    """Compact each fragmented month into a few large files, and compact the ledger and quarantine.

    Unfragmented months are skipped. Rows keep their load ids, so reads as of a past load are
    unaffected. The new files are committed only if they contain the same bars.
    """
    txn = Transaction(table)
    for dataset, schema in (
        ("ledger", LEDGER_SCHEMA),
        ("quarantine", QUARANTINE_SCHEMA),
    ):
        if len(txn.base.parts(dataset)) > 1:
            rows = table.read_parts(txn.retire(dataset), schema)
            txn.append(dataset, rows.hint("rebalance"))
    months = _find_fragmented_months(table, txn.base.parts("bars"))
    original_bars = table.read_parts(
        txn.retire("bars", months), BAR_WITH_FILE_KEY_SCHEMA
    )
    parts, expected_fingerprint = run_concurrently(
        table.spark,
        [
            lambda: txn.write("bars", original_bars, MONTHLY_PARTITIONING),
            lambda: _compute_fingerprint(original_bars),
        ],
    )
    if (
        _compute_fingerprint(table.read_parts(parts, BAR_WITH_FILE_KEY_SCHEMA))
        != expected_fingerprint
    ):
        raise RowsChangedError(f"Compacting {table.root} would have changed its rows.")
    txn.attach("bars", parts)
    txn.commit()


def describe_month_partitions(table: BarTable) -> DataFrame:
    """Return each month's row, load and file counts and sum of closes, to guide compaction."""
    month = F.trunc(bar_day(), "month").alias("month")
    file_stats = (
        table.bars()
        .groupBy(month, "load_id", "_metadata.file_path")
        .agg(F.count("*").alias("n_rows"), F.sum("close_price").alias("close_sum"))
    )
    return file_stats.groupBy(month_key(F.col("month")).alias("month_key")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("load_id").alias("n_loads"),
        F.sum("close_sum")
        .cast(file_stats.schema["close_sum"].dataType)
        .alias("close_sum"),
        F.count_distinct("file_path").alias("n_files"),
    )


def write_deduplicated(bars: DataFrame, path: str) -> DataFrame:
    """Write one row per ticker and day to a new folder, partitioned by month, and return them."""
    deduplicated = MONTHLY_PARTITIONING.arrange(history.deduplicate(bars))
    return save(deduplicated, path, list(MONTHLY_PARTITIONING.columns)).drop(
        *MONTHLY_PARTITIONING.columns
    )


def rollback_incomplete_loads(table: BarTable, source_loads: DataFrame) -> DataFrame:
    """Move the rows of incomplete loads to the table's ``rolled_back`` dataset.

    Such rows can only come from the source that the table was cloned from; ``source_loads`` is that
    source's load history. Returns a summary of the data lost for each incomplete load.
    """
    txn = Transaction(table)
    if not txn.base.facts.get("cloned_with_ledger", True):
        raise ValueError(
            "The table was cloned without its ledger, so all its loads look broken."
        )
    bars = table.traced_bars()
    inherited_load_ids = (
        bars.select("load_id").distinct().join(table.loads(), "load_id", "left_anti")
    )
    incomplete_loads = materialize(
        history.find_incomplete_loads(inherited_load_ids, source_loads, table.ledger()),
        "broken",
    )
    parts = txn.write("rolled_back", bars.join(incomplete_loads, "load_id"))
    removed_bars = table.read_parts(parts, f"{BAR_WITH_FILE_KEY_SCHEMA}, reason string")
    months = MONTHLY_PARTITIONING.partitions_of(removed_bars)
    if months:
        affected_bars = table.read_parts(
            txn.retire("bars", months), BAR_WITH_FILE_KEY_SCHEMA
        )
        retained_bars = affected_bars.join(incomplete_loads, "load_id", "left_anti")
        txn.append(
            "bars", retained_bars.select(*affected_bars.columns), MONTHLY_PARTITIONING
        )
        txn.attach("rolled_back", parts)
        txn.retire("latest_days")
        txn.commit()
    remaining_bars = table.read_parts(
        table.current().parts("bars", months), TABLE_BAR_SCHEMA
    )
    return history.summarize_rollback_losses(removed_bars, remaining_bars)


@dataclass(frozen=True)
class GapRepairResult:
    """All gaps with a ``repaired`` flag, and the unrepaired ones as date ranges to fetch."""

    gaps: DataFrame
    requests: DataFrame


def repair_gaps(
    table: BarTable, calendar: DataFrame, responses: DataFrame, reports: str
) -> GapRepairResult:
    """Backfill missing trading days before the high-water marks from landed responses.

    The weekly job never requests these days again. Existing rows are not modified.
    """
    folder = new_run_folder(table.spark, reports, "gap-repair")
    load = Load(table)
    missing_days = coverage.find_missing_days(table.bars(), calendar).withColumn(
        "ohlc_date", F.col("trade_date").cast("timestamp_ntz")
    )
    # Skip the ticker length check because these tickers are already in the table.
    candidates = missing_days.join(
        newest_bars(extract_dated_bars(get_accepted_responses(responses))),
        list(BAR_KEY),
        "left",
    ).withColumn("reject_reason", reject_reason(check_ticker=False))
    gaps = save(candidates, f"{folder}/gaps")
    backfill_bars = get_loadable_bars(gaps)
    open_gaps = gaps.dropna(subset="reject_reason")
    date_ranges = coverage.group_consecutive_days(
        open_gaps.select("ticker", "trade_date"), calendar
    ).select(
        "ticker",
        F.col("gap_start").alias("start_date"),
        F.col("gap_end").alias("end_date"),
    )
    load.add_bars(backfill_bars)
    load.add_unstaged_result(f"{folder}/gaps", backfill_bars)
    writes = [lambda: save(date_ranges, f"{folder}/requests"), load.commit]
    requests, _ = run_concurrently(table.spark, writes)
    key_columns = ["ticker", "trade_date"]
    repaired = backfill_bars.select(
        *key_columns, F.lit(True).alias("repaired"), "response_id", "close_price"
    )
    unrepaired = open_gaps.select(*key_columns, F.lit(False).alias("repaired"))
    return GapRepairResult(
        repaired.unionByName(unrepaired, allowMissingColumns=True), requests
    )


@dataclass(frozen=True)
class ReloadResult:
    """The stored days of restated tickers with a ``replaced`` flag, and the days still to fetch."""

    days: DataFrame
    requests: DataFrame


def reload_restated(
    table: BarTable, responses: DataFrame, reports: str
) -> ReloadResult:
    """Replace the stored bars of tickers with restated prices with the latest bars from the API.

    A day without a valid replacement keeps its rows and is returned as a request. No new days are
    inserted. Comparing close prices first excludes most tickers from all subsequent joins.
    """
    folder = new_run_folder(table.spark, reports, "reload")
    load = Load(table)
    bars = table.bars()
    key_columns = list(BAR_KEY)
    candidate_tickers = materialize(
        find_restatement_candidates(
            extract_dated_bars(get_accepted_responses(responses)), bars
        ),
        "suspects",
    )
    accepted_responses = get_accepted_responses(
        prefilter_by_key(responses, candidate_tickers, "ticker")
    )
    source_bars = materialize(
        newest_bars(extract_dated_bars(accepted_responses)), "served"
    )
    prefiltered_bars = prefilter_by_key(bars, candidate_tickers, "ticker").select(
        *key_columns, "load_id", "close_price"
    )
    stored_bars = materialize(prefiltered_bars, "stored")
    source_closes = source_bars.select("ticker", bar_day(), "close_price")
    restated = detect_restatements(
        source_closes.toDF("ticker", "trade_date", "source_close"), stored_bars
    )
    day_start = bar_day().cast("timestamp_ntz").alias("ohlc_date")
    stored_days = (
        skew_filter_join(stored_bars, restated, "ticker")
        .select("ticker", day_start)
        .distinct()
    )
    # Skip the ticker length check because these tickers are already in the table.
    candidate_bars = stored_days.join(source_bars, key_columns, "left").withColumn(
        "reject_reason", reject_reason(check_ticker=False)
    )
    days = save(candidate_bars, f"{folder}/days")
    date_ranges = days.dropna(subset="reject_reason").select(
        "ticker", bar_day(), bar_day()
    )
    requests = save(
        date_ranges.toDF("ticker", "start_date", "end_date"), f"{folder}/requests"
    )
    replacement_bars = get_loadable_bars(days)
    if months := MONTHLY_PARTITIONING.partitions_of(replacement_bars):
        affected_bars = table.read_parts(
            load.retire("bars", months), BAR_WITH_FILE_KEY_SCHEMA
        )
        replaced_keys = replacement_bars.select("ticker", bar_day().alias("day"))
        possibly_restated = prefilter_by_key(affected_bars, candidate_tickers, "ticker")
        unchanged_bars = prefilter_by_key(
            affected_bars, candidate_tickers, "ticker", "anti"
        )
        retained_bars = possibly_restated.withColumn("day", bar_day()).join(
            replaced_keys, replaced_keys.columns, "left_anti"
        )
        load.add_bars(
            replacement_bars,
            carried_over=unchanged_bars.unionByName(retained_bars.drop("day")),
        )
        load.add_unstaged_result(f"{folder}/days", replacement_bars)
        load.commit()
    result_columns = bar_day().alias("trade_date"), F.isnull("reject_reason").alias(
        "replaced"
    )
    return ReloadResult(days.select("ticker", *result_columns), requests)
