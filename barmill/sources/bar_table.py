"""Target tables for loads, each with a file ledger and a load history."""

import time
from abc import ABC, abstractmethod
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barmill.functions.file_names import SUFFIX
from barmill.functions.times import utc_now, wall_time_literal
from barmill.schemas import (
    ADD_FILES_COPY,
    BAR_COLUMNS,
    BAR_KEY,
    FULL_INGEST,
    LEDGER_SCHEMA,
    LOAD_RUN_SCHEMA,
    LOADED,
    STAGED_BAR_SCHEMA,
    STAGED_ROW_SCHEMA,
    TABLE_BAR_SCHEMA,
    TABLE_COLUMNS,
)
from barmill.sources.filesystem import qualify_uri
from barmill.sources.parquet_files import read_files
from barmill.sources.stage import FolderStage
from barmill.sources.versioned import (
    Transaction,
    DataFolder,
    PartitionSpec,
    TableSnapshot,
    VersionedTable,
)

MONTHLY_PARTITIONING = PartitionSpec(
    {"bar_year": "year(ohlc_date)", "bar_month": "month(ohlc_date)"}, BAR_KEY
)
# Stored bars also record their source staged file, when known.
BAR_WITH_FILE_KEY_SCHEMA = f"{TABLE_BAR_SCHEMA}, file_key string"
QUARANTINE_SCHEMA = f"{STAGED_ROW_SCHEMA}, reject_reason string, load_id bigint"

# Limit folder size because each folder is listed by a single task.
_FILES_PER_FOLDER = 10_000
# Spark's reader lists files centrally and takes milliseconds to open each one. With this many files
# averaging less than this size, the overhead outweighs column pruning and predicate pushdown.
_MANY_FILES = 2_000
_SMALL_FILE_BYTES = 128 * 1024
_SMALL_FILE_LOADS_KEY = "loads_of_many_small_files"


def date_range_predicate(start: date, end: date) -> Column:
    """Build an inclusive date range filter on ``ohlc_date`` that supports predicate pushdown."""
    start_ts, end_ts = (datetime(day.year, day.month, day.day) for day in (start, end))
    date_col = F.col("ohlc_date")
    return (date_col >= wall_time_literal(start_ts)) & (
        date_col < wall_time_literal(end_ts + timedelta(days=1))
    )


def _filter_after_load(load_id: int | None, rows: DataFrame) -> DataFrame:
    return rows if load_id is None else rows.filter(F.col("load_id") > load_id)


def _month_partitions(start: date, end: date) -> set[str]:
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return {f"bar_year={month // 12}/bar_month={month % 12 + 1}" for month in months}


class BaseBarTable(VersionedTable, ABC):
    """Base class for bar tables that track their source files and load history."""

    mode: str

    def current(self) -> TableSnapshot:
        """Return the latest snapshot. Raise on a load mode mismatch, as the table would look empty."""
        snapshot = super().current()
        if (mode := snapshot.facts.get("load_mode", self.mode)) != self.mode:
            raise ValueError(f"{self.root} is filled in the mode {mode}.")
        return snapshot

    @abstractmethod
    def bars(self, after_load: int | None = None) -> DataFrame:
        """Return stored bars with ``load_id``, optionally only from loads after ``after_load``."""

    def ledger(self) -> DataFrame:
        """Return the file ledger, with one row per load and file."""
        return self.read("ledger", LEDGER_SCHEMA)

    def loads(self) -> DataFrame:
        """Return one row per completed load, with its mode, timestamp and duration."""
        if not self.current().number:
            return self.read_parts([], LOAD_RUN_SCHEMA)
        commits_df = self.spark.read.schema(f"record struct<{LOAD_RUN_SCHEMA}>").json(
            self.versions_folder
        )
        return commits_df.select("record.*").filter(F.col("load_id").isNotNull())

    def latest_days(self) -> DataFrame:
        """Return the maximum ``ohlc_date`` and ``load_id`` for each ticker.

        Loads already checkpointed by :meth:`remember_latest_days` are not rescanned.
        """
        snapshot = self.current()
        parts = snapshot.parts("latest_days")
        checkpoint_df = self.read_parts(parts, TABLE_BAR_SCHEMA).select(
            *BAR_KEY, "load_id"
        )
        new_bars_df = self.bars(
            snapshot.facts["latest_days_through_load"] if parts else None
        )
        dates_df = checkpoint_df.union(new_bars_df.select(*checkpoint_df.columns))
        return dates_df.groupBy("ticker").agg(
            *(F.max(c).alias(c) for c in ("ohlc_date", "load_id"))
        )

    def remember_latest_days(self) -> None:
        """Checkpoint the latest date per ticker so that weekly planning avoids a full table scan."""
        txn = Transaction(self)
        observation = Observation()
        max_load_id = F.coalesce(F.max("load_id"), F.lit(0)).alias("load_id")
        txn.retire("latest_days")
        txn.append("latest_days", self.latest_days().observe(observation, max_load_id))
        txn.flush()
        txn.facts["latest_days_through_load"] = observation.get["load_id"]
        txn.commit()


class BarTable(BaseBarTable):
    """Table of bars cast to the target schema and partitioned by year and month."""

    mode = FULL_INGEST

    @classmethod
    def clone(
        cls,
        spark: SparkSession,
        root: str,
        bars_path: str,
        ledger_path: str | None = None,
    ) -> "BarTable":
        """Create a table as a shallow clone of existing Parquet data.

        The clone references the source files instead of copying them, and never modifies them.
        """
        table = cls(spark, root)
        txn = Transaction(table)
        if txn.base.number:
            raise FileExistsError(f"{root} already holds a table.")
        parts = [
            DataFolder(qualify_uri(spark, path))
            for path in (bars_path, ledger_path)
            if path
        ]
        txn.attach("bars", parts[:1])
        txn.attach("ledger", parts[1:])
        txn.facts.update(load_mode=cls.mode, cloned_with_ledger=bool(ledger_path))
        txn.commit()
        return table

    def bars(self, after_load: int | None = None) -> DataFrame:
        """Return stored bars with ``load_id``. File statistics let the scan skip earlier loads."""
        return _filter_after_load(after_load, self.read("bars", TABLE_BAR_SCHEMA))

    def traced_bars(self) -> DataFrame:
        """Return all stored bars with their ``load_id`` and source ``file_key``."""
        return self.read("bars", BAR_WITH_FILE_KEY_SCHEMA)

    def bars_between(self, start: date, end: date) -> DataFrame:
        """Return bars in an inclusive date range. Other months are pruned before file listing."""
        parts = self.current().parts("bars", _month_partitions(start, end))
        return self.read_parts(parts, TABLE_BAR_SCHEMA).filter(
            date_range_predicate(start, end)
        )

    def quarantine(self) -> DataFrame:
        """Return the staged rows rejected by loads, unmodified and with a ``reject_reason``."""
        return self.read("quarantine", QUARANTINE_SCHEMA)

    def rolled_back(self) -> DataFrame:
        """Return the bars removed by rollbacks, with the rollback ``reason``."""
        return self.read("rolled_back", f"{BAR_WITH_FILE_KEY_SCHEMA}, reason string")


class FileTable(BaseBarTable):
    """Table of staged files copied unmodified, so rows keep the staged schema.

    Each load writes to its own folders, where files are named using a hash of their file key.
    """

    mode = ADD_FILES_COPY

    @staticmethod
    def copy_name(load_id: Column) -> Column:
        """Build the destination file name from the load ID and a hash of the row's ``file_key``."""
        return F.concat(
            load_id.cast("string"), F.lit("-"), F.sha2("file_key", 256), F.lit(SUFFIX)
        )

    @staticmethod
    def plan_folders(load: "Load", files_df: DataFrame) -> list[str]:
        """Allocate folder names for a load's files, and flag the load if it has many small files."""
        file_count, avg_size = files_df.agg(
            F.count("*"), F.zeroifnull(F.avg("size_bytes"))
        ).first()
        if file_count >= _MANY_FILES and avg_size < _SMALL_FILE_BYTES:
            load.facts[_SMALL_FILE_LOADS_KEY] = [
                *load.facts.get(_SMALL_FILE_LOADS_KEY, []),
                load.load_id,
            ]
        return [
            load.new_folder_name() for _ in range(1 + file_count // _FILES_PER_FOLDER)
        ]

    def bars(self, after_load: int | None = None) -> DataFrame:
        """Return stored bars with their ``load_id`` and source ``file_key``.

        Uses a native Parquet scan, except that ambiguous files and loads with many small files are
        listed and decoded in tasks. The ledger join only runs if ``file_key`` is selected.
        """
        snapshot = self.current()

        def get_parts_after_load(dataset: str) -> list[DataFolder]:
            all_parts = snapshot.parts(dataset)
            return [
                part for part in all_parts if int(part.partition) > (after_load or 0)
            ]

        small_file_loads = set(snapshot.facts.get(_SMALL_FILE_LOADS_KEY, []))
        spark_parts = []
        arrow_parts = get_parts_after_load("ambiguous_files")
        for part in get_parts_after_load("files"):
            (
                arrow_parts if int(part.partition) in small_file_loads else spark_parts
            ).append(part)
        copy_name = F.col("_metadata.file_name").alias("copy_name")
        columns = (F.col(name.upper()).alias(name) for name in BAR_COLUMNS)
        bars_df = self.read_parts(spark_parts, STAGED_BAR_SCHEMA.upper()).select(
            *columns, copy_name
        )
        if arrow_parts:
            bars_df = bars_df.union(self._decode(arrow_parts))
        file_keys_df = (
            _filter_after_load(
                after_load, self.read_parts(snapshot.parts("ledger"), LEDGER_SCHEMA)
            )
            .groupBy(self.copy_name(F.col("load_id")).alias("copy_name"))
            .agg(F.min("file_key").alias("file_key"))
            .hint("rebalance")
        )
        load_id = F.substring_index("copy_name", "-", 1).cast("bigint").alias("load_id")
        return bars_df.join(file_keys_df, "copy_name", "left").select(
            *BAR_COLUMNS, load_id, "file_key"
        )

    def _decode(self, parts: list[DataFolder]) -> DataFrame:
        """Read bars and their ``copy_name`` with Arrow, skipping temp files left by lost tasks."""
        folders = ["/".join(part.path.split("/")[-2:]) for part in parts]
        listing_df = FolderStage(self.spark, self.root).listing_under(folders)
        bars_df = read_files(listing_df.filter(F.col("file_key").endswith(SUFFIX)))
        return bars_df.select(
            *BAR_COLUMNS, F.substring_index("file_key", "/", -1).alias("copy_name")
        )


def open_table(spark: SparkSession, root: str) -> BaseBarTable:
    """Open the table at ``root`` according to its load mode. New tables default to ``BarTable``."""
    mode = VersionedTable(spark, root).current().facts.get("load_mode")
    return FileTable(spark, root) if mode == FileTable.mode else BarTable(spark, root)


class Load(Transaction):
    """A transaction that appends rows under a new load ID and is recorded in the load history."""

    def __init__(self, table: BaseBarTable):
        super().__init__(table)
        self.mode = self.facts["load_mode"] = table.mode
        self.seconds = 0.0
        self._started = time.monotonic()
        self.load_id = self.facts["last_load_id"] = self._last_load_id() + 1

    def _last_load_id(self) -> int:
        """Return the highest load ID in use. Only the first load into a clone scans the data."""
        existing_parts = [
            part for parts in self.base.datasets.values() for part in parts
        ]
        if "last_load_id" in self.facts or not existing_parts:
            return self.facts.get("last_load_id", 0)
        load_ids_df = self.table.read_parts(existing_parts, "load_id bigint")
        return load_ids_df.agg(F.max("load_id")).first()[0] or 0

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("load_id", F.lit(self.load_id).cast("bigint"))

    def add_bars(self, bars: DataFrame, carried_over: DataFrame | None = None) -> None:
        """Append converted bars, plus any ``carried_over`` bars, which keep their original load IDs."""
        if "file_key" not in bars.columns:
            bars = bars.withColumn("file_key", F.lit(None).cast("string"))
        output_df = self._stamped(bars).select(*TABLE_COLUMNS, "file_key")
        if carried_over is not None:
            output_df = output_df.unionByName(carried_over)
        self.append("bars", output_df, MONTHLY_PARTITIONING)

    def add_rejects(self, rejected_df: DataFrame) -> None:
        """Append rejected staged rows and their ``reject_reason`` to the quarantine dataset."""
        row_no = F.col("row_no").cast("bigint").alias("row_no")
        quarantine_df = rejected_df.select(
            "file_key", row_no, *BAR_COLUMNS, "reject_reason"
        )
        self.append("quarantine", self._stamped(quarantine_df))

    def add_file_results(self, results: DataFrame) -> None:
        """Append one row per file to the ledger."""
        self.append("ledger", self._stamped(results))

    def add_unstaged_result(self, source_name: str, bars: DataFrame) -> None:
        """Add a ledger entry for bars with no staged file, so that row counts still reconcile."""
        self.add_file_results(
            bars.agg(
                F.lit(source_name).alias("file_key"),
                F.lit(0).cast("bigint").alias("size_bytes"),
                wall_time_literal(utc_now()).alias("last_modified"),
                F.lit(LOADED).alias("load_status"),
                F.count("*").alias("rows_parsed"),
                F.count("*").alias("rows_loaded"),
            )
        )

    def commit(self, **record: object) -> None:
        """Atomically commit the bars, rejected rows and ledger entries."""
        self.flush()
        self.seconds = time.monotonic() - self._started
        vectorized = self.table.spark.conf.get(
            "spark.sql.parquet.enableVectorizedReader"
        )
        super().commit(
            load_id=self.load_id,
            load_mode=self.mode,
            vectorized=vectorized.lower() == "true",
            loaded_at=utc_now().isoformat(),
            execution_time_seconds=self.seconds,
            success=True,
            **record,
        )
