"""The staging area for bar files, backed by a folder, a blob table or already decoded tables."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import Any, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barmill.hot_keys import skew_filter_join
from barmill.schemas import FILE_VERSION_COLUMNS, FILE_LISTING_SCHEMA
from barmill.sources.filesystem import list_folder, qualify_uri, get_file_version
from barmill.sources.parquet_files import ScanResult, scan_files
from barmill.workspace import materialize, materialize_if_large, repartition_files

_ENTRIES_PER_BATCH = 10_000
_LISTING_ENTRY_SCHEMA = pa.schema(
    [
        ("file_key", pa.string()),
        ("size_bytes", pa.int64()),
        ("last_modified", pa.timestamp("us")),
        ("is_folder", pa.bool_()),
    ]
)


class Stage(Protocol):
    """The staging area interface used by load and validation jobs."""

    def listing(self) -> DataFrame:
        """List all objects, with at least ``file_key``, ``size_bytes`` and ``last_modified``."""

    def scan(self, files_df: DataFrame) -> ScanResult:
        """Read the bars from the given subset of the file listing."""


def _iter_entries(root: str, prefix: str) -> Iterator[dict[str, Any]]:
    for name, entry in list_folder(f"{root}/{prefix}".rstrip("/")):
        if entry.is_file:
            yield {
                "file_key": prefix + name,
                **get_file_version(entry),
                "is_folder": False,
            }
        elif entry.type == fs.FileType.Directory:
            yield {"file_key": f"{prefix}{name}/", "is_folder": True}


def _list_folders(folders_df: DataFrame, root: str) -> DataFrame:
    def list_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = (
            prefix for batch in batches for prefix in batch["file_key"].to_pylist()
        )
        entries = (
            entry for prefix in prefixes for entry in _iter_entries(root, prefix)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTING_ENTRY_SCHEMA)

    return folders_df.select("file_key").mapInArrow(
        list_prefixes, f"{FILE_LISTING_SCHEMA}, is_folder boolean"
    )


class FolderStage:
    """A stage backed by a folder tree on a file system or object store shared by all executors.

    A single folder can only be listed sequentially. If one folder contains a very large number of
    objects, pass the store's ``inventory`` table to use in place of the listing.
    """

    def __init__(
        self, spark: SparkSession, root: str, inventory: DataFrame | None = None
    ):
        self.spark = spark
        self.root = qualify_uri(spark, root)
        self.inventory = inventory

    def listing(self) -> DataFrame:
        """List the current objects with their ``file_path``, including empty and hidden files."""
        return self._with_paths(
            self._walk([""]) if self.inventory is None else self.inventory
        )

    def listing_under(self, folders: Sequence[str]) -> DataFrame:
        """List the objects under the given subfolders of the root in parallel."""
        return self._with_paths(self._walk([f"{folder}/" for folder in folders]))

    def _with_paths(self, files_df: DataFrame) -> DataFrame:
        path = F.concat(F.lit(f"{self.root}/"), "file_key")
        return files_df.select(*FILE_VERSION_COLUMNS, path.alias("file_path"))

    def _walk(self, prefixes: list[str]) -> DataFrame:
        """List files breadth-first, distributing each level's folders across tasks.

        Each level is materialized so that all consumers of the listing see the same objects.
        """
        num_tasks = min(len(prefixes), self.spark.sparkContext.defaultParallelism)
        prefix = F.lit(prefixes)[F.col("id")].alias("file_key")
        folders_df = self.spark.range(len(prefixes), numPartitions=num_tasks).select(
            prefix
        )
        level_dfs = []
        while True:
            observation = Observation()
            entries_df = _list_folders(folders_df, self.root)
            observed_df = entries_df.observe(
                observation, F.count_if("is_folder").alias("folders")
            )
            level_dfs.append(materialize(observed_df, "listing"))
            if not observation.get["folders"]:
                return reduce(DataFrame.union, level_dfs).filter(~F.col("is_folder"))
            folders_df = repartition_files(level_dfs[-1].filter("is_folder"))

    def scan(self, files_df: DataFrame) -> ScanResult:
        """Decode the files, matching column names case-sensitively."""
        return scan_files(files_df)


class BlobStage:
    """A stage backed by a table of ``file_key``, ``last_modified`` and ``file_bytes``."""

    def __init__(self, blobs_df: DataFrame):
        self.blobs = blobs_df

    def listing(self) -> DataFrame:
        """List the objects, including their ``file_bytes``."""
        return self.blobs.withColumn(
            "size_bytes", F.octet_length("file_bytes").cast("bigint")
        )

    def scan(self, files_df: DataFrame) -> ScanResult:
        """Decode the files, matching column names case-sensitively."""
        return scan_files(files_df)


class DecodedStage:
    """A stage backed by two tables: a file inventory and the decoded rows of its readable files."""

    def __init__(self, inventory_df: DataFrame, rows: DataFrame):
        self.objects = inventory_df
        self.rows = rows

    def listing(self) -> DataFrame:
        """Return the file inventory."""
        return self.objects

    def scan(self, files_df: DataFrame) -> ScanResult:
        """Return the rows of the given files. Undecodable files yield no rows and no errors."""
        rows = skew_filter_join(self.rows, files_df, "file_key")
        empty_errors_df = files_df.select("file_key", F.lit("").alias("error")).filter(
            F.lit(False)
        )
        return ScanResult(materialize_if_large(rows, "taken-rows"), empty_errors_df)
