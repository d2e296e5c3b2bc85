"""Versioned Parquet tables with atomic commits.

A transaction writes only to new folders, then commits a small numbered JSON manifest that lists the
active folders. Readers use the latest manifest, so they never see uncommitted data, and a failed
job leaves the previous version intact. Nothing is overwritten or deleted. Each table supports only
one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.sources.filesystem import (
    exists,
    list_folder,
    qualify_uri,
    read_json,
    write_json,
)
from barmill.workspace import run_concurrently

# The version number that a folder was written for, followed by a random suffix.
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]{32}")

_log = logging.getLogger(__name__)


class DataFolder(NamedTuple):
    """A folder of Parquet files. If ``partition`` is None, it may hold rows of any partition."""

    path: str
    partition: str | None = None


@dataclass(frozen=True)
class TableSnapshot:
    """One table version: each dataset's folders, plus metadata for later transactions."""

    number: int = 0
    datasets: dict[str, list[DataFolder]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def parts(
        self, dataset: str, partitions: Collection[str] | None = None
    ) -> list[DataFolder]:
        """Return a dataset's folders, optionally pruned to those that may hold ``partitions``."""
        return [
            folder
            for folder in self.datasets.get(dataset, [])
            if partitions is None
            or folder.partition is None
            or folder.partition in partitions
        ]


class ConcurrentModificationError(RuntimeError):
    """Raised when another job committed to the table first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class PartitionSpec:
    """A dataset's partition columns and the sort order within its files.

    ``columns`` maps each partition column name to a low-cardinality integer SQL expression.
    """

    columns: Mapping[str, str]
    order: Sequence[str]

    def add_columns(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to the rows."""
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in self.columns.items()}
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows so that output files are evenly sized despite partition skew."""
        rebalanced_df = self.add_columns(rows).hint("rebalance", *self.columns)
        return rebalanced_df.sortWithinPartitions(*self.columns, *self.order)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows belong to."""
        path_segments = (F.concat(F.lit(f"{name}="), name) for name in self.columns)
        partition_values_df = self.add_columns(rows).select(*self.columns).distinct()
        return {
            row[0]
            for row in partition_values_df.select(
                F.concat_ws("/", *path_segments)
            ).collect()
        }


class VersionedTable:
    """A root folder of named datasets versioned together, such as rows, ledger and quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_uri(spark, root)
        self.versions_folder = f"{self.root}/versions"

    def version_file(self, version: int) -> str:
        """Return the path of a version's manifest file."""
        return f"{self.versions_folder}/{version:012d}.json"

    def current(self) -> TableSnapshot:
        """Return the latest snapshot, or an empty one if the table has no commits."""
        manifest_names = [
            name
            for name, _ in list_folder(self.versions_folder)
            if name.endswith(".json")
        ]
        if not manifest_names:
            return TableSnapshot()
        manifest = read_json(f"{self.versions_folder}/{max(manifest_names)}")
        datasets = {
            name: [DataFolder(*folder) for folder in folders]
            for name, folders in manifest["datasets"].items()
        }
        return TableSnapshot(manifest["number"], datasets, manifest["facts"])

    def read_parts(self, folders: Iterable[DataFolder], schema: str) -> DataFrame:
        """Read the given folders in a single scan."""
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(folder.path for folder in folders))

    def read(self, dataset: str, schema: str) -> DataFrame:
        """Read a dataset from the current snapshot. Later commits do not affect the result."""
        return self.read_parts(self.current().parts(dataset), schema)

    def obsolete_folders(self) -> list[str]:
        """Return unreferenced folders left by earlier versions or aborted transactions.

        They are safe to delete once no reader is using an earlier version.
        """
        snapshot = self.current()
        obsolete_paths = []
        for dataset, folders in snapshot.datasets.items():
            active_paths = {
                folder.path.removesuffix(f"/{folder.partition}") for folder in folders
            }
            for name, _ in list_folder(f"{self.root}/{dataset}"):
                path = f"{self.root}/{dataset}/{name}"
                version_match = _FOLDER_NAME_PATTERN.fullmatch(name)
                if (
                    version_match
                    and int(version_match[1]) <= snapshot.number
                    and path not in active_paths
                ):
                    obsolete_paths.append(path)
        return sorted(obsolete_paths)


class Transaction:
    """Pending changes to a table, visible to readers only after :meth:`commit`."""

    def __init__(self, table: VersionedTable):
        self.table = table
        self.base = table.current()
        self.facts = dict(self.base.facts)
        self._datasets = {
            name: list(folders) for name, folders in self.base.datasets.items()
        }
        self._queued: list[tuple[str, Callable[[], list[DataFolder]]]] = []

    def new_folder_name(self) -> str:
        """Generate a unique folder name for this transaction, to use directly under a dataset."""
        return f"{self.base.number + 1:06d}-{uuid.uuid4().hex}"

    def new_folder(self, dataset: str) -> str:
        """Return a unique output path for this transaction under the given dataset."""
        return f"{self.table.root}/{dataset}/{self.new_folder_name()}"

    def write(
        self, dataset: str, rows: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> list[DataFolder]:
        """Write rows immediately, without adding them to the table."""
        output_path = self.new_folder(dataset)
        if partition_spec is None:
            rows.write.parquet(output_path)
            return [DataFolder(output_path)]
        partition_spec.arrange(rows).write.parquet(
            output_path, partitionBy=list(partition_spec.columns)
        )
        partitions = sorted(
            name
            for name, entry in list_folder(output_path, recursive=True)
            if not entry.is_file
            and name.count("=") == len(partition_spec.columns) == name.count("/") + 1
        )
        return [
            DataFolder(f"{output_path}/{partition}", partition)
            for partition in partitions
        ]

    def attach(self, dataset: str, folders: Iterable[DataFolder]) -> None:
        """Add already written folders to a dataset."""
        self._datasets.setdefault(dataset, []).extend(folders)

    def append(
        self, dataset: str, rows: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> None:
        """Queue rows to append to a dataset. Queued appends are written concurrently on commit."""
        self._queued.append(
            (dataset, partial(self.write, dataset, rows, partition_spec))
        )

    def retire(
        self, dataset: str, partitions: Collection[str] | None = None
    ) -> list[DataFolder]:
        """Logically delete a dataset's existing folders, or those that may hold ``partitions``.

        Returns the removed folders so that the caller can re-append any rows it wants to keep.
        """
        removed_folders = self.base.parts(dataset, partitions)
        removed_paths = {folder.path for folder in removed_folders}
        current_folders = self._datasets.get(dataset, [])
        self._datasets[dataset] = [
            folder for folder in current_folders if folder.path not in removed_paths
        ]
        return removed_folders

    def flush(self) -> None:
        """Write all queued appends."""
        pending_writes, self._queued = self._queued, []
        written_folders = run_concurrently(
            self.table.spark, [write for _, write in pending_writes]
        )
        for (dataset, _), folders in zip(pending_writes, written_folders):
            self.attach(dataset, folders)

    def commit(self, **record: Any) -> None:
        """Commit the transaction. ``record`` is commit metadata, stored with this version only."""
        self.flush()
        snapshot = TableSnapshot(self.base.number + 1, self._datasets, self.facts)
        manifest_path = self.table.version_file(snapshot.number)
        if exists(manifest_path):
            raise ConcurrentModificationError(
                f"{self.table.root} already has version {snapshot.number}."
            )
        write_json(manifest_path, {**asdict(snapshot), "record": record})
        _log.info(
            "Published version %d of %s %s", snapshot.number, self.table.root, record
        )
