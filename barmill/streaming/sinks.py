"""Exactly-once streaming sinks for versioned tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame

from barmill.sources.versioned import Transaction, PartitionSpec, VersionedTable


def write_available_batches(
    stream_df: DataFrame,
    table: VersionedTable,
    stream_name: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    begin: Callable[[VersionedTable], Transaction] = Transaction,
    output_mode: str = "append",
) -> None:
    """Write all available data to the table, one transaction per micro-batch, then stop.

    The batch ID is committed atomically with the batch's rows, so a batch that Spark replays after
    a crash is detected and skipped. The checkpoint is stored under the table root, by stream name.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs and gets a new query ID, so track progress per query ID.
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_key = f"last_batch/{stream_name}/{query_id}"
        txn = begin(table)
        if txn.facts.get(last_batch_key, -1) >= batch_id:
            # Spark commits streaming state only if the batch is computed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(batch_df, txn)
        txn.facts[last_batch_key] = batch_id
        txn.commit()

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{table.root}/streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class MergeOnReadTable(VersionedTable, ABC):
    """A table with one row per key that supports upserts without rewriting existing data.

    Each batch is reduced to one row per key and appended. Readers merge the appended rows, and
    periodic calls to :meth:`compact` persist the merged result.
    """

    schema: str
    partitioning: PartitionSpec

    @abstractmethod
    def fold(self, df: DataFrame) -> DataFrame:
        """Merge rows into one per key. The input may include previously merged rows."""

    def rows(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self.fold(self.read("rows", self.schema))

    def upsert(self, updates_df: DataFrame, txn: Transaction) -> None:
        """Upsert a batch of rows as part of the given transaction."""
        txn.append("rows", self.fold(updates_df))

    def compact(self) -> None:
        """Merge the appended batches into the affected partitions."""
        txn = Transaction(self)
        if uncompacted_folders := txn.base.parts("rows", partitions=()):
            affected_partitions = self.partitioning.partitions_of(
                self.read_parts(uncompacted_folders, self.schema)
            )
            existing_df = self.read_parts(
                txn.retire("rows", affected_partitions), self.schema
            )
            txn.append("rows", self.fold(existing_df), self.partitioning)
            txn.commit()
