"""Helpers for shared scratch storage and task sizing.

Intermediate results are written under ``spark.checkpoint.dir``, so they survive executor loss.
This module never deletes them: configure a lifecycle policy to expire files in that folder.
"""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barmill.functions.times import utc_now
from barmill.sources.filesystem import qualify_uri

Result = TypeVar("Result")

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024
_MAX_RECOMPUTE_BYTES = 256 * 1024 * 1024
_ROW_BYTES_PER_TASK = 4 * 1024 * 1024
# About 1,000 rows of a file listing.
_LISTING_BYTES_PER_TASK = 32 * 1024


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return qualify_uri(spark, root)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{_get_scratch_root(spark)}/barmill/{label}-{uuid.uuid4().hex}"


def new_run_folder(spark: SparkSession, reports_dir: str, job_name: str) -> str:
    """Return a unique folder path for one run's reports. A job's paths sort by start time."""
    return f"{qualify_uri(spark, reports_dir)}/{job_name}-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage so it is computed once and has known size statistics."""
    return save(df, new_scratch_path(df.sparkSession, label))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It is very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a deterministic DataFrame for reuse, unless it is small enough to recompute."""
    return (
        materialize(df, label) if estimate_size_bytes(df) > _MAX_RECOMPUTE_BYTES else df
    )


def estimate_task_count(
    df: DataFrame, bytes_per_task: int = _ROW_BYTES_PER_TASK
) -> int:
    """Choose a task count for work that is expensive for its size, which Spark would over-coalesce.

    Uses at least one task per core. Larger inputs get more, up to ``spark.sql.shuffle.partitions``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions <= num_cores:
        return num_cores
    return max(
        num_cores, min(shuffle_partitions, estimate_size_bytes(df) // bytes_per_task)
    )


def repartition_files(files_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Repartition a file listing by ``file_key`` and any extra keys to parallelize file I/O."""
    return files_df.repartition(
        estimate_task_count(files_df, _LISTING_BYTES_PER_TASK), "file_key", *extra_keys
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive per row but too small for Spark to split across cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
