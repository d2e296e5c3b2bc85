"""File stream sources for stage folders and dataset tables, always with an explicit schema."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from barmill.functions.file_names import SUFFIX
from barmill.functions.times import epoch_to_timestamp
from barmill.schemas import DATASET_SCHEMAS
from barmill.sources.datasets import table_path
from barmill.sources.filesystem import qualify_uri

# Micro-batch size limit when no file count is given. It bounds the work lost in a crash.
BYTES_PER_BATCH = 8 * 1024**3

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table in a dataset folder as a file stream."""
    # A file stream requires a folder or a glob. Using a glob also supports single-file tables.
    parent_dir, _, basename = table_path(data_dir, name).rpartition("/")
    return _build_stream_reader(spark, DATASET_SCHEMAS[name], files_per_batch).parquet(
        f"{parent_dir}/{{{basename}}}"
    )


def read_listing_stream(
    spark: SparkSession, stage: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the key, size and modification time of new staged files without opening them.

    Spark's file source ignores files that are overwritten in place, are empty or start with an
    underscore. Date-ranged files are never overwritten; a bulk load picks up the others.
    """
    root = qualify_uri(spark, stage)
    files_df = _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).load(
        root, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    root_depth = len(re.findall("[^/]+", root))
    return files_df.select(
        F.regexp_replace("path", rf"\A([^/]+/+){{{root_depth}}}", "").alias("file_key"),
        F.col("length").alias("size_bytes"),
        epoch_to_timestamp(F.unix_millis("modificationTime")).alias("last_modified"),
    )
