"""Read a folder of plain-text run logs as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.hot_keys import number_rows
from barmill.workspace import materialize


def read_log_files(
    spark: SparkSession, folder: str, pattern: str = "*.log"
) -> DataFrame:
    """Read log files into ``run_id``, ``line_no`` (1-based) and ``line_text``, one run per file.

    The run ID is parsed from the digits in the file name, so ``ingest_20250913_0600.log`` is run
    202509130600. Names without usable digits fall back to a hash of the path. Files with the same
    run ID are concatenated in path order. Large logs are split across tasks.
    """
    lines_df = spark.read.text(folder, pathGlobFilter=pattern, recursiveFileLookup=True)
    digits = F.regexp_replace("_metadata.file_name", r"%\p{XDigit}{2}|\D", "")
    indexed_df = lines_df.select(
        F.coalesce(digits.try_cast("bigint"), F.xxhash64("_metadata.file_path")).alias(
            "run_id"
        ),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line_text"),
    )
    sort_columns = ["path", "offset", "arrival"]
    numbered_df = number_rows(
        materialize(indexed_df, "log-lines"), sort_columns, within=["run_id"]
    )
    line_no = (F.col("position") + 1).cast("int")
    return numbered_df.select("run_id", line_no.alias("line_no"), "line_text")
