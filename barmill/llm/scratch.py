"""Scratch storage for intermediate tables that are about as large as the corpus."""

from pyspark.sql import DataFrame, SparkSession

from barmill.workspace import new_scratch_path

# Rows are wide and rarely repeat. Small Parquet pages let pushed-down filters skip most of a file.
_WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 1024 * 1024),
    "parquet.page.row.count.limit": "1000",
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_wide(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame of wide rows to shared scratch storage and read it back."""
    return _write(df, new_scratch_path(df.sparkSession, label))


class ScratchTables:
    """Tracks a multi-step job's intermediate tables so that disk space can be freed as it runs."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._written: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise ``df`` in a new scratch directory and clean up its shuffle files at once."""
        conf = self._spark.conf
        path = new_scratch_path(self._spark, label)
        previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            stored_df = _write(df, path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        self._written[stored_df] = path
        return stored_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete the directories of tables returned by ``store``. They must not be read again."""
        sc = self._spark.sparkContext
        for stored_df in tables:
            path = sc._jvm.org.apache.hadoop.fs.Path(self._written.pop(stored_df))
            path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
