"""Read and write a deployment's dataset directory, where each table is stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barmill.schemas import DATASET_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(rows: DataFrame, data_dir: str, name: str, mode: str = "error") -> None:
    """Cast rows to the declared schema and create the table, or append with ``mode="append"``."""
    schema = StructType.fromDDL(DATASET_SCHEMAS[name])
    typed_df = rows.select(
        *(F.col(field.name).cast(field.dataType) for field in schema)
    )
    typed_df.write.parquet(table_path(data_dir, name), mode)
