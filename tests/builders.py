"""Builders and helpers for small test inputs. Tickers and prices are synthetic."""

import io
import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barmill.schemas import DATASET_SCHEMAS, PRICE_COLUMNS, STAGED_FILE_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(12,4)": pa.decimal128(12, 4),
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named dataset table's schema. Missing columns are null."""
    fields = (field.split() for field in DATASET_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows).to_pylist(), DATASET_SCHEMAS[table_name]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final AQE plan if the DataFrame has been collected."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return n_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_api_bar(
    bar_date: str, close: float | None = 10.0, **overrides: object
) -> dict:
    midnight = parse_timestamp(bar_date).replace(tzinfo=ZoneInfo("America/New_York"))
    bar = {
        "t": int(midnight.timestamp() * 1000),
        "o": 10,
        "h": 99,
        "l": 1,
        "c": close,
        "v": 100,
    }
    return {**bar, **overrides}


def make_response(
    index: int, ticker: str, date_range: str, bars: list[dict], **overrides: object
) -> dict:
    """Build a successful API response. ``date_range`` is the requested range as ``START END``."""
    start, end = map(day, date_range.split())
    return {
        "response_id": index,
        "run_id": 1,
        "ticker": ticker,
        "start_date": start,
        "end_date": end,
        "requested_at": datetime(2025, 9, 13, 14) + timedelta(seconds=13 * index),
        "http_status": 200,
        "body": json.dumps({"status": "OK", "results": bars}),
        **overrides,
    }


def make_staged_bar(
    ticker: str | None, bar_date: str, close: float | None = 10.0, **overrides: object
) -> dict:
    return {
        "ticker": ticker,
        "ohlc_date": parse_timestamp(bar_date),
        **dict(zip(PRICE_COLUMNS, (10.0, 99.0, 1.0, close))),
        "trading_volume": 100.0,
        "ohlc_timestamp": parse_timestamp(bar_date) + timedelta(hours=4),
        **overrides,
    }


def make_stored_bar(
    ticker: str, bar_date: str, close: float = 10, load_id: int = 1, **overrides: float
) -> dict:
    bar = {
        **make_staged_bar(ticker, bar_date, close),
        "trading_volume": 100,
        "load_id": load_id,
        **overrides,
    }
    return {**bar, **{name: Decimal(f"{bar[name]:.4f}") for name in PRICE_COLUMNS}}


def make_staged_table(bars: Iterable[dict]) -> pa.Table:
    rows = [{name.upper(): value for name, value in bar.items()} for bar in bars]
    return pa.Table.from_pylist(rows, STAGED_FILE_SCHEMA)


def to_parquet_bytes(table: pa.Table, **options: object) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def write_test_file(
    base_dir: Path, key: str, content: bytes | pa.Table | list[dict]
) -> Path:
    """Write raw bytes, an Arrow table or a list of staged bars to ``base_dir / key``."""
    if isinstance(content, list):
        content = make_staged_table(content)
    if isinstance(content, pa.Table):
        content = to_parquet_bytes(content)
    path = base_dir / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return path


def list_relative_files(base_dir: Path) -> list[str]:
    return sorted(
        str(path.relative_to(base_dir))
        for path in base_dir.rglob("*")
        if path.is_file()
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
