"""Partitioning and naming schemes for staged bar files."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barmill.functions import file_names
from barmill.functions.times import bar_day
from barmill.operators.conversion import cast_to_staged_types
from barmill.schemas import BAR_COLUMNS, VALUE_COLUMNS
from barmill.workspace import estimate_task_count


@dataclass(frozen=True)
class FileLayout:
    """A layout with one file per ticker and ``period`` (``month``, ``year`` or None for all bars).

    ``name`` builds the file key from the ticker and the file's first and last dates. If ``gapless``
    is set, a single task writes all of a ticker's files in chronological order.
    """

    period: str | None
    name: Callable[[Column, Column, Column], Column]
    gapless: bool = False

    def period_start(self) -> Column:
        """Return the start date of the period containing each bar."""
        return (
            F.trunc(bar_day(), self.period) if self.period else F.lit(None).cast("date")
        )


MONTHLY = FileLayout(
    "month", lambda ticker, first_date, _: file_names.monthly_name(ticker, first_date)
)
NESTED_MONTHLY = FileLayout(
    "month",
    lambda ticker, first_date, _: file_names.monthly_name(
        ticker, first_date, nested=True
    ),
)
YEARLY = FileLayout(
    "year", lambda ticker, first_date, _: file_names.yearly_name(ticker, first_date)
)
# Files are named by date range so a later increment in the same month does not overwrite them.
# Writes must be gapless because a missing month would never be refetched once a later one exists.
DATE_RANGED = FileLayout("month", file_names.date_ranged_name, gapless=True)


def per_ticker(start: date, end: date) -> FileLayout:
    """Return a layout with one file per ticker, named after the backfill's year range."""
    return FileLayout(
        None, lambda ticker, *_: file_names.whole_period_name(ticker, start, end)
    )


def partition_by_file(
    bars: DataFrame, layout: FileLayout, by_ticker: bool = False
) -> DataFrame:
    """Add ``file_key`` and colocate each file's rows in one partition, sorted by ascending date.

    The naming window and the writer share one shuffle and one sort. Set ``by_ticker`` to skip the
    shuffle when the input is already partitioned by ticker.
    """
    sort_cols = ["ohlc_date", "ohlc_timestamp", *VALUE_COLUMNS]
    file_window = (
        Window.partitionBy("ticker", "period_start")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ticker = F.col("ticker")
    file_key = layout.name(
        ticker, F.min(bar_day()).over(file_window), F.max(bar_day()).over(file_window)
    )
    partition_cols = ["ticker"] if layout.gapless else ["ticker", "period_start"]
    staged = cast_to_staged_types(bars.select(*BAR_COLUMNS))
    staged = staged.withColumn("period_start", layout.period_start())
    if not by_ticker:
        staged = staged.repartition(estimate_task_count(bars), *partition_cols)
    file_cols = {
        "file_key": file_key,
        "file_ticker": ticker,
        "file_rows": F.count("*").over(file_window),
    }
    return staged.withColumns(file_cols).sortWithinPartitions(
        "ticker", "period_start", *sort_cols
    )


def summarize_planned_files(bars: DataFrame, layout: FileLayout) -> DataFrame:
    """Summarize the files a layout would produce, without writing them."""
    file_stats = bars.groupBy(
        "ticker", layout.period_start().alias("period_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min(bar_day()).alias("first_date"),
        F.max(bar_day()).alias("last_date"),
    )
    file_name = layout.name(F.col("ticker"), F.col("first_date"), F.col("last_date"))
    return file_stats.withColumn("file_name", file_name)
