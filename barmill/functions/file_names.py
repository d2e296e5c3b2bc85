"""Build and parse staged file names, which encode a ticker and a period."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from barmill.functions.times import month_key, year_key

SUFFIX = ".parquet"


def _file_name(ticker: Column, *period_parts: Column) -> Column:
    return F.concat(F.concat_ws("_", ticker, *period_parts), F.lit(SUFFIX))


def monthly_name(ticker: Column, day: Column, nested: bool = False) -> Column:
    """Build ``TICKER_YYYY_MM.parquet``, prefixed with ``TICKER/`` if ``nested``."""
    name = _file_name(ticker, F.translate(month_key(day), "-", "_"))
    return F.concat(ticker, F.lit("/"), name) if nested else name


def yearly_name(ticker: Column, day: Column) -> Column:
    """Build ``TICKER_YYYY.parquet``."""
    return _file_name(ticker, year_key(day))


def whole_period_name(ticker: Column, start: date, end: date) -> Column:
    """Build ``TICKER_YYYY_YYYY.parquet`` from the first and last year of a backfill."""
    return _file_name(ticker, year_key(F.lit(start)), year_key(F.lit(end)))


def date_ranged_name(ticker: Column, first_day: Column, last_day: Column) -> Column:
    """Build ``TICKER_YYYY-MM-DD_YYYY-MM-DD.parquet``."""
    return _file_name(ticker, first_day.cast("string"), last_day.cast("string"))


def parse_date_range_name(key: Column) -> list[Column]:
    """Parse ``ticker``, ``first_day`` and ``last_day`` from a date-ranged file name.

    The dates are null for names in any other format.
    """
    pattern = rf"(?s)\A(.*)_(\d{{4}}-\d\d-\d\d)_(\d{{4}}-\d\d-\d\d)\Q{SUFFIX}\E\z"
    ticker, first, last = (F.regexp_extract(key, pattern, group) for group in (1, 2, 3))
    date_cols = first.try_cast("date").alias("first_day"), last.try_cast("date").alias(
        "last_day"
    )
    return [ticker.alias("ticker"), *date_cols]


def base_name(key: Column) -> Column:
    """Return the last path segment of an object key."""
    return F.substring_index(key, "/", -1)


def is_parquet(key: Column) -> Column:
    """Check whether a key ends with ``.parquet`` (case-sensitive)."""
    return key.endswith(SUFFIX)


def ticker_from_key(key: Column) -> Column:
    """Return the text before the first underscore in a Parquet file's base name, or null."""
    name = base_name(key)
    return F.when(is_parquet(key) & name.contains("_"), F.substring_index(name, "_", 1))


def extract_period_text(key: Column) -> Column:
    """Extract the text between the ticker and the suffix; empty if the name does not match."""
    return F.regexp_extract(base_name(key), r"(?s)\A[^_]*_(.*)\.parquet\z", 1)


def parse_period(text: Column) -> Column:
    """Parse a period string into a struct of ``layout``, ``period_start`` and ``period_end``.

    The struct is null for an unrecognized format, and a date field is null if the date is invalid.
    """
    first_part = F.substring_index(text, "_", 1)
    last_part = F.substring_index(text, "_", -1)

    def parse_date(*parts: Column) -> Column:
        return F.when(
            ~parts[0].startswith("0000"), F.concat_ws("-", *parts).try_cast("date")
        )

    def build_period(layout: str, start: Column, end: Column) -> Column:
        return F.struct(
            F.lit(layout).alias("layout"),
            start.alias("period_start"),
            end.alias("period_end"),
        )

    month = parse_date(first_part, last_part, F.lit("01"))
    year_bounds = parse_date(first_part, F.lit("01-01")), parse_date(
        last_part, F.lit("12-31")
    )
    return (
        F.when(
            text.rlike(r"\A\d{4}-\d\d-\d\d_\d{4}-\d\d-\d\d\z"),
            build_period("date_ranged", parse_date(first_part), parse_date(last_part)),
        )
        .when(
            text.rlike(r"\A\d{4}_\d\d\z"),
            build_period("monthly", month, F.last_day(month)),
        )
        .when(text.rlike(r"\A\d{4}\z"), build_period("yearly", *year_bounds))
        .when(text.rlike(r"\A\d{4}_\d{4}\z"), build_period("per_ticker", *year_bounds))
    )


def period_matches_month(key: Column, day: date) -> Column:
    """Check whether a key's base name contains ``_YYYY-MM`` or ``_YYYY_MM`` for ``day``."""
    name = base_name(key)
    return name.contains(f"_{day:%Y-%m}") | name.contains(f"_{day:%Y_%m}")


def contains_year_and_month(key: Column, day: date) -> Column:
    """Check whether the year and the two-digit month of ``day`` each occur anywhere in a key.

    This is looser than :func:`period_matches_month`: for February 2025, every key containing
    ``2025`` matches.
    """
    return key.contains(f"{day:%Y}") & key.contains(f"{day:%m}")
