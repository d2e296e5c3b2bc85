"""Trading dates, period keys and durations. All timestamps are timezone-naive UTC."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/New_York"
LOOKBACK_DAYS = 730

# Range of epoch milliseconds that falls within the years 1 to 9999 in every time zone.
EARLIEST_EPOCH_MS = -62_135_510_400_000
LATEST_EPOCH_MS = 253_402_214_400_000

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400
_SUNDAY = 6


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def exchange_today() -> date:
    """Return the current date in the exchange's time zone.

    In time zones further east, the local date can roll over before the market closes.
    """
    return datetime.now(ZoneInfo(EXCHANGE_ZONE)).date()


def wall_time_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. A naive datetime is assumed to be UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def _valid_epoch_ms_or_null(epoch_ms: Column) -> Column:
    return F.when(epoch_ms.between(EARLIEST_EPOCH_MS, LATEST_EPOCH_MS), epoch_ms)


def epoch_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a naive UTC timestamp; null if out of range."""
    return F.timestamp_add(
        "MILLISECOND", _valid_epoch_ms_or_null(epoch_ms), wall_time_literal(_EPOCH)
    )


def elapsed(unit: str, start: Column, end: Column) -> Column:
    """Return the number of whole units, such as ``minutes``, between two timestamps.

    Uses subtraction because Spark's ``timestampdiff`` applies the session time zone, which shifts
    timestamps that fall in a daylight saving time gap.
    """
    unit_interval = F.expr(
        f"INTERVAL '{timedelta(**{unit: 1}).total_seconds():f}' SECOND"
    )
    return F.call_function("div", end - start, unit_interval)


def since_epoch(unit: str, timestamp: Column) -> Column:
    """Return the number of whole units from the Unix epoch to a timestamp."""
    return elapsed(unit, wall_time_literal(_EPOCH), timestamp)


def trading_date(epoch_ms: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert epoch milliseconds to the exchange's local date, observing daylight saving time."""
    local_ts = F.from_utc_timestamp(
        F.timestamp_millis(_valid_epoch_ms_or_null(epoch_ms)), zone
    )
    # Counting epoch days avoids a cast to date, which would apply the session time zone.
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_ts) / _SECONDS_PER_DAY).cast("int")
    )


def bar_day() -> Column:
    """Return the ``ohlc_date`` column cast to a date."""
    return F.col("ohlc_date").cast("date")


def month_key(day: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def year_key(day: Column) -> Column:
    """Format a date as ``YYYY``."""
    return F.substring_index(day.cast("string"), "-", 1)


def fetch_end_date(run_date: Column) -> Column:
    """Return the last date to fetch: Friday for a weekend run, otherwise the previous day."""
    return F.date_sub(run_date, F.when(F.weekday(run_date) == _SUNDAY, 2).otherwise(1))


def backfill_start(run_date: Column, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return the first date to fetch for a ticker with no history."""
    return F.date_sub(run_date, lookback_days)


def format_duration(start: Column, end: Column) -> Column:
    """Format the elapsed time as ``HH:MM:SS``; null if ``end`` is null or before ``start``."""
    seconds = elapsed("seconds", start, end)
    parts = F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60
    return F.when(end >= start, F.format_string("%02d:%02d:%02d", *parts))


def rough_duration(seconds: Column) -> Column:
    """Format seconds as ``Xh Ym``, or as ``Ym`` if under an hour."""
    hours = F.floor(seconds / 3600)
    minutes = F.floor(seconds / 60) % 60
    return F.when(hours > 0, F.format_string("%dh %dm", hours, minutes)).otherwise(
        F.format_string("%dm", minutes)
    )
