"""Default date and time parameters for the queries."""

from datetime import date, datetime

RUN_DATE = date(2025, 9, 13)
NOW = datetime(2025, 9, 13, 20)
LAST_TRADING_DAY = date(2025, 9, 12)
PREVIOUS_LOAD_TIME = datetime(2025, 9, 6)
AUDIT_TIME = datetime(2025, 8, 16)
STREAM_START = datetime(2025, 8, 16)
LAST_FULL_MONTH = date(2025, 8, 1)
FIRST_TEST_MONTH = date(2025, 3, 1)

# Backfill date ranges as (start, end), both inclusive.
Period = tuple[date, date]
MONTHLY_BACKFILL: Period = date(2024, 1, 1), date(2025, 7, 31)
ONE_YEAR_BACKFILL: Period = date(2024, 1, 1), date(2024, 12, 31)
TWO_YEAR_BACKFILL: Period = date(2023, 8, 1), date(2025, 8, 29)
