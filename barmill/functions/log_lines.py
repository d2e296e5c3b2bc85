"""Format and parse run log lines of the form ``yyyy-MM-dd HH:mm:ss,SSS - LEVEL - message``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the summary counts logged at the end of a run.
TOTAL_LABEL = "Total tickers analyzed: "
SUCCEEDED_LABEL = "Successfully processed: "
FAILED_LABEL = "Failed: "

# Message prefixes for ticker progress, requests, staged files and upload errors.
PROGRESS_LABEL = "Processing ticker "
REQUEST_LABEL = "Requesting "
STAGED_LABEL = "Staged "
UPLOAD_ERROR_LABEL = "Upload error "

KEY_PATTERN = r"(?<=apikey=)[A-Za-z0-9_]+"
KEY_MASK = "***"

_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_SEPARATOR = " - "


def mask_api_keys(text: Column) -> Column:
    """Mask the value of every ``apikey=`` parameter in the text."""
    masked = F.regexp_replace(text, KEY_PATTERN, KEY_MASK)
    return F.when(text.contains("apikey="), masked).otherwise(text)


def format_log_line(timestamp: Column, level: Column, message: Column) -> Column:
    """Build a log line in the standard format, with API keys masked."""
    padded = F.concat(timestamp.cast("string"), F.lit(".000"))
    millis = F.rpad(F.split_part(padded, F.lit("."), F.lit(2)), 3, "0")
    timestamp_text = F.concat_ws(",", F.substring_index(padded, ".", 1), millis)
    return F.concat_ws(_SEPARATOR, timestamp_text, level, mask_api_keys(message))


def parse_log_level(line: Column) -> Column:
    """Extract the log level; empty if the line is not in the standard format."""
    prefix_pattern = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]+) - "
    return F.regexp_extract(line, prefix_pattern, 1)


def parse_log_time(line: Column, level: Column) -> Column:
    """Parse a line's timestamp; null if ``level`` is empty or the timestamp is invalid."""
    timestamp_text = F.replace(
        F.substring(line, 1, _TIME_LENGTH), F.lit(","), F.lit(".")
    )
    return F.when(level != "", timestamp_text.try_cast("timestamp_ntz"))


def parse_log_message(line: Column, level: Column) -> Column:
    """Extract the message that follows the level in a standard-format line."""
    return F.substr(line, F.length(level) + (_TIME_LENGTH + 2 * len(_SEPARATOR) + 1))


def last_number_after(line: Column, label: str) -> Column:
    """Return the last integer in a line that directly follows ``label``, or null."""
    numbers = F.regexp_extract_all(line, F.lit(rf"\Q{label}\E(\d+)"), 1)
    return F.when(
        line.contains(label), F.try_element_at(numbers, F.lit(-1)).try_cast("bigint")
    )


def parse_progress(text: Column, pattern: str) -> Column:
    """Parse a progress message into a struct of ``ticker_no``, ``ticker_total`` and ``ticker``.

    The fields come from the three capture groups of ``pattern``. Other messages yield null.
    """
    number, total, ticker = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3)
    )
    return F.when(
        text.contains(PROGRESS_LABEL) & text.rlike(pattern),
        F.struct(
            number.try_cast("int").alias("ticker_no"),
            total.try_cast("int").alias("ticker_total"),
            ticker.alias("ticker"),
        ),
    )
