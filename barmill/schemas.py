"""Schemas for bars in API responses, staged files and the target table, and for supporting tables.

DataFrames use lower-case column names throughout. Only staged files use upper-case names.
"""

import pyarrow as pa

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
VALUE_COLUMNS = (*PRICE_COLUMNS, "trading_volume")
BAR_KEY = ("ticker", "ohlc_date")
BAR_COLUMNS = (*BAR_KEY, *VALUE_COLUMNS, "ohlc_timestamp")
TABLE_COLUMNS = (*BAR_COLUMNS, "load_id")

# A file key can be overwritten, so all three columns are needed to identify a staged file version.
FILE_VERSION_COLUMNS = ("file_key", "size_bytes", "last_modified")
REQUEST_KEY = ("run_id", "ticker", "start_date", "end_date")

PRICE_TYPE = "decimal(12,4)"
MAX_TICKER_LENGTH = 10

FULL_INGEST = "FULL_INGEST"
ADD_FILES_COPY = "ADD_FILES_COPY"
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
# Status of a file that must not be loaded because its dates were restaged.
SUPERSEDED = "SUPERSEDED"

RESPONSE_BODY_SCHEMA = (
    "struct<status: string, results: array<struct<"
    "t: bigint, o: double, h: double, l: double, c: double, v: double>>>"
)
# Maps each bar value column to its field in the API response.
API_FIELD_MAPPING = {
    "open_price": "o",
    "high_price": "h",
    "low_price": "l",
    "close_price": "c",
    "trading_volume": "v",
}

STAGED_FILE_SCHEMA = pa.schema(
    [
        ("TICKER", pa.string()),
        ("OHLC_DATE", pa.timestamp("us")),
        ("OPEN_PRICE", pa.float64()),
        ("HIGH_PRICE", pa.float64()),
        ("LOW_PRICE", pa.float64()),
        ("CLOSE_PRICE", pa.float64()),
        ("TRADING_VOLUME", pa.float64()),
        ("OHLC_TIMESTAMP", pa.timestamp("us")),
    ]
)
STAGED_BAR_SCHEMA = (
    "ticker string, ohlc_date timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, trading_volume double, ohlc_timestamp timestamp_ntz"
)
STAGED_ROW_SCHEMA = f"file_key string, row_no bigint, {STAGED_BAR_SCHEMA}"
TABLE_BAR_SCHEMA = (
    f"ticker string, ohlc_date timestamp_ntz, open_price {PRICE_TYPE}, high_price {PRICE_TYPE}, "
    f"low_price {PRICE_TYPE}, close_price {PRICE_TYPE}, trading_volume bigint, "
    "ohlc_timestamp timestamp_ntz, load_id bigint"
)
FILE_LISTING_SCHEMA = "file_key string, size_bytes bigint, last_modified timestamp_ntz"
LEDGER_SCHEMA = (
    f"load_id bigint, {FILE_LISTING_SCHEMA}, load_status string, rows_parsed bigint, rows_loaded bigint, "
    "errors_seen bigint, first_error string"
)
LOAD_RUN_SCHEMA = (
    "load_id bigint, trial_id bigint, load_mode string, vectorized boolean, "
    "loaded_at timestamp_ntz, execution_time_seconds double, success boolean"
)
RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, ticker string, start_date date, end_date date, "
    "requested_at timestamp_ntz, elapsed_ms int, http_status int, body string, error_text string"
)

# Schemas of the tables in a dataset directory, each stored as NAME.parquet.
DATASET_SCHEMAS = {
    "companies": (
        "ticker_symbol string, company_name string, sector string, "
        "market_cap_billions decimal(10,2)"
    ),
    "ticker_lists": "list_name string, ticker string",
    "trading_days": "trade_date date",
    "ingest_runs": (
        "run_id bigint, job_name string, list_name string, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, exit_code int"
    ),
    "api_responses": RESPONSE_SCHEMA,
    "run_logs": "run_id bigint, line_no int, line_text string",
    "stage_objects": FILE_LISTING_SCHEMA,
    "staged_bars": f"file_key string, row_no int, {STAGED_BAR_SCHEMA}",
    "raw_files": "file_key string, last_modified timestamp_ntz, file_bytes binary",
    "load_runs": LOAD_RUN_SCHEMA,
    "load_results": LEDGER_SCHEMA,
    "daily_bars": TABLE_BAR_SCHEMA,
}
