"""A small dataset with many ties, duplicates, boundary values and malformed values.

All data is synthetic, including the API keys and the corrupted text.
"""

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa

from barmill.schemas import BAR_COLUMNS, PRICE_COLUMNS, VALUE_COLUMNS
from tests.builders import (
    make_arrow_table,
    to_parquet_bytes,
    write_test_file,
    make_staged_bar,
    make_staged_table,
    make_stored_bar,
    make_api_bar,
)

TICKERS = [
    "HOT",
    "hot",
    " HOT",
    "A.B",
    "A-B",
    "A_B",
    "ÄÖ",
    "Ｚ",
    "𝐀",
    "ELEVENCHARS",
    "FLAT",
    "A%20B",
]
WEEKDAYS = [
    today
    for n in range(500)
    if (today := date(2024, 5, 6) + timedelta(days=n)).weekday() < 5
]
FIRST_ID = 2**40
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    10.5,
    -10.5,
    1.00005,
    2.5e-5,
    1e8,
    99_999_999.99994,
    99_999_999.99995,
    -99_999_999.99995,
    9.1e18,
    1e19,
]
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "<html>Back soon</html>",
    '{"status":"OK"}',
    '{"status":"OK","results":null}',
    '{"status":"OK","results":[]}',
    '{"status":"OK","results":{"t":1}}',
    '{"status":"ok","results":[{"t":1}]}',
    '{"status":"OK","results":[{"t":1}]} trailing',
    '{"status":"OK","results":[{"t":1,"o":1.',
    "{'status':'OK','results':[{'t':1}]}",
    '{"status":"OK","results":[null,{}]}\n',
]
LOG_MESSAGE_TEMPLATES = [
    "Processing ticker {i}/4: {ticker}",
    "Processing ticker {i}/4: {ticker}",
    "Redo Processing ticker 0{i}/9: {ticker}",
    "Asking {ticker} from 2025-01-0{i} to 2025-02-01",
    "Staged {ticker}: file {i}: a",
    "Staged {ticker}: b - Upload error {ticker}: c",
    "Upload error {ticker}: file{i}",
    "Total tickers analyzed: {i}",
    "Failed: x",
    "",
    "Successfully processed: {i}, Failed: 1, Failed: {i}",
    "GET /x?apikey=MADE_UP{i}&apikey=&b - c",
]
TIMESTAMPS = [
    datetime(2025, 9, 12, 20) + timedelta(microseconds=offset)
    for offset in (-1, 0, 1, -(10**12))
]


def _generate_daily_bars(rng: Random) -> list[dict]:
    bars = []
    for ticker in [*TICKERS[:-1], "GONE"]:
        start, end = rng.choice(
            [(0, 355), (3, 352), (40, 300), (250, 340), (0, len(WEEKDAYS))]
        )
        base_price = 20
        for trade_date in WEEKDAYS[start:end]:
            base_price = (
                20
                if ticker == "FLAT"
                else max(2, base_price + rng.choice([-2, -1, 0, 0, 1, 2]))
            )
            for _ in range(
                rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 5 if ticker == "HOT" else 1])
            ):
                close = base_price * rng.choice(
                    [1] * 30 + ([] if ticker == "FLAT" else [0, -1, 1.5, 3])
                )
                volume = rng.choice([100] * 20 + [0, -5, 1000, 1001, 2**40])
                load_id = FIRST_ID + rng.randrange(24)
                timestamp = f"{trade_date} {rng.choice(['00:00'] * 15 + ['16:00'])}"
                bars.append(
                    make_stored_bar(
                        ticker, timestamp, close, load_id, trading_volume=volume
                    )
                )
    return bars


def _generate_response(rng: Random, index: int) -> dict:
    date_ranges = [
        ("2024-06-01", "2024-06-30"),
        ("2024-07-01", "2024-07-31"),
        ("2024-07-01", "2024-07-30"),
        ("2025-08-01", "2025-08-29"),
        ("2025-08-01", "2025-08-31"),
        ("2025-08-27", "2025-09-15"),
        ("2025-03-01", "2025-03-31"),
        ("2023-09-01", "2024-05-20"),
    ]
    start, end = map(date.fromisoformat, rng.choice(date_ranges))
    days = [
        trade_date
        for trade_date in WEEKDAYS
        if start - timedelta(days=2) <= trade_date <= end
    ]
    closes = [10, 20, 20.00005, 20.00006, 16, 25, 0, None, 1e8]
    bars = [
        make_api_bar(str(trade_date), rng.choice(closes))
        for trade_date in rng.choices(days, k=len(days))
    ]
    bars[0]["t"] = rng.choice([None, bars[0]["t"] - 1, bars[0]["t"] + 80_000_000])
    del bars[1][rng.choice("tohlcv")]
    valid_body = json.dumps(
        {"results": bars, "status": "OK"}, indent=rng.choice([None, 1])
    )
    offset_seconds = (
        12.5 * rng.randrange(12)
        + 60 * rng.randrange(3)
        + rng.choice([0, 0, 1e-6, 7200])
    )
    return {
        "response_id": FIRST_ID + index,
        "run_id": FIRST_ID + rng.choice([0, 0, 0, *range(10)]),
        "ticker": rng.choice([*TICKERS, *["HOT"] * 8, "GONE"]),
        "start_date": start,
        "end_date": end,
        "requested_at": datetime(2025, 3, 9, 1, 59) + timedelta(seconds=offset_seconds),
        "elapsed_ms": rng.choice([None, 5, 2**31 - 1]),
        "http_status": rng.choice([200] * 8 + [None, 429, 429, 500, 403]),
        "body": valid_body if rng.random() < 0.7 else rng.choice(EDGE_CASE_BODIES),
        "error_text": rng.choice([None, "at /x?apikey=MADE_UP_1&y=2", "apikey= none"]),
    }


def _generate_log_line(rng: Random, index: int) -> str:
    timestamp = f"{datetime(2025, 3, 9, 1, 59) + timedelta(seconds=index * 7):%Y-%m-%d %H:%M:%S},042"
    timestamp = rng.choice(
        [timestamp] * 12 + ["2025-02-30 01:00:00,000", "2025-03-09 61:00:00,000"]
    )
    level = rng.choice(["INFO"] * 6 + ["ERROR", "CRITICAL", "info"])
    message = rng.choice(LOG_MESSAGE_TEMPLATES).format(
        i=rng.randrange(6), ticker=rng.choice(TICKERS)
    )
    return rng.choice(
        [f"{timestamp} - {level} - {message}"] * 6 + [message, "  at step"]
    )


def _generate_stage_keys(rng: Random) -> list[str]:
    periods = [
        "2024",
        "2025",
        "2025_09",
        "2024_02",
        "2025_13",
        "2023_2025",
        "2025_2023",
        "20245",
        "",
        "2025-09-01_2025-09-05",
        "2025-09-05_2025-09-01",
        "2025-02-30_2025-03-01",
        "٢٠٢٤",
    ]
    suffixes = [".parquet"] * 8 + [".PARQUET", ".parquet.tmp"]
    keys = (
        f"{rng.choice(['', 'old_runs/', 'süd 2/'])}{rng.choice(TICKERS)}_{rng.choice(periods)}"
        + rng.choice(suffixes)
        for _ in range(90)
    )
    return list(
        dict.fromkeys([*keys, "_.parquet", "export.parquet", "old_runs/", "_SUCCESS"])
    )


def _generate_staged_row(rng: Random) -> dict:
    bar = make_staged_bar(
        rng.choice(TICKERS), str(rng.choice(WEEKDAYS[-12:])), rng.choice([10.0, 11.0])
    )
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        column = rng.choice(BAR_COLUMNS)
        bar[column] = rng.choice(EDGE_CASE_NUMBERS) if column in VALUE_COLUMNS else None
    return bar


def _generate_raw_file(rng: Random) -> bytes:
    table = make_staged_table(_generate_staged_row(rng) for _ in range(4))
    epoch_millis = pa.array([1_704_171_600_000, None, 0, 1_704_171_600_123])

    def with_timestamp_column(column: pa.Array) -> pa.Table:
        return table.set_column(7, "OHLC_TIMESTAMP", column)

    table_variant = rng.choice(
        [
            table,
            table,
            table[:0],
            table.select(table.column_names[::-1]),
            table.drop_columns(rng.choice(["TICKER", *map(str.upper, PRICE_COLUMNS)])),
            table.append_column("FEED", pa.array(["x"] * 4)),
            with_timestamp_column(epoch_millis).rename_columns(
                [*BAR_COLUMNS[:-1], "OHLC_timestamp"]
            ),
            with_timestamp_column(epoch_millis.cast(pa.timestamp("ms"))),
            with_timestamp_column(pa.array([1_704_171_600, None, 0, -1], pa.int32())),
            with_timestamp_column(pa.array(["1704171600000", "n/a", "", "-5"])),
        ]
    )
    content = to_parquet_bytes(table_variant, row_group_size=3)
    with_corrupt_page = content[:4] + b"\xff" * 40 + content[44:]
    corrupt_files = [b"", content[:-9], b"<html>Back soon</html>", with_corrupt_page]
    return content if rng.random() < 0.8 else rng.choice(corrupt_files)


def _generate_tables(rng: Random) -> dict[str, list[dict]]:
    keys = _generate_stage_keys(rng)
    start_times = [
        datetime(2025, 8, 30 + n % 2, 23, 59, n % 3) + timedelta(n // 4)
        for n in range(12)
    ]
    durations = [None, -0.5, 0, 59.999, 3600, 400_000]

    def generate_file_metadata(key: str) -> dict:
        size = rng.choice([0, 9, 9])
        return {
            "file_key": key,
            "size_bytes": size,
            "last_modified": rng.choice(TIMESTAMPS),
        }

    return {
        "companies": [
            {
                "ticker_symbol": ticker,
                "sector": rng.choice(["Fuel", "Fuel", "Fuel", "fuel", "Fuel ", None]),
                "market_cap_billions": rng.choice(
                    [None, *map(Decimal, ["0", "5", "5", "7.25"])]
                ),
            }
            for ticker in TICKERS
        ],
        "ticker_lists": [{"list_name": "only nulls"}]
        + [
            {
                "list_name": rng.choice("abc"),
                "ticker": rng.choice([*TICKERS, None, "", "GONE"]),
            }
            for _ in range(30)
        ],
        "trading_days": [
            {"trade_date": trade_date} for trade_date in WEEKDAYS if rng.random() > 0.05
        ],
        "ingest_runs": [
            {
                "run_id": FIRST_ID + index,
                "job_name": rng.choice(["incremental"] * 5 + ["yearly_backfill"]),
                "list_name": "a",
                "started_at": start,
                "ended_at": (
                    None
                    if (s := rng.choice(durations)) is None
                    else start + timedelta(0, s)
                ),
                "exit_code": rng.choice([0, 0, 1, None]),
            }
            for index, start in enumerate(start_times)
            if index != 5
        ],
        "api_responses": [_generate_response(rng, index) for index in range(400)],
        "run_logs": [
            {
                "run_id": FIRST_ID + run,
                "line_no": 1 + n * 5000,
                "line_text": _generate_log_line(rng, n),
            }
            for run, n_lines in enumerate([400, 0, 3, 21, 90, 90, 19, 120, 1, 60, 150])
            for n in range(n_lines)
        ],
        "stage_objects": [generate_file_metadata(key) for key in keys[3:]],
        "staged_bars": [
            {"file_key": key, "row_no": 2 * index, **_generate_staged_row(rng)}
            for key in keys
            for index in range(rng.choice([0, 1, 1, 2, 7, 20]))
        ],
        "raw_files": [
            {**generate_file_metadata(key), "file_bytes": _generate_raw_file(rng)}
            for key in keys[:-2]
        ],
        "load_runs": [
            {
                "load_id": FIRST_ID + index,
                "trial_id": rng.randrange(12) if index > 20 else None,
                "load_mode": rng.choice(["FULL_INGEST", "ADD_FILES_COPY"]),
                "vectorized": rng.random() < 0.6,
                "loaded_at": datetime(2025, 8, 16)
                + timedelta(rng.choice([-1, 0, 1, 1, 40])),
                "execution_time_seconds": rng.choice([-1.0, 0.0, 1.5, 1.5, 2.25, 7.0]),
                "success": rng.random() < 0.85,
            }
            for index in range(2, 60)
        ],
        "load_results": [
            {
                "load_id": FIRST_ID + index,
                **generate_file_metadata(key),
                "load_status": rng.choice(["LOADED", "LOADED", "LOAD_FAILED"]),
                "rows_loaded": rng.randrange(4),
                "errors_seen": rng.choice([None, 0, 2]),
            }
            for index in range(1, 62)
            for key in rng.sample(keys, rng.choice([0, 1, 3, 9]))
        ],
        "daily_bars": _generate_daily_bars(rng),
    }


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write each table as a directory of two Parquet part files, with rows in random order."""
    rng = Random(seed)
    for name, rows in _generate_tables(rng).items():
        rng.shuffle(rows)
        for part in range(2):
            write_test_file(
                output_dir,
                f"{name}.parquet/part-{part}.parquet",
                make_arrow_table(name, rows[part::2]),
            )
    return str(output_dir)
