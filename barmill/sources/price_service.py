"""Price service clients: rate-limited live calls, or replay of recorded calls."""

import hashlib
import math
import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from typing import Any, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.functions.log_lines import KEY_MASK, KEY_PATTERN
from barmill.hot_keys import top_n_per_group
from barmill.schemas import REQUEST_KEY, RESPONSE_SCHEMA
from barmill.sources.filesystem import exists, qualify_uri, read_json, write_json
from barmill.workspace import save, new_scratch_path, repartition_small_scan

# The service's rate limit is five calls per minute.
CALLS_PER_MINUTE = 5
CALL_INTERVAL_SECONDS = 12.5
TIMEOUT_SECONDS = 30.0
MAX_ATTEMPTS = 3
# Sent with every call: split-adjusted bars, oldest first, at the maximum page size.
QUERY_PARAMETERS = {"adjusted": "true", "sort": "asc", "limit": 50_000}

# time.sleep can overshoot by about this much, so wake up early and busy-wait until the slot.
_WAKE_MARGIN_SECONDS = 0.002
_API_CALL_SCHEMA = pa.schema(
    [
        ("response_id", pa.int64()),
        ("run_id", pa.int64()),
        ("ticker", pa.string()),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
        ("requested_at", pa.timestamp("us")),
        ("elapsed_ms", pa.int32()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("error_text", pa.string()),
    ]
)


class PriceService(Protocol):
    """Interface for executing one attempt of each request in a DataFrame."""

    def call(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Return at most one response per request for the given attempt (1-based)."""


class ReplayPriceService:
    """Replays each request's recorded calls in ``response_id`` order, one per attempt."""

    def __init__(self, recorded_df: DataFrame, max_attempts: int = MAX_ATTEMPTS):
        """Number the calls once and partition them by attempt to allow partition pruning."""
        ranked_df = top_n_per_group(
            recorded_df, REQUEST_KEY, ["response_id"], max_attempts, "attempt"
        )
        self._calls = save(
            ranked_df, new_scratch_path(recorded_df.sparkSession, "replay"), ["attempt"]
        )

    def call(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Return each request's recorded response for this attempt, if there is one."""
        responses_df = self._calls.filter(F.col("attempt") == attempt).drop("attempt")
        return repartition_small_scan(responses_df).join(
            requests_df, list(REQUEST_KEY), "left_semi"
        )


class HttpResponse(NamedTuple):
    """The result of one HTTP call. ``http_status`` is None if no response was received."""

    http_status: int | None
    body: str | None = None
    error_text: str | None = None


Transport = Callable[[str, date, date], HttpResponse]


@dataclass(frozen=True)
class HttpTransport:
    """Fetches bars via HTTP GET. ``url_template`` takes ``{ticker}``, ``{start}`` and ``{end}``."""

    url_template: str
    api_key: str = field(repr=False)
    timeout_seconds: float = TIMEOUT_SECONDS
    open_url: Callable[..., Any] = urlopen

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("The price service needs an API key.")

    def __call__(self, ticker: str, start: date, end: date) -> HttpResponse:
        """Send one request. Failures are returned, not raised, and the API key is redacted."""
        endpoint = self.url_template.format(
            ticker=quote(ticker, safe=""), start=start, end=end
        )
        query = urlencode({**QUERY_PARAMETERS, "apikey": self.api_key})
        url = f"{endpoint}{'&' if '?' in endpoint else '?'}{query}"
        try:
            with self.open_url(url, timeout=self.timeout_seconds) as response:
                return HttpResponse(
                    response.status,
                    self._hide_key(response.read().decode(errors="replace")),
                )
        except (OSError, HTTPException) as error:
            status = error.code if isinstance(error, HTTPError) else None
            return HttpResponse(
                status, error_text=self._hide_key(f"{error} at {endpoint}")
            )

    def _hide_key(self, text: str) -> str:
        return text.replace(self.api_key, KEY_MASK).replace(
            quote_plus(self.api_key), KEY_MASK
        )


@dataclass(frozen=True)
class RateLimiter:
    """Cluster-wide rate limiter that needs no coordination between executors.

    Wall-clock time is divided into slots, assigned round-robin to lanes (one lane per task). A call
    may start only in the first ``slack_seconds`` of a slot. This keeps calls ``interval_seconds``
    apart regardless of when tasks start or are retried, subject to clock skew between machines.
    Multiple lanes keep the quota in use while one is blocked on a slow response.
    """

    interval_seconds: float = CALL_INTERVAL_SECONDS
    lanes: int = math.ceil(TIMEOUT_SECONDS / CALL_INTERVAL_SECONDS)
    slack_seconds: float = 0.05

    def wait_for_turn(self, lane: int) -> float:
        """Block until the lane's next slot and return the current time in epoch seconds."""
        slot_seconds = self.interval_seconds + self.slack_seconds
        cycle_seconds = slot_seconds * self.lanes
        while True:
            slot_start = (
                math.floor((time.time() - lane * slot_seconds) / cycle_seconds) + 1
            ) * cycle_seconds + lane * slot_seconds
            while (now := time.time()) < slot_start:
                time.sleep(max(slot_start - now - _WAKE_MARGIN_SECONDS, 0))
            if now - slot_start <= self.slack_seconds:
                return now


@dataclass(frozen=True)
class LivePriceService:
    """Calls the live service from one task per rate limiter lane.

    Each response is cached in ``receipts_folder`` immediately. A task retried after executor loss
    reads the cached responses instead of spending quota on the same calls.
    """

    transport: Transport
    receipts_folder: str
    pace: RateLimiter = RateLimiter()

    def call(self, requests_df: DataFrame, attempt: int) -> DataFrame:
        """Return one response per request. Calls run lazily, when the DataFrame is written."""
        spark = requests_df.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "Turn spark.speculation off: a second task would break the quota."
            )
        cache_dir = f"{qualify_uri(spark, self.receipts_folder)}/attempt-{attempt}"

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lane = TaskContext.get().partitionId()
            for batch in batches:
                for request in batch.to_pylist():
                    response_record = self._call_once(request, lane, cache_dir)
                    yield pa.RecordBatch.from_pylist(
                        [{**request, **response_record}], _API_CALL_SCHEMA
                    )

        partitioned_df = requests_df.select(*REQUEST_KEY).repartition(self.pace.lanes)
        return partitioned_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)

    def _call_once(
        self, request: dict[str, Any], lane: int, cache_dir: str
    ) -> dict[str, Any]:
        cache_key = "\n".join(str(request[name]) for name in REQUEST_KEY)
        cache_path = (
            f"{cache_dir}/{hashlib.sha256(cache_key.encode()).hexdigest()}.json"
        )
        if exists(cache_path):
            return read_json(cache_path)
        start_time = self.pace.wait_for_turn(lane)
        response = self.transport(
            request["ticker"], request["start_date"], request["end_date"]
        )
        # No two calls start at the same time, so the timestamp doubles as a unique, increasing ID.
        start_micros = int(start_time * 1_000_000)
        response_record = {
            "response_id": start_micros,
            "requested_at": start_micros,
            "elapsed_ms": int((time.time() - start_time) * 1000),
            "http_status": response.http_status,
            "body": response.body and re.sub(KEY_PATTERN, KEY_MASK, response.body),
            "error_text": response.error_text
            and re.sub(KEY_PATTERN, KEY_MASK, response.error_text),
        }
        write_json(cache_path, response_record)
        return response_record
