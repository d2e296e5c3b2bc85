"""Fetch responses with bounded retries. Every call is persisted so later steps never repeat it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.functions.log_lines import mask_api_keys
from barmill.operators.responses import HTTP_THROTTLED, OK, classify_responses
from barmill.schemas import REQUEST_KEY, RESPONSE_SCHEMA
from barmill.sources.price_service import MAX_ATTEMPTS, PriceService
from barmill.sources.versioned import Transaction, VersionedTable

LANDED_CALL_SCHEMA = f"{RESPONSE_SCHEMA}, attempt int, outcome string"


def _is_retryable() -> Column:
    status = F.col("http_status")
    return status.isNull() | (status == HTTP_THROTTLED) | (status >= 500)


def _prepare_for_landing(responses: DataFrame, attempt: int) -> DataFrame:
    raw_outcome = F.col("outcome")
    outcome = F.when(raw_outcome == OK, OK).when(
        raw_outcome.isin("bad_status", "empty"), "empty"
    )
    masked_cols = {name: mask_api_keys(F.col(name)) for name in ("body", "error_text")}
    return (
        classify_responses(responses)
        .withColumns(
            {
                **masked_cols,
                "attempt": F.lit(attempt),
                "outcome": outcome.otherwise("error"),
            }
        )
        .drop("results")
    )


def fetch_responses(
    requests: DataFrame,
    service: PriceService,
    landing_path: str,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Send each distinct request and return all calls stored in the landing folder.

    A request has ``run_id``, ``ticker``, ``start_date`` and ``end_date``. It is retried on a
    missing response, throttling or a server error, but only after all other requests have been
    attempted, which gives the service time to recover. Each call records its ``attempt`` and an
    ``outcome`` of ``ok``, ``empty`` or ``error``. A rerun skips calls that are already persisted.
    """
    key_cols = list(REQUEST_KEY)
    table = VersionedTable(requests.sparkSession, landing_path)
    pending = requests.select(*key_cols).distinct()
    for attempt in range(1, max_attempts + 1):
        dataset = f"attempt-{attempt}"
        txn = Transaction(table)
        if txn.base.parts(dataset):
            pending = pending.join(
                table.read(dataset, LANDED_CALL_SCHEMA), key_cols, "left_anti"
            )
        txn.append(
            dataset, _prepare_for_landing(service.call(pending, attempt), attempt)
        )
        txn.commit()
        pending = (
            table.read(dataset, LANDED_CALL_SCHEMA)
            .filter(_is_retryable())
            .select(*key_cols)
        )
        if attempt == max_attempts or pending.isEmpty():
            break
    datasets = table.current().datasets.values()
    return table.read_parts(
        [part for parts in datasets for part in parts], LANDED_CALL_SCHEMA
    )


def get_final_outcomes(calls: DataFrame) -> DataFrame:
    """Return the number of ``attempts`` and the result of the last attempt for each request."""
    attempts = F.col("attempt").alias("attempts")
    last_attempt = F.max(F.struct(attempts, "response_id", "outcome", "error_text"))
    return (
        calls.groupBy(*REQUEST_KEY)
        .agg(last_attempt.alias("last"))
        .select(*REQUEST_KEY, "last.*")
    )
