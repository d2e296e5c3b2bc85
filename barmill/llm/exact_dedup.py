"""Exact deduplication by a tree merge of sorted digest runs, using native Spark functions.

Each input partition starts with a sorted run of the digests of its distinct texts. In each round,
``fan_in`` adjacent partitions merge their runs, as in a binomial tree of that radix. To keep the
root from becoming one huge task, runs are range-partitioned by digest into buckets (the ``lane``
column), and each round splits every bucket ``fan_in`` ways. A merge then covers more partitions but
a narrower range, so its size stays constant. A text has one entry per run, regardless of how many
duplicates it has.

Digests are short and may collide. At every level, entries are merged only if their byte lengths and
SHA-256 hashes also match, and the merged entry retains the preferred document id.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.llm.expressions import array_sum, let
from barmill.llm.survivors import filter_kept_rows
from barmill.llm.texts import document_id, text_sha256, text_or_empty
from barmill.workspace import materialize

KeepPolicy = Literal["smallest", "largest"]

_DEDUP_KEY = ("digest", "n_bytes", "sha256")
_ENTRIES_PER_BUCKET = 1024


def _digest_bucket(digest: Column, bits: int) -> Column:
    return F.shiftright(digest, 64 - bits)


def _merge_sorted_runs(runs: Column) -> Column:
    """Merge sorted runs into one, with a single entry per deduplication key.

    Spark's array sort detects presorted runs and merges them. Entries sort by key (``text``) and
    then by precedence (``claim``), so the first entry for each key is the one to retain.
    """

    def deduplicate(entries: Column) -> Column:
        def differs_from_previous(index: Column) -> Column:
            return ~F.get(entries, index - 1)["text"].eqNullSafe(
                F.get(entries, index)["text"]
            )

        def merge_group(start: Column, end: Column) -> Column:
            n_copies = array_sum(F.slice(entries, start + 1, end - start)["copies"])
            return entries[start].withField("copies", n_copies)

        def merge_groups(bounds: Column) -> Column:
            n_texts = F.size(bounds) - 1
            return F.zip_with(
                F.slice(bounds, 1, n_texts), F.slice(bounds, 2, n_texts), merge_group
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(entries)), differs_from_previous),
            merge_groups,
        )

    return let(F.sort_array(F.flatten(runs)), deduplicate)


def _merge_round(runs: DataFrame, fan_in: int, bucket_bits: int) -> DataFrame:
    """Split each run at the new bucket boundaries, then merge adjacent partitions per bucket."""

    def extract_sub_run(offset: Column) -> Column:
        bucket = F.col("lane") * fan_in + offset
        entries = F.filter(
            "run",
            lambda entry: _digest_bucket(entry["text"]["digest"], bucket_bits)
            == bucket,
        )
        return F.struct(bucket.alias("lane"), entries.alias("run"))

    sub_runs = F.inline(
        F.transform(F.sequence(F.lit(0), F.lit(fan_in - 1)), extract_sub_run)
    )
    return (
        runs.select(F.floor(F.col("holder") / fan_in).alias("holder"), sub_runs)
        .filter(F.size("run") > 0)
        .groupBy("holder", "lane")
        .agg(_merge_sorted_runs(F.collect_list("run")).alias("run"))
    )


def _distinct_texts(digests: DataFrame, keep: KeepPolicy, fan_in: int) -> DataFrame:
    """Run the tree merge and return one row per deduplication key (``text``).

    ``claim`` identifies the row to keep, and ``copies`` is the number of rows with that key.
    """
    partition_sizes = digests.groupBy("holder").count()
    max_partition_id, max_rows = (
        partition_sizes.agg(F.max("holder"), F.max("count")).fillna(0).first()
    )
    bucket_bits = max(1, (max_rows // _ENTRIES_PER_BUCKET).bit_length())
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    precedence = F.struct(
        rank.isNull().alias("nameless"), rank.alias("rank"), "serial", "doc_id"
    )
    runs = (
        digests.groupBy("holder", F.struct(*_DEDUP_KEY).alias("text"))
        .agg(F.min(precedence).alias("claim"), F.count("*").alias("copies"))
        .groupBy(
            "holder", _digest_bucket(F.col("text.digest"), bucket_bits).alias("lane")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("text", "claim", "copies"))).alias(
                "run"
            )
        )
    )
    while max_partition_id:
        max_partition_id //= fan_in
        bucket_bits += fan_in.bit_length() - 1
        runs = _merge_round(runs, fan_in, bucket_bits)
    return runs.select(F.inline("run"))


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepPolicy = "smallest",
    fan_in: int = 16,
    digest: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and binary ``sha256`` for each row.

    Among identical texts, the row with the smallest or largest id is kept. Null and empty texts form
    one group. Exactly one row per group is kept, even if ids tie or rows are repeated. A row with a
    null id is kept only if all ids in its group are null. Extra columns are ignored, and empty input
    returns no rows. Texts are read once and never shuffled. Pass ``digest`` to use a different
    64-bit hash.
    """
    if keep not in ("smallest", "largest") or fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError(
            "Keep the 'smallest' or 'largest' id, and merge 2, 4, 8, ... runs."
        )
    digests = materialize(
        docs.select(
            document_id(),
            (F.xxhash64(text_or_empty()) if digest is None else digest).alias("digest"),
            F.octet_length(text_or_empty()).alias("n_bytes"),
            text_sha256().alias("sha256"),
            F.spark_partition_id().alias("holder"),
            F.monotonically_increasing_id().alias("serial"),
        ),
        "digests",
    )
    groups = _distinct_texts(digests, keep, fan_in).select("text.*", "claim", "copies")
    # Force a sort-merge join: the planner counts each run as one row and could broadcast the groups.
    return digests.join(groups.hint("merge"), list(_DEDUP_KEY)).select(
        "doc_id",
        F.col("claim.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("serial") == F.col("claim.serial")).alias("kept"),
        "sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, keep))
