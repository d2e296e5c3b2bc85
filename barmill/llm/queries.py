"""Queries that run the corpus operators with production settings on a dataset directory.

Each query reads all of ``documents.parquet`` and returns digests in place of large outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm import license_rules, secret_rules
from barmill.llm.exact_dedup import find_exact_duplicates
from barmill.llm.jaccard_join import jaccard_join
from barmill.llm.license_scan import scan_licenses
from barmill.llm.packing import pack_documents
from barmill.llm.pitman_yor import score_documents
from barmill.llm.quality import evaluate_quality, learn_quality_rules
from barmill.llm.secret_scan import find_secrets
from barmill.llm.sentence_pieces import encode_pieces
from barmill.llm.token_counts import count_tokens
from barmill.llm.token_files import read_token_files, write_token_files
from barmill.llm.vocabularies import resolve_vocabulary_path
from barmill.sources.datasets import table_path
from barmill.workspace import new_scratch_path, repartition_small_scan

CONTEXT_TOKENS = 2048
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKED_END_ID = 1
STORED_END_ID = 2
HELD_OUT_EVERY = 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, with enough partitions to use all cores."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, "documents")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels table."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY, vocabulary_dir)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = count_tokens(read_documents(spark, data_dir), vocabulary_path)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard_join(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    duplicates = find_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return duplicates.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def piece_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, vocabulary_dir)
    return encode_pieces(
        read_documents(spark, data_dir), model_path, decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses. Matches of the three base rules count even if suppressed."""
    base_matches = F.filter(
        "detections",
        lambda detection: detection["rule"] < len(license_rules.BASE_RULES),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches["label"]).alias("base_labels"),
        _format_labels(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""
    kinds = [rule.kind for rule in secret_rules.BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    is_train = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_EVERY != 0
    return score_documents(read_documents(spark, data_dir), is_train).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned rules."""
    docs = read_documents(spark, data_dir)
    results = evaluate_quality(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def packing_report(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences, replacing each piece's token ids with a checksum."""
    pieces = pack_documents(
        docs, resolve_vocabulary_path(BYTE_VOCABULARY, vocabulary_dir), PACKED_END_ID
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_report(read_documents(spark, data_dir), vocabulary_dir)


def stored_tokens(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token shards, read them back and summarise each document."""
    output_dir = new_scratch_path(spark, "tokens")
    vocabulary_path = resolve_vocabulary_path(WORD_VOCABULARY, vocabulary_dir)
    write_token_files(
        read_documents(spark, data_dir), output_dir, vocabulary_path, STORED_END_ID
    )
    stored_df = read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
