"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the dataset folder. All stages
except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barmill.llm.exact_dedup import drop_exact_duplicates
from barmill.llm.jaccard_join import drop_near_duplicates
from barmill.llm.quality import drop_low_quality_documents, learn_quality_rules
from barmill.llm.queries import packing_report, read_documents, read_labels
from barmill.llm.secret_scan import PLACEHOLDER, redact_secrets
from barmill.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed quality rule or one learned from the dataset's labels."""
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_labels(spark, sf_dir))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on five-word shingle similarity."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and update ``n_chars``, if present, to the new length."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
