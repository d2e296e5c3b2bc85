"""Apply deduplication decisions to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barmill.llm.expressions import unique_column_name
from barmill.llm.prefilter import bloom_might_contain
from barmill.llm.texts import document_id, text_sha256
from barmill.workspace import materialize


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that deduplication retained.

    ``decisions`` must provide ``doc_id``, ``sha256`` and ``kept`` for every row. Rows with the same
    ID and text are indistinguishable, so if one of them is marked as kept, an arbitrary one is
    retained. Only the texts of rows that might be dropped are shuffled.
    """
    join_key = unique_column_name(docs, "identity")
    dropped_keys = materialize(
        decisions.groupBy(F.struct("doc_id", "sha256").alias(join_key))
        .agg(F.bool_or("kept").alias("but_one"), F.bool_and("kept").alias("untouched"))
        .filter(~F.col("untouched")),
        "dropped",
    )
    maybe_dropped = bloom_might_contain(
        document_id(), dropped_keys.select(F.col(join_key)["doc_id"])
    )
    composite_key = F.struct(document_id(), text_sha256().alias("sha256"))
    candidates_df = docs.filter(maybe_dropped).withColumn(join_key, composite_key)
    retained_df = candidates_df.join(
        dropped_keys.select(join_key).hint("merge"), join_key, "anti"
    )
    keep_one_keys = dropped_keys.filter("but_one").select(join_key)
    if not keep_one_keys.isEmpty():
        retained_df = retained_df.union(
            candidates_df.join(keep_one_keys, join_key, "semi").dropDuplicates(
                [join_key]
            )
        )
    return docs.filter(~maybe_dropped).union(retained_df.drop(join_key))
