"""Similarity self-join of a corpus, using the Jaccard similarity of word shingles.

1. Identical texts are deduplicated into one node with a MinHash sketch.
2. Nodes that share an LSH bucket are candidates. Large buckets are split into blocks, and each pair
   of blocks forms a separate tile, so no task holds more than two blocks.
3. Within each tile, sketches are compared incrementally, and pairs are pruned as soon as the
   posterior probability of a link is negligible.
4. Texts are fetched only for nodes in the remaining pairs, which are then verified exactly.
5. Each tile emits a link count and one edge per node. The connected components are the clusters.

Tiling alone is quadratic in the size of a group of near duplicates. However, Jaccard distance obeys
the triangle inequality, so all texts within half the maximum distance of a pivot are linked to each
other. Links within such a *core* are counted directly, and its members are compared only with nodes
outside it.
"""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barmill.analytics.components import connected_components
from barmill.hot_keys import skew_join, aggregate_for_skew_join
from barmill.llm.minhash import SimilarityConfig
from barmill.llm.prefilter import bloom_might_contain
from barmill.llm.ragged import to_binary_array, to_list_array
from barmill.llm.scratch import ScratchTables
from barmill.llm.survivors import filter_kept_rows
from barmill.llm.texts import (
    document_id,
    valid_utf8_text,
    text_sha256,
    slice_texts_by_size,
    text_or_empty,
)
from barmill.llm.tiles import PRUNED_SCHEMA, VERIFIED_SCHEMA, prune_tiles, verify_tiles

_BATCH_BYTES = 2 * 1024 * 1024
_BLOCK_BYTES = 4 * 1024 * 1024


def _sketch(text: Column, similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        buckets, signatures = similarity.sketch(texts)
        columns = (
            to_list_array(buckets.ravel(), np.full(len(texts), buckets.shape[1])),
            to_binary_array(
                signatures.ravel(), np.full(len(texts), signatures.shape[1])
            ),
        )
        return pa.StructArray.from_arrays(columns, ["buckets", "signature"])

    @F.arrow_udf("buckets array<long>, signature binary")
    def sketch(texts: pa.Array) -> pa.Array:
        slices = slice_texts_by_size(texts, _BATCH_BYTES)
        return pa.concat_arrays([sketch_batch(texts[rows]) for rows in slices])

    return sketch(text)


def _row_precedence() -> Column:
    """Return a sort key that orders rows by id, with nulls last and ties broken by position."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "serial")


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Return one node per distinct text, identified by the ``serial`` of its representative row."""
    nodes = rows.groupBy("sha256").agg(
        F.min(_row_precedence()).alias("claim"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("n_bytes", "sketch")),
    )
    return nodes.withColumn("node", F.col("claim.serial"))


def _candidate_buckets(nodes: DataFrame, block_size: int) -> DataFrame:
    """Return the members of non-singleton buckets, with a ``pivot`` for multi-block buckets."""
    members = nodes.select(
        "node", "n_bytes", F.explode("sketch.buckets").alias("bucket")
    )
    pivot = F.when(_num_blocks(F.lit(True), block_size) > 1, F.min("node")).alias(
        "pivot"
    )
    buckets = aggregate_for_skew_join(
        members, ["bucket"], F.count("*").alias("size"), pivot
    )
    return members.join(buckets.filter(F.col("size") > 1).hint("merge"), "bucket").drop(
        "size"
    )


def _num_blocks(condition: Column, block_size: int) -> Column:
    """Compute the blocks needed for rows matching ``condition``, by row count and byte size."""
    n_rows = F.count_if(condition)
    n_bytes = F.sum(F.when(condition, F.col("n_bytes")))
    return F.ceil(
        F.greatest(n_rows / block_size, F.least(n_rows, n_bytes / _BLOCK_BYTES))
    )


def _pivot_tiles(candidates: DataFrame, block_size: int) -> DataFrame:
    """Build tiles that compare a block of nodes (``seat`` 0) only with their pivot (``seat`` 1)."""
    pivots = aggregate_for_skew_join(
        candidates, ["pivot"], _num_blocks(F.lit(True), block_size).alias("blocks")
    )
    block = F.pmod(F.xxhash64("node"), "blocks")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    pivot_mask, empty_mask = (F.lit(np.packbits([0, bit]).tobytes()) for bit in (1, 0))
    candidate_rows = candidates.join(pivots, "pivot").select(
        "pivot", block, "node", F.lit(0), pivot_mask
    )
    pivot_rows = pivots.select(
        "pivot", F.explode(all_blocks), "pivot", F.lit(1), empty_mask
    )
    return candidate_rows.toDF("bucket", "tile", "node", "seat", "partners").union(
        pivot_rows
    )


def _assign_tiles(nodes: DataFrame, members: DataFrame, block_size: int) -> DataFrame:
    """Return one row for each node and each tile it belongs to.

    One ``core`` per bucket gets dedicated blocks, which are numbered last and are paired only with
    the bucket's other blocks.
    """
    lead_cores = aggregate_for_skew_join(
        members, ["bucket"], F.min("core").alias("lead")
    )
    members = skew_join(members, lead_cores.dropna(), "bucket", "left")
    in_core = F.coalesce(F.col("core") == F.col("lead"), F.lit(False))
    block_counts = _num_blocks(~in_core, block_size).alias("outer"), _num_blocks(
        in_core, block_size
    ).alias("inner")
    n_outer = F.col("outer")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, n_outer + F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_paired_blocks = F.when(in_core, n_outer).otherwise(n_outer + F.col("inner"))
    assignment = F.struct(
        "bucket", block.alias("own"), n_paired_blocks.alias("partners")
    )
    assignments = (
        members.join(
            aggregate_for_skew_join(members, ["bucket"], *block_counts).filter(
                n_outer > 0
            ),
            "bucket",
        )
        .groupBy("node", "core")
        .agg(F.collect_list(assignment).alias("places"))
    )
    own_block = F.col("own")
    other_block = F.col("other")
    # Pairs that share a core are already handled, just like pairs that share an earlier band.
    earlier_bands = F.slice("buckets", 1, F.col("bucket").bitwiseAND(0xFF).cast("int"))
    return (
        nodes.join(assignments.hint("merge"), "node")
        .select("node", "core", "sketch.*", F.inline("places"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .select(
            "bucket",
            (
                F.shiftleft(F.least(own_block, other_block), 32)
                + F.greatest(own_block, other_block)
            ).alias("tile"),
            F.when(own_block == other_block, 0)
            .when(own_block < other_block, 1)
            .otherwise(2)
            .alias("side"),
            "node",
            F.array_prepend(
                earlier_bands, F.coalesce("core", F.bitwise_not("node"))
            ).alias("earlier"),
            "signature",
        )
    )


def _by_tile(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", *order
    )


def _node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch each node's text from its representative row, skipping duplicates with other ids."""
    join_key = F.struct(document_id(), text_sha256().alias("sha256")).alias("identity")
    node_keys = nodes.select(
        F.struct("claim.doc_id", "sha256").alias("identity"), "node", "copies"
    )
    prefiltered = docs.filter(
        bloom_might_contain(document_id(), nodes.select("claim.doc_id"))
    )
    texts = prefiltered.select(
        join_key, valid_utf8_text().alias("text")
    ).dropDuplicates(["identity"])
    return texts.join(node_keys.hint("merge"), "identity").drop("identity")


def _verify_candidate_pairs(
    scratch: ScratchTables,
    docs: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Fetch the texts of the candidate nodes in each tile and verify their pairs exactly."""
    candidates = scratch.store(candidates, "seated")
    candidate_nodes = scratch.store(
        nodes.drop("sketch").join(candidates, "node", "semi"), "wanted"
    )
    texts = scratch.store(_node_texts(docs, candidate_nodes), "texts")
    tiles = _by_tile(candidates.join(texts.hint("merge"), "node"), "seat")
    verify = partial(verify_tiles, similarity)
    links = scratch.store(tiles.mapInArrow(verify, VERIFIED_SCHEMA), "links")
    scratch.discard(candidates, candidate_nodes, texts)
    return links


def _core_links(
    scratch: ScratchTables,
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return each core ``node`` with its pivot as ``root`` and its ``n_links`` within the core."""
    min_pivot = F.min("pivot").alias("pivot")
    candidates = scratch.store(
        members.dropna().groupBy("node", "n_bytes").agg(min_pivot), "suitors"
    )
    if not candidates.isEmpty():
        # A pivot may be assigned to another pivot, in which case it is not a member of its own core.
        is_own_pivot = F.col("node") == F.col("pivot")
        tiles = _pivot_tiles(candidates.filter(~is_own_pivot), block_size)
        core_config = replace(similarity, threshold=(1 + similarity.threshold) / 2)
        verified = _verify_candidate_pairs(
            scratch, docs, nodes, tiles, core_config
        ).filter(F.col("seat") == 0)
        candidates = candidates.join(verified, "node", "semi").union(
            candidates.filter(is_own_pivot)
        )
    cores = candidates.join(nodes.select("node", "copies"), "node")
    core_sizes = aggregate_for_skew_join(
        cores, ["pivot"], F.sum("copies").alias("size")
    )
    links = cores.join(core_sizes, "pivot").select(
        "node", "pivot", F.col("size") - F.col("copies")
    )
    return scratch.store(links.toDF("node", "root", "n_links"), "cores")


def _assign_clusters(rows: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered_nodes = (
        nodes.join(connected_components(links.select("node", "root")), "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = aggregate_for_skew_join(
        clustered_nodes,
        ["component"],
        F.min("claim").alias("first"),
        F.sum("copies").alias("class_size"),
    )
    return rows.join(clustered_nodes.join(clusters, "component"), "sha256").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "class_size",
        (F.col("serial") == F.col("first.serial")).alias("kept"),
        "sha256",
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and ``sha256`` for each
    row. ``n_links`` counts the other rows that meet the similarity threshold, including identical
    ones. A cluster is a connected component of links, and ``class_id`` is its smallest id. Exactly
    one row per cluster is kept: the one with the smallest id, with nulls last.

    A text with fewer words than a shingle is linked only to texts with the same words, so null,
    empty and blank texts form one cluster. Repeated rows are linked like any other duplicates, extra
    columns are ignored, and empty input returns no rows. Buckets and candidate lists are never
    skipped or truncated.
    """
    scratch = ScratchTables(docs.sparkSession)
    sketches = docs.select(
        document_id(),
        text_sha256().alias("sha256"),
        F.octet_length(text_or_empty()).alias("n_bytes"),
        _sketch(valid_utf8_text(), similarity).alias("sketch"),
    )
    rows = scratch.store(
        sketches.withColumn("serial", F.monotonically_increasing_id()), "sketches"
    )
    nodes = scratch.store(_build_nodes(rows), "nodes")
    members = scratch.store(_candidate_buckets(nodes, block_size), "members")
    cores = _core_links(scratch, docs, nodes, members, similarity, block_size)
    members = members.join(
        cores.select("node", F.col("root").alias("core")), "node", "left"
    )
    tiles = _by_tile(_assign_tiles(nodes, members, block_size), "side", "node")
    pruned = tiles.mapInArrow(partial(prune_tiles, similarity), PRUNED_SCHEMA)
    links = cores.unionByName(
        _verify_candidate_pairs(scratch, docs, nodes, pruned, similarity).drop("seat")
    )
    return _assign_clusters(
        rows.select("doc_id", "sha256", "serial"), nodes.drop("sketch"), links
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row that ``jaccard_join`` keeps for each cluster, with all its columns."""
    return filter_kept_rows(docs, jaccard_join(docs, similarity))
