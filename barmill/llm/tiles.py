"""Executor-side steps of the Jaccard similarity join: prune candidate pairs and verify the rest.

A tile is a size-bounded part of an LSH bucket: either the pairs within one block of its texts or
the pairs between two blocks. The rows of a tile are contiguous in the input. Pairs are materialized
only inside the task; the output has at most one row per text in each tile.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.analytics.components import local_component_labels
from barmill.llm.minhash import SimilarityConfig, shingle_words
from barmill.llm.ragged import (
    to_binary_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from barmill.llm.texts import get_utf8_buffers

PRUNED_SCHEMA = "bucket long, tile long, node long, seat long, partners binary"
VERIFIED_SCHEMA = "node long, seat long, root long, n_links long"

_PAIR_BATCH_SIZE = 1 << 18
_SHINGLE_BATCH_SIZE = 2048


def _find_tile_boundaries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return find_runs(batch["bucket"].to_numpy(), batch["tile"].to_numpy())


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _find_tile_boundaries(combined)[0][-1]
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _generate_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the later rows of its tile. Side 1 rows pair only with side 2 rows."""
    starts, sizes = _find_tile_boundaries(batch)
    side = batch["side"].to_numpy()
    row_indices = np.arange(len(batch))
    ends = np.repeat(starts + sizes, sizes)
    second_block_starts = np.repeat(starts + list_sums(side == 1, sizes), sizes)
    partner_starts = np.choose(side, [row_indices + 1, second_block_starts, ends])
    n_partners = ends - partner_starts
    for row_slice in slices_by_weight(n_partners, _PAIR_BATCH_SIZE):
        yield np.repeat(row_indices[row_slice], n_partners[row_slice]), concat_ranges(
            partner_starts[row_slice], n_partners[row_slice]
        )


def _get_earlier_band_buckets(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's bucket per band, with unique filler values from the tile's own band on."""
    n_earlier = batch["earlier"].value_lengths().to_numpy()
    bands = np.arange(n_earlier.max())
    buckets = np.repeat(np.arange(len(batch))[:, None], len(bands), axis=1)
    buckets[bands < n_earlier[:, None]] = batch["earlier"].flatten().to_numpy()
    return np.ascontiguousarray(buckets.T)


def _filter_candidate_pairs(
    batch: pa.RecordBatch, pruning_stages: list[tuple[slice, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that pass every pruning stage and were not already seen in an earlier band."""
    signatures = get_utf8_buffers(batch["signature"])[0].reshape(len(batch), -1)
    stages = [
        (np.ascontiguousarray(signatures[:, hash_slice]), min_matches)
        for hash_slice, min_matches in pruning_stages
    ]
    earlier_buckets = _get_earlier_band_buckets(batch)
    for left, right in _generate_candidate_pairs(batch):
        matches = np.zeros(len(left), np.int16)
        # Interleave the band checks with the pruning stages, since either may drop most pairs.
        for (hashes, min_matches), bands in zip(
            stages, np.array_split(earlier_buckets, len(stages))
        ):
            for buckets in bands:
                unseen = np.flatnonzero(buckets[left] != buckets[right])
                left = left[unseen]
                right = right[unseen]
                matches = matches[unseen]
            matches += (hashes.take(left, 0) == hashes.take(right, 0)).sum(
                axis=1, dtype=np.int16
            )
            passed = np.flatnonzero(matches >= min_matches)
            left = left[passed]
            right = right[passed]
            matches = matches[passed]
        yield left, right


def prune_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that belong to a candidate pair after pruning.

    ``seat`` is the row's position in its tile, and ``partners`` is a bitmask of the later positions
    that it must be compared with.
    """
    pruning_stages = similarity.looks()
    for batch in _align_batches_to_tiles(batches):
        starts, sizes = _find_tile_boundaries(batch)
        positions = np.arange(len(batch)) - np.repeat(starts, sizes)
        mask_bytes = np.repeat((sizes + 7) // 8, sizes)
        offsets = lengths_to_offsets(mask_bytes)
        bits = np.zeros(offsets[-1] * 8, bool)
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _filter_candidate_pairs(batch, pruning_stages):
            bits[offsets[left] * 8 + positions[right]] = is_candidate[left] = (
                is_candidate[right]
            ) = True
        indexed_batch = batch.select(["bucket", "tile", "node"]).append_column(
            "seat", pa.array(positions)
        )
        partner_masks = to_binary_array(np.packbits(bits), mask_bytes)
        yield indexed_batch.append_column("partners", partner_masks).filter(
            is_candidate
        )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle ID, text index) pairs sorted by shingle. IDs are collision-free."""
    words = shingle_words(texts)
    _, text_indices, shingle_ids = words.padded(width).windows(width)
    packed_keys = np.sort(shingle_ids << 32 | text_indices)
    packed_keys = packed_keys[find_runs(packed_keys)[0]]
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF


def _compute_exact_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair.

    Intersection sizes come from multiplying the incidence matrix of shared shingles by its
    transpose.
    """
    shingle_ids, text_indices = _build_shingle_sets(texts, width)
    set_sizes = np.bincount(text_indices)
    _, doc_freqs = find_runs(shingle_ids)
    text_indices = text_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    intersection_sizes = np.zeros(len(left), np.int64)
    max_left = left.max(initial=0)
    min_right = right.min(initial=len(texts))
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        batch_freqs = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(texts), len(batch_freqs)), np.float32)
        row_indices = text_indices[offsets[start] : offsets[start + len(batch_freqs)]]
        incidence[row_indices, np.repeat(np.arange(len(batch_freqs)), batch_freqs)] = 1
        products = incidence[: max_left + 1] @ incidence[min_right:].T
        intersection_sizes += products[left, right - min_right].astype(np.int64)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _verify_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    partner_masks = get_utf8_buffers(tile["partners"])[0].reshape(len(tile), -1)
    positions = tile["seat"].to_numpy().astype(np.int64)
    left, right = np.nonzero(np.unpackbits(partner_masks, axis=1)[:, positions])
    jaccard = _compute_exact_similarities(
        tile["text"], left, right, similarity.shingle_words
    )
    left = left[jaccard >= similarity.threshold]
    right = right[jaccard >= similarity.threshold]
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, copy_counts[right])
    np.add.at(n_links, right, copy_counts[left])
    roots = nodes[local_component_labels(len(tile), left, right)]
    return pa.record_batch(
        {"node": nodes, "seat": positions, "root": roots, "n_links": n_links}
    )


def verify_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs, yielding one row for each text that has a match in its tile.

    ``n_links`` is the number of matching documents, and ``root`` is the representative node of the
    text's connected component within the tile.
    """
    for batch in _align_batches_to_tiles(batches):
        tiles = (
            batch.slice(start, size)
            for start, size in zip(*_find_tile_boundaries(batch))
        )
        verified = pa.concat_batches([_verify_tile(tile, similarity) for tile in tiles])
        yield verified.filter(pc.greater(verified["n_links"], 0))
