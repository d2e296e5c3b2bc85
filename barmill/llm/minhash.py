"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for
fast similarity search" (2012).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barmill.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    slices_by_weight,
)
from barmill.llm.texts import Words, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for a batch to stay in the CPU cache while all hash functions are applied to it.
_SHINGLES_PER_BATCH = 1 << 16


def shingle_words(texts: pa.Array) -> Words:
    """Tokenize texts for shingling by lowercasing and splitting on ASCII whitespace."""
    return split_words(pc.utf8_lower(texts))


def probability_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that a pair's similarity is at least the threshold.

    With a uniform prior, the posterior is a beta distribution whose tail equals this binomial sum.
    """
    n_trials = n_compared + 1
    terms = (
        threshold**k * (1 - threshold) ** (n_trials - k) for k in range(n_matches + 1)
    )
    return sum(math.comb(n_trials, k) * term for k, term in enumerate(terms))


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and error tolerance for near-duplicate detection.

    Two texts are near-duplicates if their sets of shingles (``shingle_words`` consecutive words)
    have a Jaccard similarity of at least ``threshold``. They become a candidate pair if all
    ``band_size`` MinHash values match in any of the ``bands``. Their signatures are then compared
    ``step`` values at a time, and the pair is pruned once its probability of meeting the threshold
    falls below ``tolerance``. With the defaults, the false negative rate is below 1 in 100,000 for
    pairs exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.bands <= 256 and self.shingle_words > 0
        ):
            raise ValueError(
                "Give a threshold between 0 and 1, 1 to 256 bands and a word or more."
            )

    def looks(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning round."""
        n_hashes = self.bands * self.band_size
        rounds = []
        min_matches = 0
        for start in range(0, n_hashes, self.step):
            n_compared = min(start + self.step, n_hashes)
            while min_matches < n_compared and (
                probability_above_threshold(self.threshold, min_matches, n_compared)
                < self.tolerance
            ):
                min_matches += 1
            rounds.append((slice(start, n_compared), min_matches))
        return rounds

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's LSH bucket per band and the low byte of each of its MinHash values.

        Byte collisions can only send extra pairs to exact verification. The low byte of a bucket id
        is its band index.
        """
        signatures = self._minima(*self._shingle_hashes(shingle_words(texts)))
        buckets = np.zeros((len(texts), self.bands), np.uint64)
        for row in range(self.band_size):
            buckets = mix64(
                buckets * _HASH_MULTIPLIER + signatures[:, row :: self.band_size]
            )
        buckets = buckets << 8 | np.arange(self.bands, dtype=np.uint64)
        return buckets.view(np.int64), signatures.astype(np.uint8)

    def _shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text counts, padding short texts to one full shingle."""
        words = words.padded(self.shingle_words)
        word_hashes = words.hashes()[words.codes]
        rolling_hashes = np.zeros(len(word_hashes) - self.shingle_words + 1, np.uint64)
        for position in range(self.shingle_words):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += word_hashes[position : position + len(rolling_hashes)]
        n_shingles = words.counts - self.shingle_words + 1
        valid_starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_shingles)
        return mix64(rolling_hashes[valid_starts]).astype(np.uint32), n_shingles

    def _minima(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        n_hashes = self.bands * self.band_size
        masks, multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (2, n_hashes), "u4"
        )
        signatures = np.empty((n_hashes, len(counts)), np.uint32)
        offsets = lengths_to_offsets(counts)
        for batch in slices_by_weight(counts, _SHINGLES_PER_BATCH):
            batch_shingles = shingles[offsets[batch.start] : offsets[batch.stop]]
            starts = offsets[batch] - offsets[batch.start]
            permuted = np.empty_like(batch_shingles)
            for row, mask, multiplier in zip(signatures, masks, multipliers | 1):
                np.multiply(
                    np.bitwise_xor(batch_shingles, mask, out=permuted),
                    multiplier,
                    out=permuted,
                )
                np.minimum.reduceat(permuted, starts, out=row[batch])
        return np.ascontiguousarray(signatures.T)
