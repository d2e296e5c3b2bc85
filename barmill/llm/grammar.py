"""Re-Pair grammar compression of an id sequence, where each rule replaces a frequent pair.

Based on Larsson and Moffat, "Off-line dictionary-based compression" (2000). Instead of replacing
one pair at a time, each pass replaces all pairs whose count is near the maximum. Where two pairs
overlap, the more frequent one takes precedence, as it would with sequential replacement.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from barmill.llm.ragged import lengths_to_offsets, find_runs

# Storing a rule and its length costs four symbols, so replacing a rarer pair saves no space.
_MIN_PAIR_COUNT = 5
_COUNT_RATIO_PER_PASS = 64
_MAX_16BIT_SYMBOLS = 1 << 16
_SLOT_BITS = 18
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of ids.

    Symbols below ``len(alphabet)`` are terminals that index ``alphabet``; the rest refer to
    ``rules``. Each rule is a pair of earlier symbols, and ``lengths`` holds its expanded length.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _positions(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])

    def __len__(self) -> int:
        return int(self._positions[-1])

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the rules that overlap the range."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids.")
        first = np.searchsorted(self._positions, start, "right") - 1
        last = np.searchsorted(self._positions, stop)
        symbols = self.sequence[first:last]
        offsets = self._positions[first:last] - start
        needs_clipping = self._positions[first] < start or self._positions[last] > stop
        terminals, (lefts, rights) = (
            np.zeros(stop - start, self.sequence.dtype),
            self.rules.T,
        )
        while len(symbols) and start < stop:
            if needs_clipping:
                in_range = (offsets < len(terminals)) & (
                    offsets + self._widths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # Nonterminals are written as placeholders and overwritten by their left child.
            terminals[np.maximum(offsets, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= len(self.alphabet))
            rule_ids = symbols[nonterminal_indices].astype(np.intp) - len(self.alphabet)
            left = lefts[rule_ids]
            offsets = offsets[nonterminal_indices]
            symbols = np.concatenate([left, rights[rule_ids]])
            offsets = np.concatenate([offsets, offsets + self._widths[left]])
        return self.alphabet[terminals]


def _frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs seen at least ``_MIN_PAIR_COUNT`` times and their counts, most frequent last."""
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    repeats = repeats[repeats == sorted_pairs[: len(repeats)]]
    starts, counts = find_runs(repeats)
    order = np.argsort(counts, kind="stable")
    return repeats[starts[order]], counts[order] + _MIN_PAIR_COUNT - 1


def _hash_slots(pairs: np.ndarray) -> np.ndarray:
    folded = pairs if pairs.itemsize == 4 else (pairs ^ (pairs >> 17)).astype(np.uint32)
    return (folded * _GOLDEN_RATIO_32) >> (32 - _SLOT_BITS)


def _approximate_ranks(pairs: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Return, for each pair, the index of the most frequent pair with the same hash, or -1.

    On a hash collision, the less frequent pair is deferred to the next pass.
    """
    table = np.full(1 << _SLOT_BITS, -1, np.int32)
    np.maximum.at(
        table, _hash_slots(frequent), np.arange(len(frequent), dtype=np.int32)
    )
    return table[_hash_slots(pairs)]


def _resolve_overlaps(ranks: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return the indices of the occurrences that take precedence over any they overlap."""
    rank_diff = np.diff(ranks)
    suppressed = np.zeros(len(ranks), bool)
    suppressed[:-1] = overlaps_next & (rank_diff > 0)
    suppressed[1:] |= overlaps_next & (rank_diff < 0)
    # Within a run of identical symbols, keep every other pair.
    in_run = np.flatnonzero(overlaps_next & (rank_diff == 0)) + 1
    starts, lengths = find_runs(in_run - np.arange(len(in_run)))
    suppressed[
        in_run[(np.arange(len(in_run)) - np.repeat(starts, lengths)) % 2 == 0]
    ] = True
    return np.flatnonzero(~suppressed)


def build_grammar(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with rules until none remain or the symbol space is exhausted.

    Each pass scans only the active pairs, tracked by the positions of their left and right symbols.
    A pair's count can only decrease, so an infrequent pair is permanently deactivated.
    Symbols are 16-bit, unless the alphabet alone would use more than half of that range.
    """
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present).astype("<u4")
    symbol_dtype, pair_dtype = (
        ("<u2", "<u4") if len(alphabet) <= _MAX_16BIT_SYMBOLS // 2 else ("<u4", "<u8")
    )
    sequence = (np.cumsum(present) - 1).astype(symbol_dtype)[ids]
    keep_mask = np.ones(len(ids), bool)
    bits = 8 * sequence.itemsize
    rules = np.empty((0, 2), symbol_dtype)
    widths = np.ones(len(alphabet), "<u4")
    lefts = np.arange(len(ids) - 1)
    rights = np.arange(1, len(ids))
    while n_free_symbols := (1 << bits) - len(widths):
        pairs = sequence[rights].astype(pair_dtype) << bits | sequence[lefts]
        frequent, counts = _frequent_pairs(pairs)
        if not len(frequent):
            break
        cutoff_rank = np.searchsorted(counts, counts[-1] / _COUNT_RATIO_PER_PASS)
        min_rank = max(cutoff_rank, len(counts) - n_free_symbols)
        ranks = _approximate_ranks(pairs, frequent)
        matches = np.flatnonzero(ranks >= min_rank)
        matches = matches[frequent[ranks[matches]] == pairs[matches]]
        matches = matches[
            _resolve_overlaps(
                ranks[matches], rights[matches[:-1]] == lefts[matches[1:]]
            )
        ]
        accepted = (
            np.bincount(ranks[matches], minlength=len(frequent)) > _MIN_PAIR_COUNT // 2
        )
        matches = matches[accepted[ranks[matches]]]

        merged, removed = lefts[matches], rights[matches]
        sequence[merged] = (len(widths) + np.cumsum(accepted) - 1)[ranks[matches]]
        keep_mask[removed], ranks[matches] = False, -1
        successors = np.minimum(matches + 1, len(lefts) - 1)
        lefts[successors] = np.where(
            lefts[successors] == removed, merged, lefts[successors]
        )
        active = np.flatnonzero(ranks >= 0)
        lefts, rights = lefts[active], rights[active]

        new_rules = (
            frequent[accepted].astype(pair_dtype).view(symbol_dtype).reshape(-1, 2)
        )
        rules = np.concatenate([rules, new_rules])
        widths = np.concatenate([widths, widths[new_rules].sum(axis=1, dtype="<u4")])
    return Grammar(alphabet, rules, widths[len(alphabet) :], sequence[keep_mask])
