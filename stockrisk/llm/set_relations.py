"""Two optimisations for exact Jaccard similarity joins (Wang, Qin, Lin, Zhang and Chang, 2017).

*Index-level skipping* groups each inverted list into blocks by set size, ordered by the token's
position in the set. Once a position leaves too few tokens for a match, the rest of the block is
skipped. *Answer-level skipping* computes a set's overlaps incrementally from those of a similar set,
probing only the lists for tokens in their symmetric difference.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from stockrisk.llm.arrays import (
    expand_ranges,
    find_in_sorted,
    lengths_to_segment_ids,
    run_lengths,
    run_starts,
    slice_by_weight,
)

_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class JaccardBounds:
    """Size, overlap and prefix bounds for Jaccard similarity >= ``threshold``, in exact integer arithmetic."""

    threshold: Fraction

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens two sets must share to meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))

    def quorum(self, overlap: np.ndarray) -> np.ndarray:
        """Return the required number of prefix matches. One is enough but admits many false positives."""
        return np.minimum(overlap, 2 + overlap // 32)

    def reach(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the prefix length that contains at least :meth:`quorum` of any ``overlap`` tokens in a set."""
        return size - overlap + self.quorum(overlap)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return a prefix length that is sufficient for matching sets of any size."""
        return self.reach(size, self.smallest_partner(size))


def probe_lists(
    token: np.ndarray, size: np.ndarray, position: np.ndarray, bounds: JaccardBounds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of entries from the same inverted list that pass the size and prefix filters.

    Includes self-pairs and both orderings. Entries must be sorted by token, size and position. All
    pairs for a given probe entry are yielded in the same batch.
    """
    list_ids = lengths_to_segment_ids(run_lengths(token))
    block_ids = lengths_to_segment_ids(run_lengths(token, size))
    block_starts = run_starts(block_ids)
    block_keys = (list_ids << 32 | size)[block_starts]
    entry_keys = block_ids << 32 | position
    first_block = block_keys.searchsorted(
        list_ids << 32 | bounds.smallest_partner(size)
    )
    max_size = np.minimum(bounds.largest_partner(size), size.max(initial=0))
    end_block = block_keys.searchsorted(list_ids << 32 | max_size, "right")
    max_candidates = (
        np.append(block_starts, len(token))[end_block] - block_starts[first_block]
    )

    for batch in slice_by_weight(max_candidates, _PAIR_BATCH_SIZE):
        n_blocks = end_block[batch] - first_block[batch]
        entry = batch.start + lengths_to_segment_ids(n_blocks)
        block = expand_ranges(first_block[batch], n_blocks)
        candidate_size = size[block_starts[block]]
        min_overlap = bounds.overlap(size[entry], candidate_size)
        scan_end = entry_keys.searchsorted(
            block << 32 | bounds.reach(candidate_size, min_overlap)
        )
        in_prefix = position[entry] < bounds.reach(size[entry], min_overlap)
        n_candidates = (scan_end - block_starts[block]) * in_prefix
        yield np.repeat(entry, n_candidates), expand_ranges(
            block_starts[block], n_candidates
        )


class OverlapIndex:
    """Inverted index over sets, each given as a sorted array of distinct tokens."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        order = tokens.argsort()
        self._tokens, self._holders = (
            tokens[order],
            lengths_to_segment_ids(self.sizes)[order],
        )

    def overlaps(self, probes: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the intersection sizes of each probe set with every indexed set.

        The last fully counted probe is the pivot. If a probe's symmetric difference with the pivot is
        smaller than the probe itself, the pivot's counts are reused and adjusted for those tokens only.
        """
        pivot, pivot_counts = self._tokens[:0], None
        for tokens in probes:
            in_pivot, matched_indices = find_in_sorted(pivot, tokens)
            added = tokens[~in_pivot]
            removed = np.delete(pivot, matched_indices)
            if len(added) + len(removed) < len(tokens):
                yield pivot_counts + self.count(added) - self.count(removed)
            else:
                pivot, pivot_counts = tokens, self.count(tokens)
                yield pivot_counts

    def count(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of ``tokens`` each indexed set contains."""
        starts = self._tokens.searchsorted(tokens)
        entries = expand_ranges(
            starts, self._tokens.searchsorted(tokens, "right") - starts
        )
        return np.bincount(self._holders[entries], minlength=len(self.sizes))
