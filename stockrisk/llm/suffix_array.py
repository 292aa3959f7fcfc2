"""Bounded-depth two-stage suffix sorting (Itoh and Tanaka, 1999).

A suffix is *S-type* if it is smaller than the next suffix, and *L-type* otherwise. Only S-type
suffixes, about half of the total, are sorted by comparison. Within each first-byte bucket, L-type
suffixes come first, in the order of their successors, so one scan over the buckets induces their order.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stockrisk.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    lengths_to_offsets,
    run_starts,
)

# Appended to every passage. Its first byte is S-type, so L-type chains never cross passage boundaries.
_TERMINATOR = b"\x00\x01"
_COMPARISON_BATCH_SIZE = 2048


class SuffixArray:
    """Array of the passage suffixes at least ``depth`` bytes long, sorted by their first ``depth`` bytes.

    ``positions`` holds the sorted suffixes as indices into the concatenated passages, and ``offsets``
    holds the start of each passage.
    """

    def __init__(self, passages: Sequence[bytes], depth: int):
        lengths = np.array([len(passage) for passage in passages])
        self.depth = depth
        self.offsets = lengths_to_offsets(lengths + len(_TERMINATOR))
        self._data = _TERMINATOR.join([*passages, bytes(depth)])
        self._text = np.frombuffer(self._data, np.uint8)
        self._prefixes = sliding_window_view(self._text, depth)

        starts = self.offsets[:-1][lengths >= depth]
        n_suffixes = lengths[lengths >= depth] - depth + 1
        output_mask = np.zeros(len(self._text), dtype=bool)
        output_mask[expand_ranges(starts, n_suffixes)] = True
        # An L-type suffix is induced from its successor, so include suffixes through the next S-type one.
        is_s_type = _s_type_mask(self._text)
        s_positions = np.flatnonzero(is_s_type)
        last_pos = starts + n_suffixes - 1
        sort_mask = output_mask.copy()
        sort_mask[
            expand_ranges(
                last_pos, s_positions[s_positions.searchsorted(last_pos)] - last_pos + 1
            )
        ] = True

        order = self._induce(
            self._sort_directly(s_positions[sort_mask[s_positions]]),
            sort_mask & ~is_s_type,
        )
        self.positions = order[output_mask[order]]

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: each suffix's common prefix length with the previous one, capped at ``depth``."""
        lcp = np.zeros(len(self.positions), dtype=np.int64)
        for start in range(1, len(lcp), _COMPARISON_BATCH_SIZE):
            prefixes = self._prefixes[
                self.positions[start - 1 : start + _COMPARISON_BATCH_SIZE]
            ]
            is_mismatch = prefixes[1:] != prefixes[:-1]
            first_mismatch = is_mismatch.argmax(axis=1)
            first_mismatch[(first_mismatch == 0) & ~is_mismatch[:, 0]] = self.depth
            lcp[start : start + len(first_mismatch)] = first_mismatch
        return lcp

    def _sort_directly(self, positions: np.ndarray) -> np.ndarray:
        # Presort by the first eight bytes as integers to reduce the work of the slower string sort.
        positions = positions[
            sliding_uint64(self._data, ">")[positions].astype(np.uint64).argsort()
        ]
        return positions[
            self._prefixes[positions]
            .view(f"V{self.depth}")
            .ravel()
            .argsort(kind="stable")
        ]

    def _induce(self, s_positions: np.ndarray, is_l_type: np.ndarray) -> np.ndarray:
        """Scan buckets in ascending order, appending each suffix's L-type predecessor to its own bucket."""
        text = self._text
        s_buckets = np.split(
            s_positions, text[s_positions].searchsorted(np.arange(1, 256))
        )
        l_buckets = [[s_positions[:0]] for _ in s_buckets]
        buckets = []
        for byte, s_bucket in enumerate(s_buckets):
            frontiers = [np.concatenate(l_buckets[byte])]
            while len(frontiers[-1]):
                predecessors = frontiers[-1] - 1
                frontiers.append(
                    predecessors[is_l_type[predecessors] & (text[predecessors] == byte)]
                )
            buckets.append(np.concatenate([*frontiers, s_bucket]))

            predecessors = buckets[-1] - 1
            predecessors = predecessors[
                is_l_type[predecessors] & (text[predecessors] > byte)
            ]
            predecessors = predecessors[text[predecessors].argsort(kind="stable")]
            for byte_group in np.split(predecessors, run_starts(text[predecessors]))[
                1:
            ]:
                l_buckets[text[byte_group[0]]].append(byte_group)
        return np.concatenate(buckets)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type positions, where the next differing byte is greater."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))
