"""Log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to a logarithmic level, and its key is inserted once for each level up to
that one. A lookup probes successive levels until the first miss. Most n-grams are rare and need only
one insertion. Errors are one-sided: a level is never underestimated, and is overestimated by ``d`` with
a probability of about ``0.01 ** d``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from stockrisk.llm.arrays import mix64

BITS_PER_INSERTION = 10
_N_HASHES = 5

# Level j covers the counts from 2^(j-1) to 2^j - 1, and dequantises to the geometric mean of those bounds.
_LEVEL_STARTS = 1 << np.arange(63)
_LEVEL_COUNTS = np.append(0, np.sqrt(_LEVEL_STARTS * (2.0 * _LEVEL_STARTS - 1)))
_LEVEL_SALTS = mix64(np.arange(1, len(_LEVEL_STARTS) + 1, dtype=np.uint64))


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the quantisation level of each count."""
    return _LEVEL_STARTS.searchsorted(counts, "right")


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the estimated count for each quantisation level."""
    return _LEVEL_COUNTS[levels]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Bloom filter storing quantised counts of unsigned 64-bit keys in fewer than 2^32 ``bits``."""

    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build a filter sized for the given distinct keys and their counts."""
        levels = quantise(counts)
        bitmap = np.zeros(
            8 * (8 + int(levels.sum()) * BITS_PER_INSERTION // 8), dtype=bool
        )
        for level in range(levels.max(initial=0)):
            keys = keys[levels > level]
            levels = levels[levels > level]
            for positions in _bit_positions(keys, level, len(bitmap)):
                bitmap[positions] = True
        return cls(np.packbits(bitmap, bitorder="little").tobytes())

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the stored level of each key, or 0 if the key is absent."""
        bits = np.frombuffer(self.bits, np.uint8)
        levels = np.zeros(len(keys), dtype=np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(len(_LEVEL_STARTS)):
            is_member = np.ones(len(active_indices), dtype=np.uint8)
            for positions in _bit_positions(keys[active_indices], level, 8 * len(bits)):
                is_member &= bits[positions >> 3] >> (positions.astype(np.uint8) & 7)
            active_indices = active_indices[is_member.view(bool)]
            if len(active_indices) == 0:
                break
            levels[active_indices] = level + 1
        return levels


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> Iterator[np.ndarray]:
    """Yield the bit positions of each key at the given level, using double hashing."""
    hashes = mix64(keys ^ _LEVEL_SALTS[level])
    strides = hashes << 32
    for _ in range(_N_HASHES):
        yield ((hashes >> 32) * n_bits >> 32).view(np.int64)
        hashes += strides
