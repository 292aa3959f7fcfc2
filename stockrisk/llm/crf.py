"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stockrisk.llm.arrays import expand_ranges, lengths_to_offsets


@dataclass(frozen=True, eq=False)
class Posterior:
    """Scaled forward and backward messages, with one row per position and one column per label.

    ``forward`` and ``backward`` both include the position's own emission potential (``evidence``).
    """

    evidence: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    moves: np.ndarray
    lengths: np.ndarray

    def labels(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        return _normalise_rows(self.forward / self.evidence * self.backward)

    def transitions(self) -> np.ndarray:
        """Return the expected transition count for each label pair, summed over all sequences."""
        next_indices = expand_ranges(
            lengths_to_offsets(self.lengths)[:-1] + 1, np.maximum(self.lengths - 1, 0)
        )
        alpha = self.forward[next_indices - 1]
        beta = self.backward[next_indices]
        normalisers = ((alpha @ self.moves) * beta).sum(axis=1, keepdims=True)
        return (alpha / normalisers).T @ beta * self.moves


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute label posteriors from emission ``scores`` for concatenated sequences of the given ``lengths``.

    ``transitions[i, j]`` is the score of label j after label i. Positions are packed in time-major
    order, longest sequence first, so each time step is a single matrix multiplication.
    """
    # Clip the scores so that no label's probability underflows to zero in float32.
    evidence = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -30), dtype=np.float32
    )
    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float32)

    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[
        expand_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_rank, lengths)
    forward = np.empty(evidence.shape, dtype=np.float32)
    forward[packed_indices] = evidence
    backward = forward.copy()

    steps = list(pairwise(pairwise(step_offsets.tolist())))
    for (prev_start, _), (start, end) in steps:
        forward[start:end] *= (
            _normalise_rows(forward[prev_start : prev_start + end - start])
            @ transition_weights
        )
    for (prev_start, _), (start, end) in reversed(steps):
        backward[prev_start : prev_start + end - start] *= (
            _normalise_rows(backward[start:end]) @ transition_weights.T
        )
    return Posterior(
        evidence,
        forward.take(packed_indices, axis=0),
        backward.take(packed_indices, axis=0),
        transition_weights,
        lengths,
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
