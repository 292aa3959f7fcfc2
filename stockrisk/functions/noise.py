"""Deterministic sampling of demand around a forecast.

Each sample is a pure function of the seed, the forecast row and the scenario: Spark's ``xxhash64`` of
those values, mapped to a distribution. Unlike ``randn`` it does not depend on partitioning, so task
retries, reruns and differently sized clusters all produce the same scenarios.

Sampling is implemented twice: as Spark column expressions, for tables with one row per scenario, and in
NumPy, for the risk jobs, which never materialize those rows. The two agree up to rounding error.
"""

import math
import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    cos,
    expr,
    greatest,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

# Array columns read by samplers: random bits per scenario, and forecast errors to resample.
BITS, ERRORS = "_bits", "_errors"
# Alternative to ERRORS: (first rank, step, count) in the lookup from :func:`build_error_lookup`.
ERROR_RANKS = "_error_ranks"

# Limits the error lookup to about a million rank blocks.
_BLOCK_BITS = 20

# The Box-Muller radius and angle each use half of the 64 random bits.
_HALF_BITS = 32
_UINT32_RANGE = 2**_HALF_BITS

# Spark generates code for an unrolled array expression, whereas a lambda is interpreted.
_MAX_UNROLLED_SCENARIOS = 200

# The primes of the XXH64 specification, and the seed that ``xxhash64`` uses.
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_HASH_SEED = 42

# Takes columns keyed by name and returns a demand matrix of shape (forecast rows, scenarios).
Sampler = Callable[[Mapping[str, np.ndarray]], np.ndarray]


def build_rng_key(seed: int, *key_cols: Column | str) -> Column:
    """Build the 64-bit RNG key that determines all samples for a forecast row."""
    return xxhash64(lit(seed), *key_cols)


def random_bits(key: Column, scenario: Column) -> Column:
    """Return 64 random bits for one scenario of a forecast row."""
    return xxhash64(key.bitwiseXOR(scenario))


def scenario_bits(key: str, n_scenarios: int) -> Column:
    """Return an array of :func:`random_bits` for all scenarios, derived from the column ``key``."""
    if n_scenarios <= _MAX_UNROLLED_SCENARIOS:
        return expr(
            f"array({', '.join(f'xxhash64({key} ^ {scenario_id})' for scenario_id in range(n_scenarios))})"
        )
    scenarios = sequence(lit(0), lit(n_scenarios - 1))
    return transform(scenarios, lambda scenario: random_bits(col(key), scenario))


def scenario_bits_matrix(keys: np.ndarray, n_scenarios: int) -> np.ndarray:
    """Compute :func:`scenario_bits` in NumPy, one row per key, so only the keys need to be sent to a task."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    bits = (keys[:, None] ^ np.arange(n_scenarios)).view(np.uint64)
    scratch = np.empty_like(bits)

    def rotate_left(shift: int) -> None:
        np.right_shift(bits, 64 - shift, out=scratch)
        np.bitwise_or(np.left_shift(bits, shift, out=bits), scratch, out=bits)

    bits *= prime2
    rotate_left(31)
    bits *= prime1
    bits ^= _HASH_SEED + prime5 + bits.itemsize
    rotate_left(27)
    bits *= prime1
    bits += prime4
    for shift, prime in ((33, prime2), (29, prime3)):
        bits ^= np.right_shift(bits, shift, out=scratch)
        bits *= prime
    bits ^= np.right_shift(bits, 32, out=scratch)
    return bits.view(np.int64)


def standard_normal(bits: Column) -> Column:
    """Convert the two halves of ``bits`` to a standard normal sample (Box and Muller, 1958)."""
    radius = sqrt(
        -2.0 * log((shiftrightunsigned(bits, _HALF_BITS) + 0.5) / _UINT32_RANGE)
    )
    return radius * cos(
        (bits.bitwiseAND(_UINT32_RANGE - 1) + 0.5) * (math.pi / _UINT32_RANGE)
    )


@dataclass(frozen=True)
class NormalNoise:
    """Normal demand with a standard deviation of ``volatility`` times the forecast, floored at zero."""

    volatility: float
    min_deviation: float = 0.0

    def column(self, expected: Column, z: Column) -> Column:
        """Return the demand ``z`` standard deviations above the forecast."""
        stddev = greatest(expected * self.volatility, lit(self.min_deviation))
        return greatest(expected + stddev * z, lit(0.0))

    def sample(self, rows: Mapping[str, np.ndarray]) -> np.ndarray:
        """Sample a demand matrix from this distribution. Implements :data:`Sampler`."""
        expected = rows["expected_demand"][:, None]
        bits = rows[BITS]
        # Compute in place, since allocating an array for each step costs more than the arithmetic.
        radius = (bits.view(np.uint64) >> _HALF_BITS).view(np.int64) + 0.5
        radius /= _UINT32_RANGE
        np.log(radius, out=radius)
        radius *= -2.0
        angle = (bits & (_UINT32_RANGE - 1)) + 0.5
        angle *= math.pi / _UINT32_RANGE
        demand = np.sqrt(radius, out=radius)
        demand *= np.cos(angle, out=angle)
        demand *= np.maximum(expected * self.volatility, self.min_deviation)
        demand += expected
        return np.maximum(demand, 0.0, out=demand)


def resample_errors(rows: Mapping[str, np.ndarray]) -> np.ndarray:
    """Bootstrap demand as the forecast plus an error sampled from the row's ``ERRORS``, floored at zero.

    Implements :data:`Sampler`. Shorter error arrays are right-padded with NaN.
    """
    n_errors = np.count_nonzero(~np.isnan(rows[ERRORS]), axis=1, keepdims=True)
    indices = _bits_to_indices(rows[BITS], n_errors)
    return np.maximum(
        rows["expected_demand"][:, None]
        + np.take_along_axis(rows[ERRORS], indices, axis=1),
        0.0,
    )


def build_error_lookup(values: np.ndarray, counts: np.ndarray) -> tuple:
    """Build a run-length encoded rank-to-error lookup, as plain arrays that any worker can deserialize.

    Each value covers the ranks from the previous cumulative count up to its own. Most blocks of
    ``2**shift`` ranks map to a single value, which avoids a binary search; the rest are marked NaN.
    """
    run_ends = np.cumsum(counts)
    shift = max(0, int(run_ends[-1]).bit_length() - _BLOCK_BITS)
    block_starts = np.arange(0, run_ends[-1], 1 << shift)
    run_ids = run_ends.searchsorted(block_starts, "right")
    return (
        values,
        run_ends,
        shift,
        np.where(
            run_ends[run_ids] >= block_starts + (1 << shift), values[run_ids], np.nan
        ),
    )


def resample_tally(tally: Broadcast, rows: Mapping[str, np.ndarray]) -> np.ndarray:
    """Like :func:`resample_errors`, but look up ``ERROR_RANKS`` in a broadcast :func:`build_error_lookup` result."""
    values, run_ends, shift, block_values = tally.value
    first_rank, step, n_errors = np.hsplit(rows[ERROR_RANKS], 3)
    ranks = first_rank + step * _bits_to_indices(rows[BITS], n_errors)
    errors = block_values.take(ranks >> shift)
    miss_indices = np.flatnonzero(np.isnan(errors))
    errors.put(
        miss_indices, values[run_ends.searchsorted(ranks.take(miss_indices), "right")]
    )
    return np.maximum(rows["expected_demand"][:, None] + errors, 0.0)


def _bits_to_indices(bits: np.ndarray, n_choices: np.ndarray) -> np.ndarray:
    return (bits & (_UINT32_RANGE - 1)) * n_choices >> _HALF_BITS


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
