"""Vectorized sampling, accumulation and aggregation of demand scenarios in one step.

With one row per scenario, Spark would sort a hundred times as many rows, twice. Here it shuffles and
sorts only the forecast and flags path and day boundaries; each task then processes a slice of
rows as a matrix with one column per scenario. The results match those of the operators in
:mod:`stockrisk.operators.scenarios`.

Input rows have a date, an ``expected_demand``, a ``DRAW_KEY`` and a ``ROW_ORDER``, which orders rows
within a date. The random bits are derived from the key for each slice, so they are never shuffled.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, row_number
from pyspark.sql.types import StructType

from stockrisk.columns import DATE, DEMAND_PERCENTILES, RISK_MEASURES
from stockrisk.functions.noise import (
    BITS,
    ERROR_RANKS,
    ERRORS,
    Sampler,
    scenario_bits_matrix,
)

DRAW_KEY = "_draw"
ROW_ORDER = "_turn"
STOCK = "_stock"
ALT_STOCK = "_other_stock"
PRIOR_DEMAND = "_earlier_demand"
N_ROWS = "_n_rows"

# A pool is a group of consecutive rows aggregated into one result row: one day of a path, or a whole path.
_OPENS_PATH = "_opens_path"
_CLOSES_POOL = "_closes_pool"
_TASK_INPUTS = (
    "expected_demand",
    DRAW_KEY,
    STOCK,
    ALT_STOCK,
    PRIOR_DEMAND,
    _OPENS_PATH,
    _CLOSES_POOL,
)

# Small enough for a slice's matrices to fit in the CPU cache.
_DRAWS_PER_SLICE = 32_000
_PERCENTILE_LEVELS = np.array(list(DEMAND_PERCENTILES.values()))

Batches = Iterable[pa.RecordBatch]
Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class SamplingSettings:
    """The demand sampler and the number of scenarios."""

    sample: Sampler
    n_scenarios: int

    @property
    def rows_per_slice(self) -> int:
        return max(1, _DRAWS_PER_SLICE // self.n_scenarios)

    def demand(self, arrays: Arrays) -> np.ndarray:
        """Sample a demand matrix with one row per forecast row and one column per scenario."""
        return self.sample(
            arrays | {BITS: scenario_bits_matrix(arrays[DRAW_KEY], self.n_scenarios)}
        )


def compute_path_risk(
    df: DataFrame,
    path_keys: Sequence[str],
    sampling: SamplingSettings,
    keep: Sequence[str] = (),
    interpolate: bool = False,
) -> DataFrame:
    """Compute risk measures per path and date, aggregating over the ``N_ROWS`` rows in each group.

    Demand accumulates along a path by date and ``ROW_ORDER``, and is compared with each row's
    ``STOCK``. A path's first row may have ``PRIOR_DEMAND``, one value per scenario, to continue
    from where another task ended. The ``keep`` columns are taken from a date's first row. If
    ``ALT_STOCK`` is present, its risk under the same scenarios is added as ``other_stockout_prob``.
    """
    passthrough_cols = [DATE, *path_keys, *keep]
    measure_cols = [
        *RISK_MEASURES,
        *(["other_stockout_prob"] if ALT_STOCK in df.columns else []),
    ]

    def compute_batch_risk(batches: Batches) -> Batches:
        running_total = np.zeros(sampling.n_scenarios)
        for batch in batches:
            arrays, measures = _to_numpy_arrays(batch), []
            starts, sizes = _find_group_spans(arrays)
            slice_starts = starts[
                np.unique(starts // sampling.rows_per_slice, return_index=True)[1]
            ]
            for batch_slice in _iter_slices(arrays, slice_starts):
                demand = sampling.demand(batch_slice)
                cumulative = _accumulate_demand(batch_slice, demand, running_total)
                running_total = cumulative[-1]
                measures.append(
                    _compute_risk_measures(batch_slice, demand, cumulative, interpolate)
                )
            columns = [
                *batch.select(passthrough_cols).take(starts).columns,
                *np.hstack(measures),
                sizes,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, names=[*passthrough_cols, *measure_cols, N_ROWS]
            )

    extra_fields = [*(f"{name} double" for name in measure_cols), f"{N_ROWS} bigint"]
    return _map_sorted_groups(
        df,
        path_keys,
        compute_batch_risk,
        _build_output_schema(df, passthrough_cols, extra_fields),
        per_date=True,
    )


def total_demand(
    df: DataFrame, path_keys: Sequence[str], variants: Mapping[str, SamplingSettings]
) -> DataFrame:
    """Return each path's last date, first ``DRAW_KEY`` and total demand per scenario.

    Each entry in ``variants`` produces an array column of that name with one total per scenario.
    """

    def sum_path_demand(batches: Batches) -> Batches:
        for batch in batches:
            arrays = _to_numpy_arrays(batch)
            starts, sizes = _find_group_spans(arrays)
            arrays["pool"] = np.repeat(np.arange(len(starts)), sizes)
            paths = batch.select([DATE, *path_keys]).take(starts + sizes - 1)
            paths = paths.append_column(DRAW_KEY, batch[DRAW_KEY].take(starts))
            for name, sampling in variants.items():
                totals = np.zeros((len(starts), sampling.n_scenarios))
                for batch_slice in _iter_slices(
                    arrays, range(0, len(batch), sampling.rows_per_slice)
                ):
                    group_ids, first_rows = np.unique(
                        batch_slice["pool"], return_index=True
                    )
                    totals[group_ids] += np.add.reduceat(
                        sampling.demand(batch_slice), first_rows
                    )
                paths = paths.append_column(name, pa.array(list(totals)))
            yield paths

    schema = _build_output_schema(
        df, [DATE, *path_keys, DRAW_KEY], [f"{name} array<double>" for name in variants]
    )
    return _map_sorted_groups(df, path_keys, sum_path_demand, schema, per_date=False)


def count_demand_in_bands(
    df: DataFrame, chunk_keys: Sequence[str], sampling: SamplingSettings
) -> DataFrame:
    """Count the occurrences (``n_draws``) of each sampled ``demand`` per chunk; a chunk must fit in one task.

    Rows must have ``bands``, an ascending array of ``low`` and ``high`` bounds. Demand outside the bands
    is clamped to the next higher bound, or to the last bound, so only in-band values stay distinct.
    """

    def count_chunk_draws(chunk: pa.RecordBatch) -> pa.RecordBatch:
        bands = chunk["bands"][0].as_py()
        demand = sampling.demand(_to_numpy_arrays(chunk)).ravel()
        clamped = np.full_like(demand, bands[-1]["high"])
        for band in reversed(bands):
            np.maximum(demand, band["low"], out=clamped, where=demand <= band["high"])
        values, counts = np.unique(clamped, return_counts=True)
        key_batch = chunk.select([DATE, *chunk_keys]).take(np.zeros(len(values), int))
        return key_batch.append_column("demand", pa.array(values)).append_column(
            "n_draws", pa.array(counts)
        )

    def count_batch_draws(batches: Batches) -> Batches:
        for batch in batches:
            for start, size in zip(*_find_group_spans(_to_numpy_arrays(batch))):
                yield count_chunk_draws(batch.slice(start, size))

    schema = _build_output_schema(
        df, [DATE, *chunk_keys], ["demand double", "n_draws bigint"]
    )
    return _map_sorted_groups(df, chunk_keys, count_batch_draws, schema, per_date=False)


def _map_sorted_groups(
    df: DataFrame,
    path_keys: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: StructType,
    per_date: bool,
) -> DataFrame:
    """Apply ``func`` to sorted Arrow batches of complete groups, with path starts and group ends flagged."""
    window = Window.partitionBy(*path_keys).orderBy(DATE, ROW_ORDER)
    is_group_end = lead(DRAW_KEY).over(window).isNull()
    if per_date:
        is_group_end |= ~lead(DATE).over(window).eqNullSafe(col(DATE))
    flagged = df.withColumns(
        {_OPENS_PATH: row_number().over(window) == 1, _CLOSES_POOL: is_group_end}
    )
    ordered = flagged.sortWithinPartitions(*path_keys, DATE, ROW_ORDER)
    return ordered.mapInArrow(
        lambda batches: func(_align_batches_to_groups(batches)), schema
    )


def _build_output_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_fields: Sequence[str]
) -> StructType:
    return StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(", ".join(extra_fields)),
        ]
    )


def _accumulate_demand(
    arrays: Arrays, demand: np.ndarray, running_total: np.ndarray
) -> np.ndarray:
    """Compute cumulative demand per path; a path that began in an earlier slice continues from ``running_total``."""
    cumulative = demand.copy()
    for start, end in pairwise(
        [0, *np.flatnonzero(arrays[_OPENS_PATH][1:]) + 1, len(demand)]
    ):
        if not arrays[_OPENS_PATH][start]:
            cumulative[start] += running_total
        elif PRIOR_DEMAND in arrays:
            cumulative[start] += arrays[PRIOR_DEMAND][start]
        np.cumsum(cumulative[start:end], axis=0, out=cumulative[start:end])
    return cumulative


def _compute_risk_measures(
    arrays: Arrays, demand: np.ndarray, cumulative: np.ndarray, interpolate: bool
) -> np.ndarray:
    """Return a matrix with one row per risk measure and one column per day."""
    starts, sizes = _find_group_spans(arrays)
    percentiles = np.empty((len(starts), len(_PERCENTILE_LEVELS)))
    for size in set(sizes.tolist()):
        day_indices = np.flatnonzero(sizes == size)
        samples = demand[starts[day_indices, None] + np.arange(size)].reshape(
            len(day_indices), -1
        )
        samples.sort()
        percentiles[day_indices] = _compute_percentiles(samples, interpolate)

    def daily_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.sum(axis=1), starts) / (sizes * demand.shape[1])

    stock = arrays[STOCK][:, None] - cumulative
    alt_stockout_prob = (
        [daily_mean(arrays[ALT_STOCK][:, None] < cumulative)]
        if ALT_STOCK in arrays
        else []
    )
    return np.vstack(
        [daily_mean(stock < 0), percentiles.T, daily_mean(stock), *alt_stockout_prob]
    )


def _compute_percentiles(sorted_values: np.ndarray, interpolate: bool) -> np.ndarray:
    """Compute percentiles of each sorted matrix row; sorting such short rows is much faster than ``np.quantile``."""
    n = sorted_values.shape[1]
    if not interpolate:
        return sorted_values[:, (n * _PERCENTILE_LEVELS - 1) // 100]
    index, remainder = np.divmod((n - 1) * _PERCENTILE_LEVELS, 100)
    lower = sorted_values[:, index]
    upper = sorted_values[:, np.minimum(index + 1, n - 1)]
    return lower + (upper - lower) * (remainder / 100)


def _align_batches_to_groups(batches: Batches) -> Batches:
    """Carry the rows of an incomplete group over to the next batch, so no group spans batches."""
    pending = []
    for batch in batches:
        n_complete_rows = _find_group_spans(
            _to_numpy_arrays(batch.select([_CLOSES_POOL]))
        )[1].sum()
        if n_complete_rows:
            yield pa.concat_batches([*pending, batch[:n_complete_rows]])
            pending = []
        pending.append(batch[n_complete_rows:])


def _find_group_spans(arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and row count of every complete group."""
    bounds = np.append(0, np.flatnonzero(arrays[_CLOSES_POOL]) + 1)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _iter_slices(arrays: Arrays, starts: Iterable[int]) -> Iterator[Arrays]:
    for start, end in pairwise([*starts, None]):
        yield {name: values[start:end] for name, values in arrays.items()}


def _to_numpy_arrays(batch: pa.RecordBatch) -> Arrays:
    """Convert the task input columns to NumPy; columns of equal-length arrays become matrices."""
    columns = set(batch.column_names)
    arrays = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in columns.intersection(_TASK_INPUTS)
    }
    for name in columns.intersection([ERRORS, ERROR_RANKS]):
        arrays[name] = batch[name].flatten().to_numpy().reshape(len(batch), -1)
    return arrays


# Serialize this module's code with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
