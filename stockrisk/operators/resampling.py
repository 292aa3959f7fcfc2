"""Demand scenarios bootstrapped from a model's observed forecast errors.

Errors grow with the forecast, so they are stratified by demand level. Within a level, they are ranked
and assigned round-robin to buckets of bounded size, so each bucket spans the whole distribution. A
forecast row samples a rank and is joined to the bucket containing it; its scenarios then sample from
that bucket. In every scenario, each error is drawn with exactly its empirical probability.

A bucket is many times larger than a forecast row, so the join is only a fallback. Units are integers and
a forest has finitely many predictions, so errors repeat. If the distinct values and their counts are
small enough to broadcast, each row stores only its bucket's ranks. Both methods give the same scenarios.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    every,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from stockrisk.functions.noise import (
    ERROR_RANKS,
    ERRORS,
    Sampler,
    build_error_lookup,
    resample_errors,
    resample_tally,
)
from stockrisk.functions.numbers import is_finite, integer_divide
from stockrisk.operators import groups
from stockrisk.operators.groups import RANK, SIZE, Groups, broadcast_if_small, rank_rows
from stockrisk.sources.scratch import materialize_as_parquet

_BUCKET_SIZE = 128

# An error lookup entry takes 16 bytes, far less than a row of a broadcast table.
_VALUES_PER_BROADCAST_ROW = 16


@dataclass(frozen=True, eq=False)
class ObservedErrors:
    """Error counts per demand level, a sampler for bucketed rows, and the stored buckets (``hands``) if needed.

    Integer unit counts span at most 31 levels.
    """

    sizes: Mapping[int, int]
    sample: Sampler
    hands: DataFrame | None = None

    def deal(self, forecast: DataFrame, draw_key: Column) -> DataFrame:
        """Assign each row an error bucket by hashing ``draw_key``. Empty levels use the nearest level with errors."""
        levels = sorted(self.sizes)
        nearest_levels = [
            min(levels, key=lambda other: abs(other - level))
            for level in range(levels[-1] + 1)
        ]
        row_level = least(demand_level(col("expected_demand")), lit(levels[-1]))
        n_errors = lit([self.sizes[level] for level in nearest_levels])[row_level]
        rank = pmod(xxhash64(draw_key, lit("hand")), n_errors) + 1
        if self.hands is None:
            offsets = [
                sum(self.sizes[other] for other in levels if other < level)
                for level in nearest_levels
            ]
            start = _bucket_id(rank - 1, n_errors)
            stride = _n_buckets(n_errors)
            ranks = array(
                lit(offsets)[row_level] + start,
                stride,
                integer_divide(n_errors - 1 - start, stride) + 1,
            )
            return forecast.withColumn(ERROR_RANKS, ranks)
        keyed = forecast.withColumns(
            {
                "_level": lit(nearest_levels)[row_level],
                "_hand": _bucket_id(rank, n_errors),
            }
        )
        buckets = broadcast_if_small(self.hands, sum(self.sizes.values()))
        return keyed.join(buckets, ["_level", "_hand"], "left").drop("_level", "_hand")


def build_observed_errors(scored: DataFrame) -> ObservedErrors:
    """Compute the errors of all held-out predictions and prepare them for resampling."""
    prediction = col("prediction")
    error = (col("label") - prediction).alias("error")
    errors = materialize_as_parquet(
        scored.select(demand_level(prediction).alias("_level"), error)
    )
    error_counts = materialize_as_parquet(errors.groupBy("_level", "error").count())
    all_finite = every(is_finite(col("error")).eqNullSafe(True))
    level_stats = (
        error_counts.groupBy("_level")
        .agg(F.sum("count"), count("*"), all_finite)
        .collect()
    )
    if not level_stats:
        raise ValueError("There are no held-out predictions to take errors from")
    levels, n_errors, n_distinct, finite_flags = zip(*level_stats)
    sizes = dict(zip(levels, n_errors))
    if sum(
        n_distinct
    ) > groups.MAX_BROADCAST_ROWS * _VALUES_PER_BROADCAST_ROW or not all(finite_flags):
        return ObservedErrors(sizes, resample_errors, _store_error_buckets(errors))
    sorted_counts = error_counts.toArrow().sort_by(
        [("_level", "ascending"), ("error", "ascending")]
    )
    lookup = build_error_lookup(
        sorted_counts["error"].to_numpy(), sorted_counts["count"].to_numpy()
    )
    return ObservedErrors(
        sizes,
        partial(resample_tally, scored.sparkSession.sparkContext.broadcast(lookup)),
    )


def demand_level(expected_demand: Column) -> Column:
    """Return the log2 demand level: 0 below two units, increasing by one for each doubling."""
    return length(F.bin(floor(greatest(expected_demand, lit(1.0))))) - 1


def _store_error_buckets(errors: DataFrame) -> DataFrame:
    ranked = rank_rows(errors, Groups.measure(errors, ["_level"]), ["error"])
    padding = array_repeat(lit(float("nan")), (_BUCKET_SIZE - count("*")).cast("int"))
    bucket = concat(sort_array(collect_list("error")), padding).alias(ERRORS)
    return materialize_as_parquet(
        ranked.groupBy("_level", _bucket_id(col(RANK), col(SIZE)).alias("_hand")).agg(
            bucket
        )
    )


def _bucket_id(rank: Column, n_errors: Column) -> Column:
    return rank % _n_buckets(n_errors)


def _n_buckets(n_errors: Column) -> Column:
    return integer_divide(n_errors - 1, _BUCKET_SIZE) + 1
