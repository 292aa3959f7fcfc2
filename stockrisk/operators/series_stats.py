"""Per-series statistics: linear trend, exponential smoothing and volatility.

All are computed from corrected units, so each series has at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    regr_r2,
    regr_slope,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from stockrisk.columns import DATE, SERIES_KEYS
from stockrisk.functions.numbers import snap_to_zero
from stockrisk.operators.cleaning import corrected_units, partition_by_series
from stockrisk.operators.features import AVERAGE_ROWS


def fit_trends(sales: DataFrame) -> DataFrame:
    """Fit a least-squares regression of units on days since the first date, per series."""
    epoch_day = unix_date(DATE)
    units = col("units")
    has_variance = F.min(units) < F.max(units)
    slope = when(has_variance, regr_slope(units, epoch_day)).otherwise(0.0)
    mean_day_offset = (F.sum(epoch_day) - count("*") * F.min(epoch_day)) / count("*")
    return (
        corrected_units(partition_by_series(sales))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(DATE).alias("first_date"),
            count("*").alias("n_days"),
            snap_to_zero(avg(units) - slope * mean_day_offset).alias("intercept"),
            snap_to_zero(slope).alias("slope"),
            snap_to_zero(when(has_variance, regr_r2(units, epoch_day))).alias("r2"),
        )
        .filter(col("n_days") >= 2)
    )


def smooth_demand(
    sales: DataFrame, alphas: Sequence[float] = (0.125, 0.25, 0.5)
) -> DataFrame:
    """Fit exponential smoothing per series, choosing the alpha with the lowest one-step-ahead RMSE."""
    history = sort_array(collect_list(struct(DATE, "units")))["units"]
    series_histories = (
        corrected_units(partition_by_series(sales))
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("n_days"), history.alias("history"))
        .filter(col("n_days") >= 2)
    )
    candidate_fits = array(
        *(_fit_exponential_smoothing(col("history"), alpha) for alpha in alphas)
    )
    best_fits = series_histories.select(
        *SERIES_KEYS, "n_days", inline(array(array_min(candidate_fits)))
    )
    return best_fits.select(
        *SERIES_KEYS,
        "n_days",
        "alpha",
        snap_to_zero(col("level")).alias("next_demand"),
        snap_to_zero(sqrt(col("squared_error") / (col("n_days") - 1))).alias("rmse"),
    )


def compute_demand_volatility(sales: DataFrame) -> DataFrame:
    """Compute the volatility of each series' units relative to their mean over the previous seven rows."""
    window = (
        Window.partitionBy(*SERIES_KEYS).orderBy(DATE).rowsBetween(-AVERAGE_ROWS, -1)
    )
    moving_average = when(
        count("*").over(window) == AVERAGE_ROWS, avg("units").over(window)
    )
    return (
        corrected_units(partition_by_series(sales))
        .withColumn("ratio", try_divide("units", moving_average))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("ratio").alias("n_ratios"),
            avg("ratio").alias("mean_ratio"),
            snap_to_zero(stddev_samp("ratio")).alias("volatility"),
        )
        .filter(col("n_ratios") >= 2)
    )


def _fit_exponential_smoothing(history: Column, alpha: float) -> Column:
    """Smooth ``history`` with one alpha. The returned struct's field order determines how fits are ranked."""

    def build_state(squared_error: Column, level: Column) -> Column:
        return struct(
            squared_error.alias("squared_error"),
            lit(float(alpha)).alias("alpha"),
            level.alias("level"),
        )

    def update_state(state: Column, units: Column) -> Column:
        error = units - state["level"]
        return build_state(
            state["squared_error"] + error * error, state["level"] + alpha * error
        )

    return aggregate(
        history, build_state(lit(0.0), history[0].cast("double")), update_state
    )
