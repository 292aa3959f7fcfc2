"""Incremental refresh of the features affected by new and late-arriving sales.

A new row changes the features after it, which look back at most a week of rows. Monthly row counts
determine where that lookback starts in each series, so older partitions are never read. Dates are
represented as epoch days, with null dates sorting first to match the row order within a series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    trunc,
    unix_date,
    when,
)

from stockrisk.columns import DATE, SERIES_KEYS, SERIES_ROW, quoted
from stockrisk.operators.cleaning import all_present
from stockrisk.operators.features import AVERAGE_ROWS, LAGS, build_features
from stockrisk.operators.groups import (
    MAX_BROADCAST_ROWS,
    RANK,
    Groups,
    broadcast_if_small,
    rank_rows,
    cumulative_window,
)
from stockrisk.sources.scratch import materialize

# Partition column of the sales history: the first day of the month, as an epoch day.
MONTH = "month_start"

_NULL_DATE_SENTINEL = -(2**31)
_LOOKBACK_ROWS = max(*LAGS, AVERAGE_ROWS - 1)


def with_month(sales: DataFrame) -> DataFrame:
    """Add the ``MONTH`` partition column to cleaned sales."""
    return sales.withColumn(MONTH, _to_epoch_day(trunc(DATE, "month")))


def count_monthly_rows(sales: DataFrame) -> DataFrame:
    """Return ``n_rows`` and ``first_day`` of cleaned sales per series and ``month``."""
    return (
        with_month(sales.filter(all_present(*SERIES_KEYS)))
        .groupBy(*SERIES_KEYS, col(MONTH).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            F.min(_to_epoch_day(col(DATE))).alias("first_day"),
        )
    )


def find_restart_points(counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Find the restart point of each series with new rows, given monthly counts of all sales and new sales.

    Features change from ``first_new_day`` onward. Sales must be read starting at ``read_from``,
    and ``n_skipped`` is the number of rows before that day.
    """
    changed_series = new_counts.groupBy(*SERIES_KEYS).agg(
        F.min("first_day").alias("first_new_day")
    )
    n_skipped = col("n_skipped")
    return (
        counts.groupBy(*SERIES_KEYS, "month")
        .agg(F.sum("n_rows").alias("n_rows"))
        .join(changed_series, list(SERIES_KEYS))
        .filter(col("month") <= col("first_new_day"))
        .withColumn(
            "n_skipped",
            F.sum("n_rows").over(cumulative_window(SERIES_KEYS, ["month"]))
            - col("n_rows"),
        )
        .withColumn(
            "n_context",
            F.max(n_skipped).over(Window.partitionBy(*SERIES_KEYS)) - n_skipped,
        )
        .filter((col("n_context") >= _LOOKBACK_ROWS) | (n_skipped == 0))
        .groupBy(*SERIES_KEYS, "first_new_day")
        .agg(F.max("month").alias("read_from"), F.max(n_skipped).alias("n_skipped"))
    )


def filter_sales_for_refresh(history: DataFrame, restarts: DataFrame) -> DataFrame:
    """Filter ``history``, partitioned by ``MONTH``, to rows at or after each series' restart point.

    Partitions before the earliest restart are pruned, and most other unneeded rows are filtered out
    during the scan, before the join that applies the exact per-series bounds.
    """
    candidates, n_series = _prefilter_by_lower_bound(
        history, col(MONTH), restarts, "read_from"
    )
    return (
        candidates.join(
            broadcast_if_small(restarts.select(*SERIES_KEYS, "read_from"), n_series),
            list(SERIES_KEYS),
        )
        .filter(col(MONTH) >= col("read_from"))
        .select(*map(quoted, history.columns))
        .drop(MONTH)
    )


def find_stale_feature_candidates(
    features: DataFrame, restarts: DataFrame
) -> DataFrame:
    """Return a tight superset of the rows that :func:`recompute_changed_features` replaces, without a shuffle."""
    return _prefilter_by_lower_bound(
        features, _to_epoch_day(col(DATE)), restarts, "first_new_day"
    )[0]


def recompute_changed_features(history: DataFrame, restarts: DataFrame) -> DataFrame:
    """Recompute each changed series' features from its first new day. Results match a full rebuild."""
    features = build_features(materialize(filter_sales_for_refresh(history, restarts)))
    return (
        features.join(broadcast_if_small(restarts, restarts.count()), list(SERIES_KEYS))
        .filter(unix_date(DATE) >= col("first_new_day"))
        .withColumn(SERIES_ROW, col(SERIES_ROW) + col("n_skipped"))
        .select(*map(quoted, features.columns))
    )


def _prefilter_by_lower_bound(
    df: DataFrame, day: Column, restarts: DataFrame, bound_column: str
) -> tuple[DataFrame, int]:
    """Return a superset of the rows with ``day`` at or after their series' bound, and the series count.

    Nearly all series in ``restarts`` restart near the end of the history and share one lower bound.
    Those that start earliest keep their individual bounds, up to the broadcast limit.
    """
    lower_bound = col(bound_column)
    bounds = restarts.select(*SERIES_KEYS, lower_bound)
    ranked_bounds = rank_rows(
        bounds.groupBy(lower_bound).count(), Groups(()), [lower_bound], weight="count"
    )
    within_broadcast_limit = col(RANK) - col("count") <= MAX_BROADCAST_ROWS
    min_bound, shared_bound, n_series = ranked_bounds.agg(
        F.min(lower_bound),
        F.max(when(within_broadcast_limit, lower_bound)),
        F.sum("count"),
    ).first()
    filtered = (
        df.filter(day >= lit(min_bound))
        .join(
            broadcast(bounds.filter(lower_bound < shared_bound)),
            list(SERIES_KEYS),
            "left",
        )
        .filter(day >= coalesce(lower_bound, lit(shared_bound)))
    )
    return filtered.select(*map(quoted, df.columns)), n_series or 0


def _to_epoch_day(day: Column) -> Column:
    return coalesce(unix_date(day), lit(_NULL_DATE_SENTINEL))
