"""Live views of the sales and forecast streams.

Each takes a streaming DataFrame and a ``root`` folder for its tables and progress. Starting it
again on the same folder resumes it. No row is too late, and arrival order does not matter.
The tables are partitioned by ``period`` or into ``n_buckets``, which must not change for one ``root``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stockrisk.columns import DATE, SERIES_KEYS, SERIES_DAY_KEYS, STORE
from stockrisk.functions.numbers import sum_ignoring_nan
from stockrisk.operators.cleaning import corrected_units, filter_keyed_sales
from stockrisk.operators.features import newest_features, recent_days
from stockrisk.operators.forecasts import latest_forecasts, get_planned_demand
from stockrisk.operators.inventory import (
    get_latest_stock_counts,
    find_stockout_alerts,
    get_units_since_count,
)
from stockrisk.operators.risk import compute_horizon_risk
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.operators.selection import deduplicate_by_precedence
from stockrisk.sources.scratch import materialize
from stockrisk.sources.versioned import (
    DEFAULT_BUCKETS,
    partition_by_period,
    partition_by_series,
)
from stockrisk.streaming.live_table import LiveTable, derive_from_stream, reduce_stream


def start_live_sales(
    sales: DataFrame, root: str, interval: str | None = None, period: str = "month"
) -> LiveTable:
    """The figures loaded last for every series and day."""

    def latest(rows: DataFrame) -> DataFrame:
        return deduplicate_by_precedence(
            rows, SERIES_DAY_KEYS, ["ingested_at", "units", "unit_price", "revenue"]
        )

    figures = _select_keyed_sales(sales, "unit_price", "revenue", "ingested_at")
    return reduce_stream(
        figures, root, SERIES_DAY_KEYS, partition_by_period(period), latest, interval
    )


def start_live_daily_totals(
    sales: DataFrame, root: str, interval: str | None = None, period: str = "month"
) -> LiveTable:
    """Units and revenue per store and day, counting a row that is sent again only once."""

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(STORE, DATE).agg(
            count("*").alias("n_rows"),
            F.sum("units").alias("total_units"),
            sum_ignoring_nan(col("revenue")).alias("total_revenue"),
        )

    return derive_from_stream(
        _select_keyed_sales(sales, "revenue"),
        root,
        keys=[STORE, DATE],
        partition=partition_by_period(period),
        reduce=lambda rows: rows.distinct(),
        derive=totals,
        interval=interval,
    )


def start_live_features(
    sales: DataFrame,
    root: str,
    interval: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> LiveTable:
    """Each series' newest lags and moving average, from a ledger of eight days per series."""
    return derive_from_stream(
        _select_keyed_sales(sales, "ingested_at"),
        root,
        keys=SERIES_KEYS,
        partition=partition_by_series(n_buckets),
        reduce=recent_days,
        derive=newest_features,
        interval=interval,
    )


def start_live_alerts(
    sales: DataFrame,
    stock_counts: DataFrame,
    root: str,
    interval: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> LiveTable:
    """The series that have sold more than was counted; corrections may move or withdraw an alert.

    The counts are fixed for the life of ``root``, as only the sales after them are kept.
    """
    counts = materialize(get_latest_stock_counts(stock_counts))
    return derive_from_stream(
        _select_keyed_sales(sales, "ingested_at"),
        root,
        keys=SERIES_KEYS,
        partition=partition_by_series(n_buckets),
        admit=lambda rows: get_units_since_count(rows, counts),
        reduce=corrected_units,
        derive=lambda days: find_stockout_alerts(days, counts),
        interval=interval,
    )


def start_live_risk(
    forecasts: DataFrame,
    root: str,
    settings: RiskSettings = RiskSettings(),
    interval: str | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
) -> LiveTable:
    """Each series' risk at the end of its forecast, assessed again whenever that is revised."""
    return derive_from_stream(
        forecasts,
        root,
        keys=SERIES_KEYS,
        partition=partition_by_series(n_buckets),
        reduce=latest_forecasts,
        derive=lambda current: compute_horizon_risk(
            get_planned_demand(current), settings
        ),
        interval=interval,
    )


def _select_keyed_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Filter and project on the stream itself, where it still reaches the scan."""
    return filter_keyed_sales(sales).select(*SERIES_DAY_KEYS, "units", *columns)
