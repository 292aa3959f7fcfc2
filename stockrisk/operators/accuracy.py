"""Evaluate past forecasts and risk runs against actual sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, struct, try_divide

from stockrisk.columns import DATE, PRODUCT, SERIES_DAY_KEYS
from stockrisk.operators.cleaning import (
    all_present,
    corrected_units,
    filter_keyed_sales,
)
from stockrisk.operators.forecasts import get_planned_demand
from stockrisk.operators.selection import deduplicate_by_precedence


def forecast_accuracy(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute bias and error metrics of the latest forecasts per product, over days that have actuals."""
    joined = get_planned_demand(forecasts).join(
        _get_actuals_in_period(forecasts, sales), list(SERIES_DAY_KEYS)
    )
    error = col("expected_demand") - col("units")
    return joined.groupBy(PRODUCT).agg(
        count("*").alias("n_pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        try_divide(F.sum(F.abs(error)), F.sum("units")).alias("wape"),
    )


def band_calibration(risk_history: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute the fraction of actuals at or below the p50 and p95 demand quantiles for each risk run."""
    dedup_keys = [*SERIES_DAY_KEYS, "processed_at"]
    quantile_cols = ["demand_p95", "demand_p50"]
    published = risk_history.filter(
        all_present(*SERIES_DAY_KEYS, *quantile_cols)
    ).select(*dedup_keys, *quantile_cols)
    joined = deduplicate_by_precedence(published, dedup_keys, quantile_cols).join(
        _get_actuals_in_period(risk_history, sales), list(SERIES_DAY_KEYS)
    )
    return joined.groupBy("processed_at").agg(
        count("*").alias("n_pairs"),
        avg((col("units") <= col("demand_p50")).cast("int")).alias("within_p50"),
        avg((col("units") <= col("demand_p95")).cast("int")).alias("within_p95"),
    )


def _get_actuals_in_period(period_df: DataFrame, sales: DataFrame) -> DataFrame:
    """Return corrected units in the date range of ``period_df``, without shuffling the rest of the history."""
    bounds = period_df.agg(
        struct(F.min(DATE).alias("first"), F.max(DATE).alias("last"))
    ).scalar()
    return corrected_units(
        filter_keyed_sales(sales).filter(
            col(DATE).between(bounds["first"], bounds["last"])
        )
    )
