"""Validate the planners' forecasts and select the latest version of each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from stockrisk.columns import DATE, SERIES_KEYS, SERIES_DAY_KEYS
from stockrisk.functions.numbers import is_finite
from stockrisk.operators.cleaning import all_present
from stockrisk.operators.selection import deduplicate_by_precedence


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the most recently issued valid forecast per series and day, breaking ties by highest demand."""
    valid_forecasts = forecasts.filter(_is_valid_forecast()).select(
        *SERIES_DAY_KEYS, "expected_demand", "issued_at"
    )
    return deduplicate_by_precedence(
        valid_forecasts, [*SERIES_KEYS, DATE], ["issued_at", "expected_demand"]
    )


def get_planned_demand(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast demand per series and day, with negative values clipped to zero."""
    demand = greatest("expected_demand", lit(0.0))
    return latest_forecasts(forecasts).select(
        *SERIES_DAY_KEYS, demand.alias("expected_demand")
    )


def find_invalid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return invalid forecasts with a rejection ``reason`` of ``key`` or ``demand``.

    Treating missing demand as zero would wrongly report a series with no data as safe.
    """
    reason = when(_has_key(), "demand").otherwise("key")
    return forecasts.filter(~_is_valid_forecast().eqNullSafe(True)).withColumn(
        "reason", reason
    )


def _has_key() -> Column:
    return all_present(*SERIES_DAY_KEYS, "issued_at")


def _is_valid_forecast() -> Column:
    return _has_key() & is_finite(col("expected_demand"))
