"""Inference with a fitted demand model: future demand and promotion impact."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, date_add, lit, posexplode

from stockrisk.columns import DATE, SERIES_KEYS, SERIES_DAY_KEYS, SERIES_ROW
from stockrisk.operators.features import (
    AVERAGE_ROWS,
    LAGS,
    MOVING_AVERAGE,
    calendar_columns,
    get_last_rows,
)
from stockrisk.operators.models import FOREST_INPUTS, score
from stockrisk.sources.scratch import materialize

FORECAST_DAYS = 14

# The lags required to derive all features for subsequent days.
ALL_LAGS = tuple(range(1, max(LAGS) + 1))

_RECENT_UNITS_COLUMNS = ["units", *(f"lag_{offset}" for offset in ALL_LAGS)]

# Truncate lineage after this many steps; longer query plans are slow to build and too large to compile well.
_STEPS_PER_PLAN = 7


def build_baseline_forecast(features: DataFrame) -> DataFrame:
    """Return the moving average of the last feature row per series and date as ``expected_demand``."""
    baseline = features.select(
        *SERIES_DAY_KEYS, SERIES_ROW, col(MOVING_AVERAGE).alias("expected_demand")
    )
    return get_last_rows(baseline, [*SERIES_KEYS, DATE]).drop(SERIES_ROW)


def forecast_future(
    model: PipelineModel, features: DataFrame, n_days: int = FORECAST_DAYS
) -> DataFrame:
    """Recursively forecast ``n_days`` past each series' last feature row, feeding predictions back as sales.

    ``features`` must include :data:`ALL_LAGS`, so that each series' state fits in one row and all
    steps run without a shuffle. Price and promotion are held constant.
    """
    if n_days < 1:
        raise ValueError("At least one day must be forecast")
    static_columns = [*SERIES_KEYS, "unit_price", "on_promo"]
    last_rows = get_last_rows(
        features.select(*static_columns, DATE, SERIES_ROW, *_RECENT_UNITS_COLUMNS)
    )

    def build_state_columns(
        day: Column, units_columns: list[str], predictions: Column
    ) -> list[Column | str]:
        units = [col(name).cast("double") for name in units_columns]
        return [
            *static_columns,
            day.alias(DATE),
            *(value.alias(name) for value, name in zip(units, _RECENT_UNITS_COLUMNS)),
            (sum(units[:AVERAGE_ROWS]) / AVERAGE_ROWS).alias(MOVING_AVERAGE),
            *(value.alias(name) for name, value in calendar_columns(day).items()),
            predictions.alias("predictions"),
        ]

    state = last_rows.select(
        *build_state_columns(
            col(DATE), _RECENT_UNITS_COLUMNS, array().cast("array<double>")
        )
    )
    next_state_columns = build_state_columns(
        date_add(DATE, 1),
        ["prediction", *_RECENT_UNITS_COLUMNS],
        concat("predictions", array("prediction")),
    )
    for step_index in range(n_days):
        if step_index and step_index % _STEPS_PER_PLAN == 0:
            state = materialize(state)
        state = model.transform(state).select(*next_state_columns)
    step = col("index") + 1
    return state.select(
        *SERIES_KEYS, DATE, posexplode("predictions").alias("index", "expected_demand")
    ).select(
        *SERIES_KEYS,
        step.alias("step"),
        date_add(DATE, step - n_days).alias("forecast_date"),
        "expected_demand",
    )


def predict_promo_impact(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict each series' demand after its last feature row, with and without a promotion."""
    last_rows = get_last_rows(
        features.select(*SERIES_DAY_KEYS, SERIES_ROW, *FOREST_INPUTS)
    )
    last_rows = last_rows.withColumn("actual_promo", col("on_promo"))
    for on_promo, output_column in enumerate(["demand_regular", "demand_promo"]):
        last_rows = score(
            model, last_rows.withColumn("on_promo", lit(on_promo)), output_column
        )
    return last_rows.select(
        *SERIES_KEYS,
        DATE,
        col("actual_promo").alias("on_promo"),
        MOVING_AVERAGE,
        "demand_regular",
        "demand_promo",
        (col("demand_promo") - col("demand_regular")).alias("extra_units"),
    )
