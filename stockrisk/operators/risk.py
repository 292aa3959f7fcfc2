"""Stock-out risk from a demand forecast.

Stock is compared with cumulative demand through each date, so ``stockout_prob`` is the probability of
running out *by* that date. ``demand_p50`` and ``demand_p95`` describe demand on that date alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, inline, lit, size, struct

from stockrisk.columns import DATE, PRODUCT, RISK_MEASURES, SERIES_KEYS, SERIES_ROW
from stockrisk.functions.noise import NormalNoise
from stockrisk.operators.groups import RANK, Groups, rank_rows, repartition_by_keys
from stockrisk.operators.paths import (
    DRAW_KEY,
    N_ROWS,
    ALT_STOCK,
    STOCK,
    ROW_ORDER,
    SamplingSettings,
    compute_path_risk,
    total_demand,
)
from stockrisk.operators.pieces import compute_risk_in_chunks
from stockrisk.operators.resampling import ObservedErrors
from stockrisk.operators.scenarios import (
    RiskSettings,
    require_expected_demand,
    forecast_draw_key,
)

# Product-level planning assumes higher volatility and a strictly positive standard deviation.
PRODUCT_SETTINGS = RiskSettings(volatility=0.2, min_deviation=1e-6)

# The deterministic scenario in which demand equals the forecast.
_AS_FORECAST = "as_forecast"


def compute_stockout_risk(
    forecast: DataFrame,
    settings: RiskSettings = RiskSettings(),
    keys: Sequence[str] = SERIES_KEYS,
    errors: ObservedErrors | None = None,
) -> DataFrame:
    """Compute the risk table for any forecast, returning one row per series and date.

    Rows with duplicate dates all consume stock, and their scenarios are pooled. They are ordered by
    ``series_row``, or by demand if that column is absent. If ``errors`` is given, scenarios resample
    it instead of using normal noise. If dates are unique per series, use :func:`compute_daily_risk`
    to skip the check for oversized series.
    """
    if SERIES_ROW in forecast.columns:
        series = Groups.of_numbered(forecast, keys, SERIES_ROW)
    else:
        series = Groups.measure(forecast, keys)
        ranked = rank_rows(
            series.gather(forecast), series.refine(forecast, DATE), ["expected_demand"]
        )
        forecast = ranked.withColumnRenamed(RANK, SERIES_ROW)
    prepared = _prepare_forecast(forecast, keys, settings.seed, turn=col(SERIES_ROW))
    sampling = SamplingSettings(
        settings.noise.sample if errors is None else errors.sample, settings.n_scenarios
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df if errors is None else errors.deal(df, col(DRAW_KEY))

    return series.route(
        prepared.withColumn(STOCK, lit(float(settings.opening_stock))),
        whole=lambda df: compute_path_risk(
            assign_buckets(repartition_by_keys(df, keys, series.n_rows)), keys, sampling
        ).drop(N_ROWS),
        split=lambda df: compute_risk_in_chunks(
            assign_buckets(df), keys, sampling, series.n_oversized_rows
        ),
    )


def compute_daily_risk(
    forecast: DataFrame,
    settings: RiskSettings = RiskSettings(),
    keys: Sequence[str] = SERIES_KEYS,
    stock: Column | None = None,
    keep: Sequence[str] = (),
    interpolate: bool = False,
    other_stock: Column | None = None,
) -> DataFrame:
    """Compute the risk table for a forecast that has one row per series and date.

    ``stock`` is the series' cumulative supply through each row and defaults to the opening stock.
    If given, ``other_stock`` is evaluated against the same scenarios to produce ``other_stockout_prob``.
    The ``keep`` columns are passed through.
    """
    stock_columns = {
        STOCK: lit(settings.opening_stock) if stock is None else stock,
        ALT_STOCK: other_stock,
    }
    stock_columns = {
        name: units.cast("double")
        for name, units in stock_columns.items()
        if units is not None
    }
    prepared = _prepare_forecast(
        forecast.withColumns(stock_columns),
        keys,
        settings.seed,
        carried=[*keep, *stock_columns],
    )
    sampling = SamplingSettings(settings.noise.sample, settings.n_scenarios)
    return compute_path_risk(prepared, keys, sampling, keep, interpolate).drop(N_ROWS)


def compute_product_risk(
    forecast: DataFrame, settings: RiskSettings = PRODUCT_SETTINGS
) -> DataFrame:
    """Compute risk per product and date, with stock pooled across stores and percentiles interpolated."""
    pooled = forecast.groupBy(PRODUCT, DATE).agg(
        F.sum(require_expected_demand()).alias("expected_demand")
    )
    risk = compute_daily_risk(
        repartition_by_keys(pooled, [PRODUCT]), settings, [PRODUCT], interpolate=True
    )
    return risk.select(PRODUCT, DATE, *RISK_MEASURES)


def compute_horizon_risk(
    forecast: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute each series' risk on its last date, given one forecast row per series and date."""
    sampling = SamplingSettings(settings.noise.sample, settings.n_scenarios)
    totals = _simulate_series_totals(forecast, settings.seed, {"drawn": sampling})
    mean_demand = aggregate(
        "drawn", lit(0.0), lambda total, value: total + value
    ) / size("drawn")
    return totals.select(
        *SERIES_KEYS,
        col(DATE).alias("last_date"),
        "total_demand",
        _fraction_above("drawn", settings.opening_stock).alias("stockout_prob"),
        (settings.opening_stock - mean_demand).alias("expected_stock"),
    )


def compute_risk_sensitivity(
    forecast: DataFrame,
    volatilities: Sequence[float] = (0.0, 0.15, 0.2),
    opening_stocks: Sequence[int] = (250, 500, 1000),
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Compute each series' final stock-out probability over a grid of volatilities and opening stocks.

    The forecast must have one row per series and date. All grid cells share the same random draws, so
    they differ only by their parameters. ``settings`` supplies the seed and the number of scenarios.
    """
    variant_names = {
        volatility: f"drawn_{index}"
        for index, volatility in enumerate(volatilities)
        if volatility
    }
    variants = {
        name: SamplingSettings(NormalNoise(volatility).sample, settings.n_scenarios)
        for volatility, name in variant_names.items()
    }
    grid = [
        struct(
            lit(volatility).cast("decimal(3,2)").alias("volatility"),
            lit(stock).alias("opening_stock"),
            "total_demand",
            _fraction_above(variant_names.get(volatility, _AS_FORECAST), stock).alias(
                "stockout_prob"
            ),
        )
        for volatility in volatilities
        for stock in opening_stocks
    ]
    return _simulate_series_totals(forecast, settings.seed, variants).select(
        *SERIES_KEYS, inline(array(*grid))
    )


def _simulate_series_totals(
    forecast: DataFrame, seed: int, variants: Mapping[str, SamplingSettings]
) -> DataFrame:
    """Return each series' total demand per scenario, plus the forecast total as ``total_demand``."""
    prepared = _prepare_forecast(forecast, SERIES_KEYS, seed)
    totals = total_demand(
        prepared,
        SERIES_KEYS,
        {**variants, _AS_FORECAST: SamplingSettings(NormalNoise(0.0).sample, 1)},
    )
    return totals.withColumn("total_demand", col(_AS_FORECAST)[0])


def _fraction_above(totals_column: str, stock: float) -> Column:
    return size(F.filter(totals_column, lambda total: total > stock)) / size(
        totals_column
    )


def _prepare_forecast(
    forecast: DataFrame,
    keys: Sequence[str],
    seed: int,
    turn: Column | int = 1,
    carried: Sequence[str] = (),
) -> DataFrame:
    demand = require_expected_demand().alias("expected_demand")
    draw_key = forecast_draw_key(seed, keys, turn).alias(DRAW_KEY)
    return forecast.select(
        DATE, *keys, *carried, demand, draw_key, lit(turn).alias(ROW_ORDER)
    )
