"""Simulated and planner-supplied demand scenarios, with one row per series, scenario and date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    raise_error,
    sequence,
    when,
)

from stockrisk.columns import (
    DATE,
    DEMAND_PERCENTILES,
    SCENARIO,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
)
from stockrisk.functions.noise import (
    NormalNoise,
    build_rng_key,
    random_bits,
    standard_normal,
)
from stockrisk.functions.numbers import is_finite
from stockrisk.operators.cleaning import all_present, filter_keyed_sales
from stockrisk.operators.groups import (
    Groups,
    percentile_of_ranked,
    rank_rows,
    cumulative_window,
)
from stockrisk.operators.selection import deduplicate_by_precedence

# Default opening stock, in units, for a series with no stock count.
OPENING_STOCK = 500


@dataclass(frozen=True)
class RiskSettings:
    """Settings for simulating demand around a forecast and projecting the remaining stock.

    ``volatility`` is the standard deviation of daily demand as a fraction of the forecast.
    ``min_deviation`` is a lower bound on the standard deviation, in units.
    """

    n_scenarios: int = 100
    volatility: float = 0.15
    opening_stock: float = OPENING_STOCK
    seed: int = 42
    min_deviation: float = 0.0

    def __post_init__(self) -> None:
        if self.n_scenarios < 1:
            raise ValueError("At least one scenario is needed")
        if not (self.volatility >= 0 and self.min_deviation >= 0):
            raise ValueError("Volatility and minimum deviation must be zero or more")

    @property
    def noise(self) -> NormalNoise:
        return NormalNoise(self.volatility, self.min_deviation)


def expand_scenarios(
    df: DataFrame, n_scenarios: int = RiskSettings.n_scenarios
) -> DataFrame:
    """Explode each row into one row per zero-based ``scenario_id``, without a join or shuffle."""
    if n_scenarios < 1:
        raise ValueError("At least one scenario is needed")
    scenario_ids = sequence(lit(0).cast("long"), lit(n_scenarios - 1))
    return df.withColumn(SCENARIO, explode(scenario_ids))


def forecast_draw_key(
    seed: int, keys: Sequence[str], occurrence: Column | int = 1
) -> Column:
    """Build the RNG key for a forecast row; ``occurrence`` distinguishes rows with the same date.

    The key excludes the forecast value, so revising a forecast does not change its random draws.
    """
    return build_rng_key(seed, *keys, DATE, lit(occurrence).cast("long"))


def require_expected_demand() -> Column:
    """Return ``expected_demand``, failing the job on null or non-finite values, which would hide risk."""
    expected_demand = col("expected_demand").cast("double")
    error = raise_error(
        "expected_demand must be a finite number; set unusable forecasts aside"
    )
    return when(is_finite(expected_demand), expected_demand).otherwise(error)


def perturb_demand(
    scenarios: DataFrame,
    settings: RiskSettings = RiskSettings(),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add simulated ``demand`` to an expanded forecast with one row per series, date and scenario.

    Given the same settings, these scenarios match the ones the risk operators simulate.
    """
    z = standard_normal(
        random_bits(forecast_draw_key(settings.seed, keys), col(SCENARIO))
    )
    return scenarios.withColumn(
        "demand", settings.noise.column(require_expected_demand(), z)
    )


def filter_valid_scenarios(scenarios: DataFrame) -> DataFrame:
    """Keep rows with a complete key and finite, non-negative demand."""
    demand = col("demand")
    return scenarios.filter(
        all_present(*SERIES_DAY_KEYS, SCENARIO) & is_finite(demand) & (demand >= 0)
    )


def aggregate_daily_demand(
    scenarios: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Sum demand by ``keys``, scenario and date."""
    return scenarios.groupBy(DATE, *keys, SCENARIO).agg(F.sum("demand").alias("demand"))


def with_cumulative_demand(
    scenarios: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the running total ``cum_demand``. Expects one row per ``keys``, scenario and date."""
    window = cumulative_window([*keys, SCENARIO], [DATE])
    return scenarios.withColumn("cum_demand", F.sum("demand").over(window))


def project_stock(
    scenarios: DataFrame, opening_stock: float = OPENING_STOCK
) -> DataFrame:
    """Add the stock remaining after ``cum_demand``, and flag a stockout if it is strictly negative."""
    stock = float(opening_stock) - col("cum_demand")
    return scenarios.withColumns(
        {"projected_stock": stock, "stockout": (stock < 0).cast("int")}
    )


def compute_scenario_stock(
    scenarios: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    opening_stock: float = OPENING_STOCK,
) -> DataFrame:
    """Compute cumulative demand and projected stock for each planner-supplied scenario."""
    valid_scenarios = filter_valid_scenarios(scenarios)
    return _project_scenario_paths(
        valid_scenarios, Groups.measure(valid_scenarios, keys), opening_stock
    )


def compute_scenario_risk(
    scenarios: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    opening_stock: float = OPENING_STOCK,
    interpolate: bool = False,
) -> DataFrame:
    """Compute the risk table for planner-supplied scenarios, in one shuffle unless a series is oversized."""
    valid_scenarios = filter_valid_scenarios(scenarios)
    series_groups = Groups.measure(valid_scenarios, keys)
    projections = _project_scenario_paths(valid_scenarios, series_groups, opening_stock)
    return summarize_risk(
        projections, keys, interpolate, series_groups.refine(projections, DATE)
    )


def summarize_risk(
    projections: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    interpolate: bool = False,
    days: Groups | None = None,
) -> DataFrame:
    """Aggregate projections into a risk table, with exact percentiles for any number of scenarios.

    Pass ``days`` to reuse ``Groups`` already measured by date and ``keys``.
    """
    group_keys = [DATE, *keys]
    ranked_projections = rank_rows(
        projections, days or Groups.measure(projections, group_keys), ["demand"]
    )
    return ranked_projections.groupBy(*group_keys).agg(
        count("*").alias("n_scenarios"),
        avg("stockout").alias("stockout_prob"),
        *demand_percentiles(interpolate),
        avg("projected_stock").alias("expected_stock"),
    )


def demand_percentiles(interpolate: bool = False) -> list[Column]:
    """Build the ``demand`` percentile aggregates for groups already ranked by demand."""
    return [
        percentile_of_ranked(col("demand"), percent, interpolate).alias(name)
        for name, percent in DEMAND_PERCENTILES.items()
    ]


def find_first_stockout_dates(projections: DataFrame) -> DataFrame:
    """Return each series' earliest stockout date and the date by which at least half its scenarios stock out."""
    first_stockouts = projections.groupBy(*SERIES_KEYS, SCENARIO).agg(
        F.min(when(col("stockout") == 1, col(DATE))).alias("out_on")
    )
    counts_by_date = first_stockouts.groupBy(*SERIES_KEYS, "out_on").count()
    stockout_date = col("out_on")
    ranked_dates = rank_rows(
        counts_by_date,
        Groups(SERIES_KEYS),
        [stockout_date.asc_nulls_last()],
        weight="count",
    )
    return ranked_dates.groupBy(*SERIES_KEYS).agg(
        F.sum("count").alias("n_scenarios"),
        F.sum(when(stockout_date.isNotNull(), col("count")).otherwise(0)).alias(
            "n_stockouts"
        ),
        F.min(stockout_date).alias("earliest_date"),
        percentile_of_ranked(stockout_date, 50).alias("median_date"),
    )


def compute_service_level_stock(
    scenarios: DataFrame, percent: int = 95, opening_stock: int = OPENING_STOCK
) -> DataFrame:
    """Compute the stock, in whole units, needed to cover ``percent`` of each series' scenarios.

    Also reports the units needed beyond ``opening_stock`` and the service level at ``opening_stock``.
    """
    totals = _aggregate_scenario_totals(scenarios).drop("first_date")
    total_demand = col("total_demand")
    required_stock = ceil(percentile_of_ranked(total_demand, percent))
    series_groups = Groups.measure(
        filter_valid_scenarios(scenarios), SERIES_KEYS
    ).refine(totals)
    ranked_totals = rank_rows(totals, series_groups, [total_demand])
    return ranked_totals.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_scenarios"),
        required_stock.alias("required_stock"),
        greatest(required_stock - opening_stock, lit(0)).alias("extra_units"),
        avg((total_demand <= opening_stock).cast("int")).alias(
            f"service_at_{opening_stock}"
        ),
    )


def estimate_lost_revenue(
    scenarios: DataFrame, sales: DataFrame, opening_stock: float = OPENING_STOCK
) -> DataFrame:
    """Multiply mean unmet demand by the latest unit price as of each series' first scenario date."""
    shortfall = greatest(col("total_demand") - opening_stock, lit(0.0))
    losses = (
        _aggregate_scenario_totals(scenarios)
        .groupBy(*SERIES_KEYS)
        .agg(
            avg(shortfall).alias("lost_units"), F.min("first_date").alias("first_date")
        )
    )
    price = col("unit_price")
    precedence = [DATE, "ingested_at", "unit_price"]
    price_history = (
        filter_keyed_sales(sales)
        .filter(is_finite(price) & (price > 0))
        .select(*SERIES_KEYS, *precedence)
    )
    # Dates before the earliest scenario share one key, so most history is aggregated before the shuffle.
    first_scenario_date = filter_valid_scenarios(scenarios).agg(F.min(DATE)).scalar()
    prices_with_period = price_history.withColumn(
        "period", greatest(DATE, first_scenario_date)
    )
    daily_prices = deduplicate_by_precedence(
        prices_with_period, [*SERIES_KEYS, "period"], precedence
    )
    eligible_date = when(col(DATE) <= col("first_date"), col(DATE))
    return (
        losses.join(daily_prices, list(SERIES_KEYS), "left")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max("lost_units").alias("lost_units"),
            max_by(price, eligible_date).alias("unit_price"),
        )
        .withColumn("lost_revenue", col("lost_units") * price)
    )


def _project_scenario_paths(
    valid_scenarios: DataFrame, series_groups: Groups, opening_stock: float
) -> DataFrame:
    daily_demand = aggregate_daily_demand(
        series_groups.gather(valid_scenarios), series_groups.keys
    )
    return project_stock(
        with_cumulative_demand(daily_demand, series_groups.keys), opening_stock
    )


def _aggregate_scenario_totals(scenarios: DataFrame) -> DataFrame:
    grouped = filter_valid_scenarios(scenarios).groupBy(*SERIES_KEYS, SCENARIO)
    return grouped.agg(
        F.sum("demand").alias("total_demand"), F.min(DATE).alias("first_date")
    )
