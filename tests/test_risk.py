"""Tests for stockout risk against worked examples, a brute-force reference and the normal distribution."""

from dataclasses import replace
from math import nan
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from stockrisk.columns import (
    DATE,
    PRODUCT,
    SCENARIO,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_ROW,
)
from stockrisk.functions.noise import (
    BITS,
    NormalNoise,
    scenario_bits_matrix,
    random_bits,
    scenario_bits,
    standard_normal,
)
from stockrisk.operators import scenarios
from stockrisk.operators.forecasts import get_planned_demand
from stockrisk.operators.groups import GROUP_LIMIT_CONF, Groups
from stockrisk.operators.risk import (
    PRODUCT_SETTINGS,
    compute_daily_risk,
    compute_horizon_risk,
    compute_product_risk,
    compute_stockout_risk,
)
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.publishing import validate_forecasts
from stockrisk.queries import risk as queries
from stockrisk.queries import shared_sql as sql
from stockrisk.queries import steps
from stockrisk.queries.inventory import ROLLED_STOCK_SQL
from stockrisk.sources.layers import read_table
from tests.comparison import assert_same_rows, run_sql, values
from tests.laws import assert_risk_invariants
from tests.made_up import FORECAST_SCHEMA, day, make_df

CONSTANT_FORECAST = [(day(offset), "S1", "P1", 10.0) for offset in range(5)]

# Covers a series with duplicate dates (one heavily skewed), a regular series and a series with a null store.
IRREGULAR_FORECAST = [
    *((day(offset), "S1", "P1", 5.0 + offset) for offset in (0, 1, 1, 2, 4, 4, 4, 5)),
    *[(day(3), "S1", "P1", 11.0)] * 30,
    *((day(3), "S1", "P1", float(units)) for units in range(16)),
    *((day(offset), None, "P1", 100.0) for offset in range(6)),
    (day(0), "S2", "P1", 500.0),
]


def brute_force_risk(forecast, settings, keys=SERIES_KEYS, interpolate=False):
    """Compute a reference risk table by exploding each forecast row into one row per scenario."""
    expanded = scenarios.expand_scenarios(forecast, settings.n_scenarios)
    paths = scenarios.with_cumulative_demand(
        scenarios.perturb_demand(expanded, settings, keys), keys
    )
    projected = scenarios.project_stock(paths, settings.opening_stock)
    return scenarios.summarize_risk(projected, keys, interpolate).drop("n_scenarios")


def join_with_sql_result(risk, statement, data_dir, keys=SERIES_KEYS) -> pd.DataFrame:
    """Join ``risk`` one-to-one with the result of ``statement`` and sort by date."""
    expected = run_sql(statement, data_dir).to_pandas()
    actual = risk.toArrow().to_pandas()
    joined = expected.merge(
        actual, on=[DATE, *keys], validate="one_to_one", suffixes=("_wanted", "")
    )
    assert len(joined) == len(expected) == len(actual) > 0
    return joined.sort_values(DATE)


def assert_near_normal(pdf: pd.DataFrame, stock, keys=SERIES_KEYS, volatility=0.15):
    """Assert that the risk metrics match their analytical values.

    A sum of normal demands is also normal, so the metrics are known up to the sampling error of 100 draws.
    """
    mean = pdf.expected_demand
    group_keys = [pdf[key] for key in keys]
    remaining_stock = stock - mean.groupby(group_keys).cumsum()
    cumulative_std = volatility * (mean**2).groupby(group_keys).cumsum() ** 0.5 + 1e-4
    expected_prob = ((-remaining_stock - 1e-3) / cumulative_std).map(NormalDist().cdf)
    prob_error = (pdf.stockout_prob - expected_prob).abs()
    assert (prob_error <= 0.3).all()
    within_tolerance = (prob_error <= 0.15) & (
        (pdf.expected_stock - remaining_stock).abs() <= cumulative_std / 2
    )
    if "demand_p50" in pdf:
        daily_std = volatility * mean + 1e-5
        within_tolerance &= (pdf.demand_p50 - mean).abs() <= 0.46 * daily_std
        within_tolerance &= (
            pdf.demand_p95 - mean * (1 + 1.6 * volatility)
        ).abs() <= 0.73 * daily_std
    assert within_tolerance.mean() >= 0.99


def test_zero_volatility_depletes_stock_and_zero_stock_is_not_a_stockout(
    spark, any_group_size
):
    risk = compute_stockout_risk(
        make_df(spark, FORECAST_SCHEMA, CONSTANT_FORECAST),
        RiskSettings(volatility=0, opening_stock=30),
    )
    assert values(
        risk, DATE, "expected_stock", "stockout_prob", "demand_p50", "demand_p95"
    ) == [
        (day(offset), stock, stock < 0, 10, 10)
        for offset, stock in enumerate([20, 10, 0, -10, -20])
    ]


@pytest.mark.parametrize(("stock", "probability"), [(10_000, 0), (1, 1)])
def test_stockout_probability_at_extreme_stock_levels(spark, stock, probability):
    risk = compute_stockout_risk(
        make_df(spark, FORECAST_SCHEMA, CONSTANT_FORECAST),
        RiskSettings(20, opening_stock=stock),
    )
    assert values(risk, "stockout_prob") == [probability] * 5
    assert_risk_invariants(risk, stock)


def test_risk_converges_to_analytical_values(spark):
    risk = compute_daily_risk(
        make_df(spark, FORECAST_SCHEMA, CONSTANT_FORECAST),
        RiskSettings(50_000, opening_stock=30),
    )
    third_day = risk.where(col(DATE) == day(2)).first()
    assert third_day.stockout_prob == pytest.approx(0.5, abs=0.01)
    assert third_day[-3:] == pytest.approx(
        (10, NormalDist(10, 1.5).inv_cdf(0.95), 0), abs=0.05
    )


def sample_deviations(bits: np.ndarray) -> np.ndarray:
    return (
        NormalNoise(0.01).sample(
            {"expected_demand": np.full(len(bits), 100.0), BITS: bits}
        )
        - 100
    )


def test_sampling_uses_all_64_bits_and_covers_extreme_tails():
    z = sample_deviations(np.array([[0, 2**32 - 1, 2**32, 2**31, 2**31 + 1]]))[0]
    assert z[:2] == pytest.approx([6.7637, -6.7637], abs=1e-4) and len(set(z)) == 5


def test_draws_are_standard_normal_and_independent(spark):
    keys = spark.range(10_000).select(xxhash64("id").alias("key"))
    bits = keys.select(scenario_bits("key", 100)).toArrow()[0]
    assert keys.select(scenario_bits("key", 1_000)).first()[0][:100] == bits[0].as_py()
    z = sample_deviations(np.stack(bits.to_numpy()))
    quantile_levels = [0.001, 0.05, 0.25, 0.5, 0.75, 0.95, 0.999]
    assert np.quantile(z, quantile_levels) == pytest.approx(
        [NormalDist().inv_cdf(p) for p in quantile_levels], abs=0.03
    )
    assert np.abs(np.corrcoef(z.T) - np.eye(100)).max() < 0.05


@pytest.mark.parametrize(
    "settings", [RiskSettings(), RiskSettings(7, 1.5, opening_stock=40, seed=1)]
)
def test_daily_risk_matches_brute_force(spark, odd_dir, configure, settings):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    forecast = get_planned_demand(read_table(spark, odd_dir, "demand_forecasts"))
    assert_same_rows(
        compute_daily_risk(forecast, settings), brute_force_risk(forecast, settings)
    )


def test_aggregated_scenarios_match_published_risk(spark, sample_dir):
    simulated_demand = steps.perturb_demand(spark, sample_dir)
    scenario_risk = scenarios.compute_scenario_risk(simulated_demand).drop(
        "n_scenarios"
    )
    assert_same_rows(scenario_risk, queries.stockout_risk(spark, sample_dir))


def test_product_risk_aggregates_stores_and_interpolates_percentiles(spark, odd_dir):
    forecast = get_planned_demand(read_table(spark, odd_dir, "demand_forecasts"))
    product_demand = forecast.groupBy(PRODUCT, DATE).agg(
        F.sum("expected_demand").alias("expected_demand")
    )
    expected = brute_force_risk(
        product_demand, PRODUCT_SETTINGS, [PRODUCT], interpolate=True
    )
    assert_same_rows(compute_product_risk(forecast), expected)


def test_same_date_rows_all_consume_stock_and_are_aggregated(
    spark, configure, any_group_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    indexed_rows = [(*row, index) for index, row in enumerate(IRREGULAR_FORECAST)]
    forecast = make_df(spark, f"{FORECAST_SCHEMA}, {SERIES_ROW} bigint", indexed_rows)
    key = scenarios.forecast_draw_key(42, SERIES_KEYS, col(SERIES_ROW))
    z = standard_normal(random_bits(key, col(SCENARIO)))
    scenario_window = Window.partitionBy(*SERIES_KEYS, SCENARIO).orderBy(
        DATE, SERIES_ROW
    )
    paths = (
        scenarios.expand_scenarios(forecast)
        .withColumn(
            "demand", greatest(col("expected_demand") * (1 + 0.15 * z), lit(0.0))
        )
        .withColumn("cum_demand", F.sum("demand").over(scenario_window))
    )
    expected = scenarios.summarize_risk(
        scenarios.project_stock(paths), days=Groups(SERIES_DAY_KEYS)
    )
    assert_same_rows(compute_stockout_risk(forecast), expected.drop("n_scenarios"))


@pytest.mark.parametrize("seed", [42, 44])
def test_same_date_rows_consume_stock_in_series_order(spark, any_group_size, seed):
    demands = [(0, 0.0), (1, 10.0), (1, 600.0), (2, 0.0)]
    rows = [
        (day(offset), "S1", product, units, row_number)
        for product in "abcdefgh"
        for row_number, (offset, units) in enumerate(demands, 1)
    ]
    forecast = make_df(spark, f"{FORECAST_SCHEMA}, {SERIES_ROW} bigint", rows)
    risk = compute_stockout_risk(forecast, RiskSettings(volatility=0, seed=seed)).where(
        col(DATE) == day(1)
    )
    assert values(risk, "stockout_prob", "expected_stock") == [(0.5, 190)] * 8


def test_draws_depend_on_seed_but_not_row_order_or_partitioning(spark, configure):
    forecast = make_df(spark, FORECAST_SCHEMA, IRREGULAR_FORECAST)
    risk = compute_stockout_risk(forecast).toArrow()
    reseeded_risk = compute_stockout_risk(forecast, RiskSettings(seed=43))
    assert set(values(reseeded_risk, "demand_p95")).isdisjoint(
        risk["demand_p95"].to_pylist()
    )
    configure(GROUP_LIMIT_CONF, 4)
    assert_same_rows(
        compute_stockout_risk(
            make_df(spark, FORECAST_SCHEMA, IRREGULAR_FORECAST[::-1]).repartition(3)
        ),
        risk,
    )


def test_task_retries_do_not_change_results(spark, any_group_size):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The executor is gone")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    forecast = make_df(spark, FORECAST_SCHEMA, IRREGULAR_FORECAST).withColumn(
        SERIES_ROW, monotonically_increasing_id()
    )
    assert_same_rows(
        inject_task_failure(compute_stockout_risk(inject_task_failure(forecast))),
        compute_stockout_risk(forecast),
    )


@pytest.mark.parametrize("demand", [None, nan])
def test_null_or_nan_demand_raises(spark, demand):
    with pytest.raises(Exception, match="expected_demand must be a finite number"):
        compute_daily_risk(
            make_df(spark, FORECAST_SCHEMA, [(day(0), "S1", "P1", demand)])
        ).collect()


def test_invalid_forecasts_are_quarantined(spark, odd_dir, workspace):
    validate_forecasts(workspace, read_table(spark, odd_dir, "demand_forecasts"))
    quarantined = workspace.read("set_aside/unusable_forecasts")
    assert_same_rows(quarantined, run_sql(queries.UNUSABLE_FORECASTS_SQL, odd_dir))


def test_empty_forecast_returns_no_rows(spark):
    assert compute_stockout_risk(make_df(spark, FORECAST_SCHEMA, [])).count() == 0


@pytest.mark.parametrize(
    "change", [{"n_scenarios": 0}, {"volatility": -0.1}, {"volatility": nan}]
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(ValueError):
        replace(RiskSettings(), **change)


def test_planned_risk_matches_normal_distribution(spark, data_dir):
    joined = join_with_sql_result(
        queries.stockout_risk(spark, data_dir),
        f"WITH {sql.PLANNED_DEMAND_CTE} FROM planned",
        data_dir,
    )
    assert_near_normal(joined, 500)


def test_product_risk_matches_normal_distribution(spark, data_dir):
    product_demand_sql = f"""WITH {sql.PLANNED_DEMAND_CTE}
        SELECT sale_date, product_id, sum(expected_demand) AS expected_demand FROM planned GROUP BY ALL"""
    joined = join_with_sql_result(
        queries.product_stockout_risk(spark, data_dir),
        product_demand_sql,
        data_dir,
        [PRODUCT],
    )
    assert_near_normal(joined, 500, [PRODUCT], volatility=0.2)


def test_baseline_risk_uses_last_moving_average_per_date(spark, data_dir):
    moving_avg_sql = f"""WITH {sql.GOLD_CTE}
        SELECT sale_date, store_id, product_id, arg_max(moving_avg_7, series_row) AS expected_demand
        FROM gold GROUP BY ALL"""
    risk = queries.baseline_sales_to_risk(spark, data_dir)
    assert_near_normal(join_with_sql_result(risk, moving_avg_sql, data_dir), 500)
    assert_risk_invariants(risk)


def test_counted_stock_overrides_default_opening_stock(spark, data_dir):
    opening_stock_sql = f"""WITH {sql.PLANNED_DEMAND_CTE}, {sql.STOCK_COUNTS_CTE}
        SELECT planned.*, coalesce(on_hand, 500) AS opening_stock
        FROM planned LEFT JOIN counts USING (store_id, product_id)"""
    joined = join_with_sql_result(
        queries.risk_with_counted_stock(spark, data_dir), opening_stock_sql, data_dir
    )
    assert (joined.opening_stock == joined.opening_stock_wanted).all()
    assert_near_normal(joined, joined.opening_stock)


def test_received_orders_increase_stock(spark, data_dir):
    receipts_sql = f"""WITH {sql.PLANNED_DEMAND_CTE}
        SELECT planned.*, sum(received) OVER (
            PARTITION BY store_id, product_id ORDER BY sale_date)::BIGINT AS received_to_date
        FROM planned JOIN ({ROLLED_STOCK_SQL}) USING (sale_date, store_id, product_id)"""
    joined = join_with_sql_result(
        queries.risk_with_restocking(spark, data_dir), receipts_sql, data_dir
    )
    assert (
        joined.received_to_date.any()
        and (joined.received_to_date == joined.received_to_date_wanted).all()
    )
    assert_near_normal(joined, 500 + joined.received_to_date)


def join_totals_with_final_risk(forecast, settings):
    """Join each series' total forecast demand with its last daily risk row."""
    totals = forecast.groupBy(*SERIES_KEYS).agg(
        F.max(DATE).alias(DATE), F.sum("expected_demand").alias("total_demand")
    )
    return totals.join(
        compute_daily_risk(forecast, settings), list(SERIES_DAY_KEYS)
    ).withColumnRenamed(DATE, "last_date")


def test_horizon_risk_matches_last_daily_risk_row(spark, odd_dir, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    forecast = get_planned_demand(read_table(spark, odd_dir, "demand_forecasts"))
    settings = RiskSettings(7000)
    horizon_risk = compute_horizon_risk(forecast, settings)
    assert_same_rows(
        horizon_risk,
        join_totals_with_final_risk(forecast, settings).select(horizon_risk.columns),
    )


def test_sensitivity_grid_matches_individual_runs(spark, odd_dir):
    grid = queries.risk_sensitivity_grid(spark, odd_dir)
    forecast = get_planned_demand(read_table(spark, odd_dir, "demand_forecasts"))
    compare_cols = [*SERIES_KEYS, "total_demand", "stockout_prob"]
    assert set(values(grid.groupBy(*SERIES_KEYS).count(), "count")) == {9}
    for volatility, stock in [(0.0, 1000), (0.15, 250), (0.2, 500)]:
        actual = grid.where(
            (col("volatility") == volatility) & (col("opening_stock") == stock)
        )
        expected = join_totals_with_final_risk(
            forecast, RiskSettings(volatility=volatility, opening_stock=stock)
        )
        assert_same_rows(actual.select(compare_cols), expected.select(compare_cols))


def test_python_workers_derive_same_bits_as_spark_from_one_key_per_row(spark, capsys):
    keys = [-(2**63), -1, 0, 7, 0x0123456789ABCDEF, 2**63 - 1]
    df = make_df(spark, "key long", [(key,) for key in keys]).withColumn(
        "bits", scenario_bits("key", 100)
    )
    assert dict(zip(keys, scenario_bits_matrix(np.array(keys), 100).tolist())) == dict(
        df.collect()
    )
    compute_stockout_risk(make_df(spark, FORECAST_SCHEMA, CONSTANT_FORECAST)).explain()
    assert BITS not in capsys.readouterr().out
