"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from stockrisk.queries import (
    dashboards,
    inventory,
    models,
    quality,
    risk,
    sales,
    scenarios,
    steps,
)


@pytest.fixture
def explain(spark, sample_dir, configure, capsys):
    """Return a function that captures a query's plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(query) -> str:
        query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("query", [steps.clean_sales])
def test_narrow_transformations_do_not_shuffle(explain, query):
    assert "Exchange" not in explain(query)


@pytest.mark.parametrize(
    "query",
    [
        steps.add_label,
        quality.series_continuity_audit,
        sales.fit_series_trends,
        sales.series_volatility,
        sales.smooth_series_demand,
        scenarios.summarize_scenario_risk,
        scenarios.first_stockout_dates,
    ],
)
def test_per_series_queries_use_one_shuffle_and_no_python_udfs(explain, query):
    plan = explain(query)
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [risk.stockout_risk, risk.baseline_sales_to_risk, risk.risk_sensitivity_grid],
)
def test_scenarios_are_sampled_after_single_shuffle(explain, query):
    downstream, upstream = explain(query).split("MapInArrow")
    assert "Exchange" not in downstream
    assert re.findall("Exchange|Generate", upstream) == ["Exchange"]


def test_split_queries_compute_features_once(explain):
    assert explain(models.approx_split_cutoff).count("daily_sales") == 1
    assert not re.search("daily_sales|Window|Subquery", explain(models.label_and_split))


def test_filters_and_projections_are_pushed_down(explain):
    plan = explain(sales.top_products)
    assert "GreaterThanOrEqual(units,0)" in plan
    assert "ReadSchema: struct<product_id:string,units:int,revenue:double>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_n_per_store_applies_partial_limit_before_shuffle(explain):
    assert re.search(
        "WindowGroupLimit .* Partial", explain(dashboards.riskiest_products_per_store)
    )


@pytest.mark.parametrize(
    "query",
    [
        inventory.flag_over_and_understock,
        inventory.roll_stock_with_lost_sales,
        inventory.suggest_purchase_orders,
        scenarios.expected_lost_revenue,
        dashboards.forecast_accuracy_by_product,
        dashboards.risk_band_calibration,
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(explain, query):
    assert not re.search("Broadcast|Cartesian|NestedLoop", explain(query))
