"""Tests for purchase planning against worked examples and a daily inventory balance."""

from math import sqrt
from threading import Barrier

import pytest

from stockrisk.columns import DATE, PRODUCT
from stockrisk.operators.purchasing import (
    PlanPeriod,
    project_period_demand,
    get_last_sale_date,
    plan_orders,
    build_planning_inputs,
    stock_before,
    compute_baseline_demand,
)
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans import restocking
from stockrisk.plans.restocking import plan_restocking
from stockrisk.plans.workspace import PURCHASE_OUTCOMES
from stockrisk.queries.inventory import plan_restocking_from_sales
from tests.comparison import values
from tests.made_up import (
    FORECAST_SCHEMA,
    day,
    make_df,
    day_timestamp,
    generate_synthetic_sales,
    make_sale,
    table,
)

ARRIVALS_SCHEMA = "sale_date date, store_id string, product_id string, arriving bigint"
STOCK_SCHEMA = "store_id string, product_id string, opening_stock bigint"
BASELINE_DEMAND_SCHEMA = (
    "store_id string, product_id string, last_sale_date date, usual_units double"
)
ORDER_RULES_SCHEMA = (
    "product_id string, pack_size int, min_order_units int, order_weekdays array<int>"
)
FOUR_WEEK_PERIOD = PlanPeriod(day(0), n_days=28)


def run_plan_orders(
    spark,
    demand: list[float],
    stock: int,
    lead_days: int,
    arriving: dict[int, int],
    volatility: float,
    rule: tuple = (0, None, []),
):
    rules = make_df(spark, ORDER_RULES_SCHEMA, [("P1", *rule)])
    forecast = make_df(
        spark,
        FORECAST_SCHEMA,
        [(day(offset), "S1", "P1", units) for offset, units in enumerate(demand)],
    )
    terms = table(spark, "supply_terms", [("P1", 9, lead_days)])
    baseline = make_df(spark, BASELINE_DEMAND_SCHEMA, [("S1", "P1", day(-1), 1.0)])
    planning_inputs = build_planning_inputs(
        baseline,
        make_df(spark, STOCK_SCHEMA, [("S1", "P1", stock)]),
        terms,
        FOUR_WEEK_PERIOD,
        rules,
    )
    arrivals = make_df(
        spark,
        ARRIVALS_SCHEMA,
        [(day(offset), "S1", "P1", units) for offset, units in arriving.items()],
    )
    return plan_orders(
        forecast,
        planning_inputs,
        arrivals,
        FOUR_WEEK_PERIOD,
        RiskSettings(volatility=volatility),
    )


def test_plan_excludes_lost_demand_and_accounts_for_open_orders(spark):
    orders = run_plan_orders(
        spark, [10.0] * 28, stock=15, lead_days=3, arriving={10: 100}, volatility=0
    )
    assert values(
        orders, "order_on", "arrives_on", "order_units", "lost_units", "stockout_prob"
    ) == [
        (day(0), day(3), 70, 15, 1),
        (day(14), day(17), 40, 15, 1),
        (day(21), day(24), 40, 15, 1),
    ]
    assert values(orders, "remaining_prob") == [0, 0, 0]


def test_orders_respect_pack_size_minimum_quantity_and_weekdays(spark):
    # Day 0 is a Friday, so the first order day is Monday. Cumulative weekly requirements are 70, 140, 210 and 240 units.
    orders = run_plan_orders(
        spark,
        [10.0] * 28,
        stock=40,
        lead_days=1,
        arriving={},
        volatility=0,
        rule=(12, 140, [4, 2]),
    )
    assert values(orders, "order_on", "order_units") == [(day(3), 144), (day(17), 144)]


def test_orders_cover_p95_demand_without_surplus(spark):
    demand = [4.5 + offset % 7 * 3 for offset in range(28)]
    orders = run_plan_orders(
        spark, demand, stock=150, lead_days=2, arriving={20: 30}, volatility=0.15
    )
    deliveries = dict(values(orders, "arrives_on", "order_units"))
    projected_stock = 150.0
    variance = 0.0
    margins = {}
    for offset, units in enumerate(demand):
        projected_stock += (
            deliveries.get(day(offset), 0) + (30 if offset == 20 else 0) - units
        )
        variance += (0.15 * units) ** 2
        margins[day(offset)] = projected_stock - 1.645 * sqrt(variance)
    assert len(deliveries) == 3 and min(margins.values()) >= 0
    for arrival_date in deliveries:
        assert (
            min(
                margin
                for date, margin in margins.items()
                if 0 <= (date - arrival_date).days < 7
            )
            < 1
        )


def test_unplannable_series_have_reason_codes(spark):
    last_sale_offsets = {"a": -14, "b": -1, "c": -1, "d": -1, "e": -15}
    baseline = make_df(
        spark,
        BASELINE_DEMAND_SCHEMA,
        [
            ("S1", product, day(offset), 1.0)
            for product, offset in last_sale_offsets.items()
        ],
    )
    stock = make_df(spark, STOCK_SCHEMA, [("S1", product, 5) for product in "acdef"])
    terms = table(
        spark,
        "supply_terms",
        [("a", 1, 400), ("b", 1, 1), ("c", 1, -1), ("d", 1, 2**31 - 1)],
    )
    reasons = [
        reason
        for _, reason in values(
            build_planning_inputs(baseline, stock, terms, FOUR_WEEK_PERIOD),
            PRODUCT,
            "reason",
        )
    ]
    assert reasons == [
        None,
        "no_count",
        "no_lead_time",
        "implausible_lead_time",
        "not_selling",
        "not_selling",
    ]


def test_plan_records_outcome_for_every_series(spark, workspace):
    sales = generate_synthetic_sales(4, 40) + [
        make_sale(offset, 6, "S0", "new") for offset in (37, 38, 39)
    ]
    stock_counts = [
        ("S0", "P0", 10),
        ("S1", "P1", 10),
        ("S2", "P2", 10**6),
        ("S0", "new", 0),
        ("S0", "unsold", 9),
    ]
    lead_days = {"P0": 2, "P1": 120, "P2": 2, "P3": 2, "new": 0}
    orders = plan_restocking(
        workspace,
        table(spark, "daily_sales", [*sales, make_sale(3, 1, "S0", "gone")]),
        table(
            spark,
            "stock_counts",
            [
                (store, product, day(39), units)
                for store, product, units in stock_counts
            ],
        ),
        table(
            spark,
            "supply_terms",
            [(product, 1, n_days) for product, n_days in lead_days.items()],
        ),
        table(spark, "restock_orders", []),
    )
    unplanned = {"P3": "no_count", "gone": "not_selling", "unsold": "not_selling"}
    planned = {"P0": "ordered", "P1": "ordered", "P2": "enough_stock", "new": "ordered"}
    assert (
        dict(values(workspace.read(PURCHASE_OUTCOMES), PRODUCT, "outcome"))
        == planned | unplanned
    )
    assert (
        dict(values(workspace.read("set_aside/unplanned_series"), PRODUCT, "reason"))
        == unplanned
    )
    assert values(orders.where("product_id = 'P1'"), "order_on", "arrives_on") == [
        (day(40), day(160))
    ]
    # Demand is 91 days * 6 units = 546, plus 14.1 units of safety stock (1.645 standard deviations of the total).
    assert sum(values(orders.where("product_id = 'new'"), "order_units")) == 561
    assert (
        min(values(orders, "stockout_prob")) == 1
        and 0 < max(values(orders, "remaining_prob")) < 0.15
    )


def test_stock_count_is_adjusted_for_later_sales_and_deliveries(spark):
    count_offsets = {"P1": 0, "idle": 0, "fresh": 9}
    stock_counts = table(
        spark,
        "stock_counts",
        [("S1", product, day(offset), 10) for product, offset in count_offsets.items()],
    )
    sales = table(
        spark,
        "daily_sales",
        [
            make_sale(0, 99),
            make_sale(1, 25),
            make_sale(5, 4),
            make_sale(5, 4),
            make_sale(10, 99),
        ],
    )
    arrivals = make_df(
        spark,
        ARRIVALS_SCHEMA,
        [(day(3), "S1", product, 20) for product in count_offsets],
    )
    stock = dict(
        values(
            stock_before(day(10), sales, stock_counts, arrivals),
            PRODUCT,
            "opening_stock",
        )
    )
    assert stock == {"P1": 16, "idle": 30, "fresh": 10}


def test_baseline_demand_extends_short_forecast_and_replaces_expired_forecast(spark):
    rows = [(day(offset), "S1", "P1", float(offset)) for offset in range(-2, 12)]
    rows += [(day(offset), "S1", "gone", 1.0) for offset in range(-14, 0)]
    forecast = make_df(spark, FORECAST_SCHEMA, rows).withColumnRenamed(
        DATE, "forecast_date"
    )
    sales = table(
        spark,
        "daily_sales",
        [
            make_sale(-57, 99),
            make_sale(-56, 3),
            make_sale(-1, 5),
            make_sale(-1, 5),
            make_sale(0, 99),
        ],
    )
    sales = sales.union(table(spark, "daily_sales", [make_sale(-2, 7, product="gone")]))
    stock = make_df(spark, STOCK_SCHEMA, [("S1", "P1", 0), ("S1", "gone", 0)])
    terms = table(spark, "supply_terms", [("P1", 1, 0), ("gone", 1, 0)])
    planning_inputs = build_planning_inputs(
        compute_baseline_demand(sales, day(0)), stock, terms, FOUR_WEEK_PERIOD
    )
    demand = project_period_demand(forecast, planning_inputs, FOUR_WEEK_PERIOD)
    # The last forecast week averages 8 units, twice the baseline demand.
    expected = {
        "P1": [*range(12), *[units / 2 for units in range(5, 12)] * 3],
        "gone": [7] * 28,
    }
    assert values(demand, PRODUCT, DATE, "expected_demand") == [
        (product, day(offset), units[offset])
        for product, units in expected.items()
        for offset in range(28)
    ]


def test_last_sale_date_ignores_future_dated_sales(spark):
    sales = table(
        spark,
        "daily_sales",
        [make_sale(3, 1), make_sale(900, 1, ingested_at=day_timestamp(4))],
    )
    assert get_last_sale_date(sales) == day(3)


def test_last_sale_date_uses_latest_valid_sale(spark):
    valid_sales = [
        make_sale(5, 1, sale_date=f" {day(5)} 08:30"),
        make_sale(5, 1, ingested_at=day_timestamp(4)),
        make_sale(3, 1),
    ]
    invalid_sales = [
        make_sale(6, -1),
        make_sale(7, 1, store=None),
        make_sale(8, 1, sale_date="soon"),
    ]
    assert get_last_sale_date(
        table(spark, "daily_sales", valid_sales + invalid_sales)
    ) == day(5)
    assert get_last_sale_date(table(spark, "daily_sales", invalid_sales)) is None


def test_opening_stock_and_forecast_are_computed_concurrently(
    spark, regular_dir, monkeypatch
):
    barrier = Barrier(2, timeout=60)

    def wait_and_raise(*_):
        barrier.wait()
        raise InterruptedError

    monkeypatch.setattr(restocking, "build_gold", wait_and_raise)
    monkeypatch.setattr(restocking, "stock_before", wait_and_raise)
    with pytest.raises(InterruptedError):
        plan_restocking_from_sales(spark, regular_dir)


def test_planned_supply_approximates_expected_demand(spark, regular_dir):
    orders = plan_restocking_from_sales(spark, regular_dir).toArrow().to_pandas()
    assert set(orders.product_id) == {
        f"P{product_number}" for product_number in range(1, 11)
    }
    assert set(orders.order_on) <= {day(60 + 7 * week) for week in range(13)}
    assert (orders.order_units > 0).all() and orders.stockout_prob.between(0, 1).all()
    for product, order_lines in orders.groupby(PRODUCT):
        product_number = int(product[1:])
        assert {
            lead_time.days
            for lead_time in order_lines.arrives_on - order_lines.order_on
        } == {2 * product_number}
        assert set(order_lines.supplier_id) == {product_number % 2}
        total_units = (
            order_lines.order_units.sum()
            + order_lines[["opening_stock", "on_order", "lost_units"]].max().sum()
        )
        assert total_units / 91 == pytest.approx(
            5 * (product_number + 1) * 1.15, rel=0.35
        )
