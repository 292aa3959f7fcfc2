"""Tests for current stock, supplier performance, late deliveries and the reorder rule, with hand-computed results."""

import pytest

from stockrisk.operators.replay import replay_reorder_rule
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.stock import assess_late_deliveries, publish_current_stock
from stockrisk.queries import deliveries
from stockrisk.sources.layers import read_table
from tests.comparison import values
from tests.made_up import day, make_df, day_timestamp, make_sale, table, write_tables

TODAY = 30
ZERO_VOLATILITY_SETTINGS = RiskSettings(n_scenarios=4_000, volatility=0)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write tables where supplier 1 has a two-day lead time, three on-time orders and one three days late."""
    past_orders = [(n, "S9", "P1", day(n), 10) for n in (1, 2, 3, 4)]
    receipts = [(1, 3, 10), (2, 4, 12), (3, 4, 4), (3, 5, 6), (4, 9, 10), (5, TODAY, 5)]
    receipts += [
        (5, TODAY + 1, 1),
        (5, TODAY - 1, 1),
        (5, TODAY, 0),
        (99, 5, 1),
        (None, 5, 1),
    ]
    receipt_rows = [
        (receipt_id, order_id, day(offset), units)
        for receipt_id, (order_id, offset, units) in enumerate(receipts)
    ]
    return write_tables(
        tmp_path_factory.mktemp("deliveries"),
        daily_sales=[
            make_sale(20, 99),
            make_sale(21, 3),
            make_sale(21, 4),
            make_sale(TODAY + 1, 99),
            make_sale(21, 50, product="P2"),
        ],
        stock_counts=[
            ("S1", "P1", day(20), 14),
            ("S1", "P1", day(TODAY + 1), 99),
            ("S1", "P2", day(20), 5),
        ],
        supply_terms=[("P1", 1, 2), ("P2", None, 0), ("P3", 1, None)],
        restock_orders=[
            *past_orders,
            (5, "S1", "P1", day(TODAY), 105),
            (6, "S1", "P2", day(TODAY), 20),
        ]
        + [(7, "S1", "P3", day(0), 8)],
        order_receipts=receipt_rows * 2,
        demand_forecasts=[
            (day(TODAY + n), "S1", product, 10.0, day_timestamp(0))
            for n in (0, 1, 2, 6)
            for product in ("P1", "P2", "P3")
        ],
    )


@pytest.fixture
def stock(spark, workspace, tables):
    table_names = ("daily_sales", "stock_counts", "restock_orders", "order_receipts")
    return publish_current_stock(
        workspace,
        *(read_table(spark, tables, name) for name in table_names),
        day(TODAY),
    )


def test_current_stock_is_latest_count_plus_subsequent_movements(workspace, stock):
    assert values(stock, *stock.columns) == [
        ("S1", "P1", day(21), day(20), 14, 5, 4, 15, 100),
        ("S1", "P2", day(21), day(20), 5, 0, 50, 0, 20),
        ("S1", "P3", None, None, None, None, None, None, 8),
        ("S9", "P1", None, None, None, None, None, None, 0),
    ]
    reasons = values(workspace.read("set_aside/unusable_receipts"), "reason")
    assert reasons == ["before_order", "future", "incomplete", "units", "unknown_order"]


def test_supplier_report_evaluates_only_due_orders(spark, tables):
    report = deliveries.supplier_delivery_report(spark, tables)
    assert values(report, *report.columns) == [
        (None, 1, 0, 0, 1, 0.0, None, None, None),
        (1, 4, 4, 3, 0, 1.0, 2.0, 2.75, 3),
    ]


def test_open_order_delays_follow_historical_distribution(
    spark, workspace, tables, stock
):
    forecasts, terms = (
        read_table(spark, tables, name) for name in ("demand_forecasts", "supply_terms")
    )
    risk = assess_late_deliveries(
        workspace, forecasts, terms, day(TODAY), ZERO_VOLATILITY_SETTINGS
    )
    assert values(
        risk,
        "product_id",
        "sale_date",
        "on_time_prob",
        "stockout_prob",
        "expected_stock",
    ) == [
        ("P1", day(31), 0, 0, 5),
        ("P1", day(32), 0, pytest.approx(0.25, abs=0.02), pytest.approx(70, abs=2)),
        ("P1", day(36), 0, 0, 85),
        ("P2", day(31), 0, 0, 10),
        ("P2", day(32), 0, 0, 0),
        ("P2", day(36), 1, 1, -10),
    ]
    assert values(workspace.read("set_aside/uncounted_series"), "product_id") == ["P3"]
    assert values(workspace.read("set_aside/orders_without_lead_time"), "order_id") == [
        7
    ]


def test_edge_case_data_yields_one_complete_row_per_series_and_date(spark, odd_dir):
    settings = RiskSettings(n_scenarios=10)
    rows = deliveries.risk_with_late_deliveries(
        spark, odd_dir, settings=settings
    ).collect()
    assert len({row[:3] for row in rows}) == len(rows) > 0 and not any(
        None in row for row in rows
    )


def test_reorder_replay_counts_lost_sales_before_order_arrives(spark):
    # Target stock is 10. Closing stock is 6, 0 (3 units of lost sales), 4 and 8; the first orders are 4, 6 and 0 units.
    rows = [(day(n), "S1", "P1", units, 5.0) for n, units in enumerate([4, 9, 0, 2])]
    daily_sales = make_df(
        spark,
        "sale_date date, store_id string, product_id string, units int, moving_avg_7 double",
        rows,
    )
    replayed = replay_reorder_rule(
        daily_sales, table(spark, "supply_terms", [("P1", 1, 1)]), volatility=0
    )
    assert replayed.collect() == [("S1", "P1", 1, 4, 15, 3, 1, 3, 4.5)]
