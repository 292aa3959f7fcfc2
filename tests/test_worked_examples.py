"""Tests for report queries against hand-computed results on small synthetic datasets with ties and boundary values."""

from decimal import Decimal
from math import inf, nan, sqrt

import pytest

from stockrisk.queries import dashboards, inventory, quality, sales, scenarios
from tests.comparison import values
from tests.made_up import day, day_timestamp, make_sale, write_tables

FIRST_RUN = day_timestamp(0)
SECOND_RUN = day_timestamp(7)


def make_risk_row(
    day_offset: int, product: str | None, metrics: tuple, processed_at=FIRST_RUN
) -> tuple:
    return (
        day(day_offset),
        product,
        "S1",
        *(metric and Decimal(metric) for metric in metrics),
        processed_at,
    )


# Day 0 is Friday, 1 November 2024.
SALES_TABLES = {
    "daily_sales": [
        make_sale(0, 4, product="a", on_promo=1, revenue=8.0),
        make_sale(0, 4, product="a", on_promo=1, revenue=8.0),
        make_sale(1, 0, product="a", revenue=nan, category=None),
        make_sale(30, 2, product="a", revenue=None, ingested_at=day_timestamp(32)),
        make_sale(1, 10, product="B", revenue=5.0, ingested_at=day_timestamp(2.99)),
        make_sale(0, 1, None, None, sale_date="soon", revenue=1.0),
        make_sale(2, -3, product="a", source_file="b.csv"),
        make_sale(2, None, product="a", source_file="b.csv"),
    ]
}
SERIES_TABLES = {
    "daily_sales": [
        *(
            make_sale(offset, units, product="line")
            for offset, units in [(0, 2), (1, 4), (3, 8)]
        ),
        make_sale(1, 99, product="line", ingested_at=day_timestamp(1.5)),
        *(make_sale(offset, 5, product="flat") for offset in (0, 1)),
        make_sale(0, 7, product="single"),
    ]
}
SALES_SPIKE_TABLES = {
    "daily_sales": [
        make_sale(offset, units) for offset, units in enumerate([7] * 7 + [14, 8])
    ]
}
RISK_TABLES = {
    "risk_history": [
        make_risk_row(0, "a", ("0.25", "4", "9", "10")),
        make_risk_row(0, "a", ("0.5", "2", "4", "-2"), SECOND_RUN),
        make_risk_row(0, "a", ("0.75", "3", "3", None), SECOND_RUN),
        make_risk_row(0, "B", ("0.5", "3", "8", "4")),
        make_risk_row(1, None, (None, None, "1", "-1")),
    ],
    "daily_sales": [
        make_sale(0, 4, product="a"),
        make_sale(1, 6, product="a"),
        make_sale(0, 0, product="B"),
    ],
    "demand_forecasts": [
        (day(0), "S1", "a", 9.0, day_timestamp(0)),
        (day(0), "S1", "a", 5.0, day_timestamp(1)),
        (day(1), "S1", "a", -1.0, day_timestamp(1)),
        (day(0), "S1", "B", 2.0, day_timestamp(1)),
        (day(5), "S1", "B", 2.0, day_timestamp(1)),
    ],
}
DEMAND_PATHS = [(500, 0), (501, 0), (250, 260.5), (0, 100)]
SCENARIO_TABLES = {
    "demand_scenarios": [
        *(
            (day(n), "S1", "P1", scenario, float(path[n]))
            for scenario, path in enumerate(DEMAND_PATHS)
            for n in (0, 1)
        ),
        (day(0), "S1", "P1", 9, inf),
    ],
    "daily_sales": [make_sale(0, 1, unit_price=price) for price in (2.0, 4.0, nan)]
    + [make_sale(1, 1, unit_price=9.0)],
}
ON_HAND_BY_PRODUCT = {"short": 19, "just": 20, "full": 40, "over": 41}
STOCK_TABLES = {
    "demand_forecasts": [
        (day(n), "S1", product, 10.0, day_timestamp(0))
        for product in [*ON_HAND_BY_PRODUCT, "none"]
        for n in range(4)
    ],
    "stock_counts": [
        ("S1", product, day(-1), units + extra)
        for product, units in ON_HAND_BY_PRODUCT.items()
        for extra in (0, 50)
    ],
    "supply_terms": [(product, 7, 2) for product in [*ON_HAND_BY_PRODUCT, "none"]],
    "restock_orders": [(n, "S1", "short", day(-n), 2**n) for n in (0, 1, 2, 2, 3)],
}

EXAMPLES = {
    sales.daily_totals: (
        SALES_TABLES,
        [(None, 1, 1), (day(0), 8, 16), (day(1), 10, 5), (day(30), 2, None)],
    ),
    sales.product_totals: (SALES_TABLES, [(None, 1, 1), ("B", 10, 5), ("a", 10, 16)]),
    sales.top_products: (SALES_TABLES, [(1, "B", 10, 5), (2, "a", 10, 16)]),
    sales.weekday_profile: (SALES_TABLES, [(1, 1, 1, 2), (6, 0, 2, 4), (7, 1, 2, 5)]),
    sales.month_profile: (SALES_TABLES, [(11, 4, 4.5), (12, 1, 2)]),
    sales.promo_uplift: (SALES_TABLES, [("S1", "a", 2, 4, 2, 1, 4)]),
    sales.store_category_totals: (
        SALES_TABLES,
        [
            ("category", None, "Pantry", 21, 22),
            ("category", None, "Sin Categoria", 0, None),
            ("store", None, None, 1, 1),
            ("store", "S1", None, 20, 21),
            ("store_category", None, "Pantry", 1, 1),
            ("store_category", "S1", "Pantry", 20, 21),
            ("store_category", "S1", "Sin Categoria", 0, None),
            ("total", None, None, 21, 22),
        ],
    ),
    sales.product_subset: (
        SALES_TABLES,
        [
            (1, "B", day(1), "S1", 10),
            (2, "a", day(0), "S1", 4),
            (3, "a", day(0), "S1", 4),
            (4, "a", day(1), "S1", 0),
            (5, "a", day(30), "S1", 2),
        ],
    ),
    quality.null_profile: (
        SALES_TABLES,
        [("product_id", 1, 8), ("revenue", 2, 8), ("sale_date", 0, 8), ("units", 1, 8)],
    ),
    quality.date_range: (SALES_TABLES, [(day(0), day(30))]),
    quality.row_audit: (SALES_TABLES, [(8, 6)]),
    quality.cleaning_audit: (
        SALES_TABLES,
        [("a.csv", 6, 6, 0, 0, 1, 1), ("b.csv", 2, 0, 1, 1, 0, 0)],
    ),
    quality.series_continuity_audit: (
        SALES_TABLES,
        [
            ("S1", "B", day(1), day(1), 1, 1, 0, 0, 0),
            ("S1", "a", day(0), day(30), 4, 3, 1, 28, 28),
        ],
    ),
    quality.late_arrival_profile: (SALES_TABLES, [("S1", 7, 1, 2, 2)]),
    sales.fit_series_trends: (
        SERIES_TABLES,
        [("S1", "flat", day(0), 2, 5, 0, None), ("S1", "line", day(0), 3, 2, 2, 1)],
    ),
    sales.smooth_series_demand: (
        SERIES_TABLES,
        [
            ("S1", "flat", 2, 0.125, 5, 0),
            ("S1", "line", 3, 0.5, 5.5, sqrt((2**2 + 5**2) / 2)),
        ],
    ),
    sales.series_volatility: (SALES_SPIKE_TABLES, [("S1", "P1", 2, 1.5, sqrt(0.5))]),
    dashboards.stockout_by_product: (
        RISK_TABLES,
        [(1, "B", 0.5), (2, "a", 0.5), (3, None, None)],
    ),
    dashboards.expected_stock_by_product: (
        RISK_TABLES,
        [(1, None, -1), (2, "B", 4), (3, "a", 4)],
    ),
    dashboards.demand_band_by_date: (RISK_TABLES, [(day(0), 3, 6), (day(1), None, 1)]),
    dashboards.risk_preview: (
        RISK_TABLES,
        [
            (rank, *RISK_TABLES["risk_history"][index])
            for rank, index in enumerate([3, 0, 1, 2, 4], 1)
        ],
    ),
    dashboards.product_risk_timeline: (RISK_TABLES, [("B", day(0), 0.5, 4)]),
    dashboards.risk_change_between_runs: (
        RISK_TABLES,
        [(day(0), "S1", "a", FIRST_RUN, 0.25, SECOND_RUN, 0.75, 0.5)],
    ),
    dashboards.riskiest_products_per_store: (
        RISK_TABLES,
        [("S1", 1, "a", day(0), 0.75), ("S1", 2, "B", day(0), 0.5)],
    ),
    dashboards.store_risk_by_date: (RISK_TABLES, [("S1", day(0), 2, 1.25, 0.625)]),
    dashboards.risk_band_calibration: (
        RISK_TABLES,
        [(FIRST_RUN, 2, 1, 1), (SECOND_RUN, 1, 0, 1)],
    ),
    dashboards.forecast_accuracy_by_product: (
        RISK_TABLES,
        [("B", 1, 2, 2, 2, None), ("a", 2, -2.5, 3.5, sqrt((1 + 6**2) / 2), 0.7)],
    ),
    scenarios.first_stockout_dates: (
        SCENARIO_TABLES,
        [("S1", "P1", 4, 2, day(0), day(1))],
    ),
    scenarios.stock_for_service_level: (
        SCENARIO_TABLES,
        [("S1", "P1", 4, 511, 11, 0.5)],
    ),
    scenarios.expected_lost_revenue: (SCENARIO_TABLES, [("S1", "P1", 2.875, 4, 11.5)]),
    inventory.flag_over_and_understock: (
        STOCK_TABLES,
        [
            ("S1", "full", 40, 2, 10, 4, "ok"),
            ("S1", "just", 20, 2, 10, 2, "ok"),
            ("S1", "none", None, 2, 10, None, "unknown"),
            ("S1", "over", 41, 2, 10, 4.1, "overstock"),
            ("S1", "short", 19, 2, 10, 1.9, "understock"),
        ],
    ),
    inventory.suggest_purchase_orders: (
        STOCK_TABLES,
        [
            (
                "S1",
                product,
                7,
                ON_HAND_BY_PRODUCT[product],
                on_order,
                30 + 1.645 * 0.15 * sqrt(300),
                units,
            )
            for product, on_order, units in [
                ("full", 0, 0),
                ("just", 0, 15),
                ("over", 0, 0),
                ("short", 6, 10),
            ]
        ],
    ),
}


def comparable(value: object) -> object:
    if isinstance(value, float):
        return pytest.approx(value)
    return value.astimezone() if hasattr(value, "astimezone") else value


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_computed_result(spark, tmp_path, query):
    tables, expected = EXAMPLES[query]
    result_df = query(spark, write_tables(tmp_path, **tables))
    assert [
        tuple(map(comparable, row)) for row in values(result_df, *result_df.columns)
    ] == expected
