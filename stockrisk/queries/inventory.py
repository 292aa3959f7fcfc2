"""Inventory and purchasing queries that combine forecasts with stock counts, lead times and orders."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.operators import inventory
from stockrisk.operators.forecasts import get_planned_demand
from stockrisk.plans.restocking import plan_restocking
from stockrisk.plans.workspace import Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.sources import files
from stockrisk.sources.layers import read_table, get_table_uri


def flag_over_and_understock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series whose on-hand stock is below lead-time demand or above total forecast demand."""
    return inventory.flag_stock_levels(
        get_planned_demand(read_table(spark, data_dir, "demand_forecasts")),
        read_table(spark, data_dir, "stock_counts"),
        read_table(spark, data_dir, "supply_terms"),
    )


STOCK_FLAGS_SQL = f"""
WITH {sql.PLANNED_DEMAND_CTE}, {sql.STOCK_COUNTS_CTE}
SELECT store_id, product_id, on_hand, lead_days, avg(expected_demand) AS daily_demand,
    on_hand / nullif(daily_demand, 0) AS cover_days,
    CASE WHEN on_hand IS NULL OR lead_days IS NULL THEN 'unknown'
        WHEN on_hand < daily_demand * lead_days THEN 'understock'
        WHEN on_hand > sum(expected_demand) THEN 'overstock' ELSE 'ok' END AS status
FROM planned LEFT JOIN counts USING (store_id, product_id)
    LEFT JOIN (FROM supply_terms WHERE lead_days >= 0) USING (product_id)
GROUP BY store_id, product_id, on_hand, lead_days
"""


def roll_stock_with_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project daily receipts, sales, lost sales and closing stock from the demand forecast."""
    demand_df = inventory.with_opening_stock(
        get_planned_demand(read_table(spark, data_dir, "demand_forecasts")),
        read_table(spark, data_dir, "stock_counts"),
    )
    arrivals_df = inventory.compute_expected_arrivals(
        read_table(spark, data_dir, "restock_orders"),
        read_table(spark, data_dir, "supply_terms"),
    )
    return inventory.roll_stock_forward(demand_df, arrivals_df)


ROLLED_STOCK_SQL = f"""
WITH RECURSIVE {sql.PLANNED_DEMAND_CTE}, {sql.STOCK_COUNTS_CTE}, {sql.VALID_ORDERS_CTE},
arrivals AS (
    SELECT store_id, product_id, units, ordered_on, lead_days
    FROM placed JOIN supply_terms USING (product_id) WHERE lead_days >= 0
),
numbered AS (
    SELECT *, round(expected_demand)::BIGINT AS demand, row_number() OVER series AS step,
        lag(sale_date, 1, sale_date - 1) OVER series AS previous_date
    FROM planned WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date)
),
moves AS MATERIALIZED (
    SELECT *, (
        SELECT coalesce(sum(units), 0)::BIGINT FROM arrivals
        WHERE arrivals.store_id = numbered.store_id AND arrivals.product_id = numbered.product_id
            AND lead_days > previous_date - ordered_on AND lead_days <= sale_date - ordered_on
    ) AS received
    FROM numbered
),
stock AS (
    SELECT store_id, product_id, step - 1 AS step, coalesce(on_hand, 500)::BIGINT AS closing_stock,
        0::BIGINT AS sold
    FROM moves LEFT JOIN counts USING (store_id, product_id) WHERE step = 1
    UNION ALL
    SELECT store_id, product_id, moves.step, greatest(closing_stock + received - demand, 0),
        least(closing_stock + received, demand)
    FROM stock JOIN moves USING (store_id, product_id) WHERE moves.step = stock.step + 1
)
SELECT sale_date, store_id, product_id, demand, received, sold, demand - sold AS lost, closing_stock
FROM moves JOIN stock USING (store_id, product_id, step)
"""


def suggest_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the order quantity each series needs to cover its p95 lead-time demand."""
    return inventory.suggest_orders(
        get_planned_demand(read_table(spark, data_dir, "demand_forecasts")),
        read_table(spark, data_dir, "stock_counts"),
        read_table(spark, data_dir, "supply_terms"),
        read_table(spark, data_dir, "restock_orders"),
    )


SUGGESTED_ORDERS_SQL = f"""
WITH {sql.PLANNED_DEMAND_CTE}, {sql.STOCK_COUNTS_CTE}, {sql.VALID_ORDERS_CTE},
needs AS (
    SELECT store_id, product_id, supplier_id, on_hand, lead_days, first_date,
        sum(expected_demand) + 1.645 * 0.15 * sqrt(sum(expected_demand ** 2)) AS lead_demand_p95
    FROM (SELECT *, min(sale_date) OVER (PARTITION BY store_id, product_id) AS first_date FROM planned)
        JOIN counts USING (store_id, product_id) JOIN supply_terms USING (product_id)
    WHERE sale_date - first_date <= lead_days GROUP BY ALL
)
SELECT store_id, product_id, supplier_id, on_hand,
    coalesce(sum(units) FILTER (first_date - ordered_on BETWEEN 1 AND lead_days), 0)::BIGINT AS on_order,
    lead_demand_p95, greatest(ceil(lead_demand_p95 - on_hand - on_order), 0)::BIGINT AS suggested_units
FROM needs LEFT JOIN placed USING (store_id, product_id)
GROUP BY store_id, product_id, supplier_id, on_hand, lead_demand_p95
"""


def orders_without_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are excluded from planning until purchasing records a valid lead time."""
    return inventory.find_orders_without_lead_time(
        read_table(spark, data_dir, "restock_orders"),
        read_table(spark, data_dir, "supply_terms"),
    )


ORDERS_WITHOUT_LEAD_TIME_SQL = f"""
WITH {sql.VALID_ORDERS_CTE}
SELECT * FROM placed WHERE product_id NOT IN (SELECT product_id FROM supply_terms WHERE lead_days >= 0)
"""


def plan_restocking_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weekly orders per supplier for one quarter, using a model trained on the sales history."""
    has_rules = files.exists(spark, get_table_uri(data_dir, "order_rules"))
    return plan_restocking(
        Workspace.scratch(spark),
        read_table(spark, data_dir, "daily_sales"),
        read_table(spark, data_dir, "stock_counts"),
        read_table(spark, data_dir, "supply_terms"),
        read_table(spark, data_dir, "restock_orders"),
        read_table(spark, data_dir, "order_rules") if has_rules else None,
    )
