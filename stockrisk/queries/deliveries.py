"""Queries on actual deliveries: current stock, supplier performance and late-delivery risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockrisk.operators import deliveries, replay
from stockrisk.operators.features import calendar_day_features
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.stock import assess_late_deliveries, publish_current_stock
from stockrisk.plans.workspace import Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.queries.layers import CALENDAR_DAY_FEATURES_SQL
from stockrisk.sources.layers import read_table

AS_OF = date(2024, 12, 1)

_ORDER_PROGRESS_CTE = f"""{sql.VALID_ORDERS_CTE},
receipts AS (
    SELECT DISTINCT order_receipts.*, store_id, product_id FROM order_receipts JOIN placed USING (order_id)
    WHERE order_receipts.units > 0 AND received_on BETWEEN ordered_on AND DATE '{AS_OF}'
),
progress AS (
    SELECT placed.*, coalesce(max(so_far), 0) AS received,
        min(received_on) FILTER (so_far >= units) AS completed_on
    FROM placed LEFT JOIN (
        SELECT order_id, received_on, sum(units) OVER (PARTITION BY order_id ORDER BY received_on) AS so_far
        FROM receipts) USING (order_id)
    GROUP BY ALL
)"""


def build_current_stock(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write current stock per series: the latest count, subsequent receipts and sales, and open orders."""
    return _publish_stock(Workspace.scratch(spark), data_dir, as_of)


CURRENT_STOCK_SQL = f"""
WITH {sql.ACTUALS_CTE}, {_ORDER_PROGRESS_CTE},
sales AS (FROM actuals WHERE sale_date <= DATE '{AS_OF}'),
counts AS (
    SELECT store_id, product_id, counted_on, greatest(on_hand, 0) AS counted_units FROM stock_counts
    WHERE COLUMNS(*) IS NOT NULL AND counted_on <= DATE '{AS_OF}'
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY counted_on DESC, on_hand) = 1
),
moved AS (
    SELECT *,
        (SELECT coalesce(sum(units), 0)::BIGINT FROM receipts r WHERE r.store_id = counts.store_id
            AND r.product_id = counts.product_id AND received_on > counted_on) AS received,
        (SELECT coalesce(sum(units), 0)::BIGINT FROM sales s WHERE s.store_id = counts.store_id
            AND s.product_id = counts.product_id AND sale_date > counted_on) AS sold
    FROM counts
)
SELECT * REPLACE (coalesce(on_order, 0)::BIGINT AS on_order)
FROM (SELECT store_id, product_id, max(sale_date) AS last_sale_date FROM sales GROUP BY ALL)
    FULL JOIN (SELECT *, greatest(counted_units + received - sold, 0) AS on_hand FROM moved)
        USING (store_id, product_id)
    FULL JOIN (
        SELECT store_id, product_id, sum(greatest(units - received, 0)) AS on_order FROM progress GROUP BY ALL
    ) USING (store_id, product_id)
"""


def supplier_delivery_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report agreed and actual lead times, on-time deliveries, fill rate and delay per supplier."""
    orders_df = read_table(spark, data_dir, "restock_orders")
    receipts_df = deliveries.check_receipts(
        read_table(spark, data_dir, "order_receipts"), orders_df, as_of
    )
    terms_df = read_table(spark, data_dir, "supply_terms")
    return deliveries.supplier_report(
        deliveries.order_progress(orders_df, receipts_df), terms_df, as_of
    )


SUPPLIER_DELIVERIES_SQL = f"""
WITH {_ORDER_PROGRESS_CTE}
SELECT supplier_id, count(*) AS n_due, count(delay) AS n_complete, count(*) FILTER (delay <= 0) AS n_on_time,
    count(*) FILTER (received = 0) AS n_undelivered, sum(least(received, units)) / sum(units) AS fill_rate,
    avg(lead_days) FILTER (delay IS NOT NULL) AS agreed_days, avg(completed_on - ordered_on) AS actual_days,
    quantile_disc(delay, 0.95)::INTEGER AS delay_p95
FROM (SELECT *, completed_on - ordered_on - lead_days AS delay
    FROM progress JOIN supply_terms USING (product_id))
WHERE lead_days BETWEEN 0 AND DATE '{AS_OF}' - ordered_on GROUP BY supplier_id
"""


def risk_with_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Estimate stockout risk for current stock, modelling open-order delays on each supplier's history."""
    workspace = Workspace.scratch(spark)
    _publish_stock(workspace, data_dir, as_of)
    forecasts_df, terms_df = (
        read_table(spark, data_dir, name)
        for name in ("demand_forecasts", "supply_terms")
    )
    return assess_late_deliveries(workspace, forecasts_df, terms_df, as_of, settings)


def replay_reorder_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the reorder rule on the sales history and report lost sales and mean stock."""
    daily_features_df = calendar_day_features(
        read_table(spark, data_dir, "daily_sales")
    )
    return replay.replay_reorder_rule(
        daily_features_df, read_table(spark, data_dir, "supply_terms")
    )


REPLAYED_ORDERS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT store_id, product_id, lead_days, units, lead_days::BIGINT + 1 AS n,
        ceil(moving_avg_7 * (n + 1.645::DOUBLE * 0.15 * sqrt(n)))::BIGINT AS target,
        row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date) AS step
    FROM ({CALENDAR_DAY_FEATURES_SQL}) JOIN supply_terms USING (product_id)
    WHERE moving_avg_7 IS NOT NULL AND lead_days >= 0
),
evenings AS (
    SELECT store_id, product_id, 0::BIGINT AS step, target AS balance, target AS position,
        []::BIGINT[] AS orders
    FROM days WHERE step = 1
    UNION ALL
    SELECT store_id, product_id, step, balance, greatest(target, held),
        list_append(orders, greatest(target - held, 0))
    FROM (
        SELECT store_id, product_id, days.step, target, orders,
            greatest(evenings.balance, 0) + if(days.step > n, orders[days.step - n], 0) AS morning,
            morning - units AS balance, position - least(morning, units) AS held
        FROM evenings JOIN days USING (store_id, product_id) WHERE days.step = evenings.step + 1)
)
SELECT store_id, product_id, lead_days, count(*) AS n_days, sum(units)::BIGINT AS demand_units,
    sum(greatest(-balance, 0))::BIGINT AS lost_units, count(*) FILTER (balance < 0) AS n_short_days,
    count(*) FILTER (orders[-1] > 0) AS n_orders, avg(greatest(balance, 0)) AS mean_stock
FROM days JOIN evenings USING (store_id, product_id, step) GROUP BY ALL
"""


def _publish_stock(workspace: Workspace, data_dir: str, as_of: date) -> DataFrame:
    table_names = ("daily_sales", "stock_counts", "restock_orders", "order_receipts")
    tables = [read_table(workspace.spark, data_dir, name) for name in table_names]
    return publish_current_stock(workspace, *tables, as_of)
