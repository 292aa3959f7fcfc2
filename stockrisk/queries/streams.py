"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.plans.layers import replay_landing
from stockrisk.plans.workspace import Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table, stream_table
from stockrisk.sources.scratch import new_scratch_dir
from stockrisk.streaming import views
from stockrisk.streaming.landing import start_landing_ingestion


def stream_landing_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest landing files into the silver layer without reprocessing earlier files."""
    workspace = Workspace.scratch(spark)
    landing_uri = replay_landing(
        workspace, read_table(spark, data_dir, "landing_lines")
    )
    return start_landing_ingestion(workspace, landing_uri).silver().drop("ingested_at")


LANDED_SILVER_SQL = f"WITH {sql.LANDED_SILVER_CTE} SELECT * EXCLUDE (arrived_at, line_no) FROM landed_silver"


def stream_latest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per series and day from a stream of sales and corrections."""
    sales = stream_table(spark, data_dir, "daily_sales")
    return views.start_live_sales(
        sales, new_scratch_dir(spark, "latest-sales")
    ).result()


LATEST_SALES_SQL = f"""
WITH {sql.KEYED_SALES_CTE}
SELECT sale_date, store_id, product_id, units, unit_price, revenue, ingested_at FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY sale_date, store_id, product_id
    ORDER BY ingested_at DESC, units DESC, unit_price DESC NULLS LAST, revenue DESC NULLS LAST) = 1
"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream and maintain daily totals per store."""
    sales = stream_table(spark, data_dir, "daily_sales")
    return views.start_live_daily_totals(
        sales, new_scratch_dir(spark, "daily-totals")
    ).result()


STORE_DAILY_TOTALS_SQL = f"""
WITH {sql.KEYED_SALES_CTE}
SELECT store_id, sale_date, count(*) AS n_rows, {sql.TOTAL_AGGREGATES}
FROM (SELECT DISTINCT sale_date, store_id, product_id, units, revenue FROM keyed) GROUP BY ALL
"""


def stream_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest features per series for scoring."""
    sales = stream_table(spark, data_dir, "daily_sales")
    return views.start_live_features(
        sales, new_scratch_dir(spark, "series-features")
    ).result()


LATEST_FEATURES_SQL = f"""
WITH {sql.ACTUALS_CTE},
histories AS (
    SELECT store_id, product_id, max(sale_date) AS sale_date, list(units ORDER BY sale_date DESC) AS recent
    FROM actuals GROUP BY ALL HAVING count(*) >= 8
)
SELECT store_id, product_id, sale_date, recent[1] AS units, recent[2] AS lag_1, recent[8] AS lag_7,
    list_avg(recent[1:7]) AS moving_avg_7, (dayofweek(sale_date) + 1)::INTEGER AS day_of_week,
    month(sale_date)::INTEGER AS month
FROM histories
"""


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose cumulative sales since their latest stock count exceed that count."""
    sales = stream_table(spark, data_dir, "daily_sales")
    stock_counts = read_table(spark, data_dir, "stock_counts")
    return views.start_live_alerts(
        sales, stock_counts, new_scratch_dir(spark, "stockout-alerts")
    ).result()


STOCKOUT_ALERTS_SQL = f"""
WITH {sql.ACTUALS_CTE}, {sql.STOCK_COUNTS_CTE},
sold AS (
    SELECT store_id, product_id, counted_on, on_hand, sale_date AS stockout_date,
        (sum(units) OVER (PARTITION BY store_id, product_id ORDER BY sale_date))::BIGINT AS units_sold
    FROM actuals JOIN counts USING (store_id, product_id) WHERE sale_date > counted_on
)
SELECT * FROM sold WHERE units_sold > on_hand
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY stockout_date) = 1
"""


def stream_forecast_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each series' end-of-horizon risk as forecasts are issued and revised."""
    forecasts = stream_table(spark, data_dir, "demand_forecasts")
    return views.start_live_risk(
        forecasts, new_scratch_dir(spark, "forecast-risk")
    ).result()
