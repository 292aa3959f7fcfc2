"""Dashboard queries over the risk history."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.operators import accuracy, risk_reports
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table


def _mean(column: str) -> str:
    return f"(sum({column}) * 10000)::DOUBLE / (count({column}) * 10000)"


def stockout_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by mean stockout probability across all stores, dates and runs."""
    return risk_reports.rank_products_by_stockout_prob(
        read_table(spark, data_dir, "risk_history")
    )


STOCKOUT_BY_PRODUCT_SQL = f"""
SELECT (row_number() OVER (ORDER BY mean_stockout_prob DESC NULLS LAST, product_id NULLS LAST))::INTEGER
    AS position, *
FROM (SELECT product_id, {_mean("stockout_prob")} AS mean_stockout_prob FROM risk_history GROUP BY ALL)
QUALIFY position <= 50
"""


def expected_stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 products with the lowest mean expected stock across all stores, dates and runs."""
    return risk_reports.rank_products_by_expected_stock(
        read_table(spark, data_dir, "risk_history")
    )


EXPECTED_STOCK_BY_PRODUCT_SQL = f"""
SELECT (row_number() OVER (ORDER BY mean_expected_stock NULLS LAST, product_id NULLS LAST))::INTEGER
    AS position, *
FROM (SELECT product_id, {_mean("expected_stock")} AS mean_expected_stock FROM risk_history GROUP BY ALL)
QUALIFY position <= 50
"""


def demand_band_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean p50 and p95 demand for each date."""
    return risk_reports.summarize_demand_band_by_date(
        read_table(spark, data_dir, "risk_history")
    )


DEMAND_BAND_SQL = """
SELECT sale_date, avg(demand_p50) AS mean_p50, avg(demand_p95) AS mean_p95 FROM risk_history GROUP BY ALL
"""


def risk_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten risk rows as a preview of the served data."""
    return risk_reports.preview_risk(read_table(spark, data_dir, "risk_history"))


RISK_PREVIEW_SQL = """
SELECT (row_number() OVER (
    ORDER BY product_id, sale_date, store_id, processed_at,
        stockout_prob, demand_p50, demand_p95, expected_stock))::INTEGER AS position, *
FROM risk_history QUALIFY position <= 10
"""


def product_risk_timeline(
    spark: SparkSession, data_dir: str, product: str | None = None
) -> DataFrame:
    """Return one product's mean stockout probability and expected stock by date."""
    return risk_reports.get_product_risk_timeline(
        read_table(spark, data_dir, "risk_history"), product
    )


PRODUCT_RISK_TIMELINE_SQL = """
SELECT product_id, sale_date,
    avg(stockout_prob) AS mean_stockout_prob, avg(expected_stock) AS mean_expected_stock
FROM risk_history
WHERE product_id = (SELECT min(product_id) FROM risk_history) AND sale_date IS NOT NULL GROUP BY ALL
"""


def risk_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout probability changes since the previous run, so planners can skip unchanged rows."""
    return risk_reports.find_risk_changes(read_table(spark, data_dir, "risk_history"))


RISK_CHANGES_SQL = f"""
WITH runs AS (
    SELECT sale_date, store_id, product_id, processed_at, max(stockout_prob) AS prob
    FROM risk_history WHERE {sql.HAS_KEY} AND stockout_prob IS NOT NULL GROUP BY ALL
)
SELECT sale_date, store_id, product_id,
    lead(processed_at) OVER newest AS previous_at, lead(prob) OVER newest AS previous_prob,
    processed_at AS latest_at, prob AS latest_prob, (prob - previous_prob)::DECIMAL(6, 4) AS prob_change
FROM runs WINDOW newest AS (PARTITION BY sale_date, store_id, product_id ORDER BY processed_at DESC)
QUALIFY row_number() OVER newest = 1 AND prob_change <> 0
"""


def riskiest_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the earliest expected stockout in each store."""
    return risk_reports.get_riskiest_products(
        read_table(spark, data_dir, "risk_history")
    )


RISKIEST_PRODUCTS_SQL = f"""
WITH {sql.CURRENT_RISK_CTE},
at_risk AS (
    SELECT * FROM current_risk WHERE stockout_prob >= 0.5
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date) = 1
)
SELECT store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY sale_date, stockout_prob DESC, product_id))::INTEGER
        AS position,
    product_id, sale_date AS risk_date, stockout_prob
FROM at_risk QUALIFY position <= 10
"""


def store_risk_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected number of stockouts per store and date."""
    return risk_reports.summarize_store_risk_by_date(
        read_table(spark, data_dir, "risk_history")
    )


STORE_RISK_SQL = f"""
WITH {sql.CURRENT_RISK_CTE}
SELECT store_id, sale_date, count(*) AS n_products,
    sum(stockout_prob)::DOUBLE AS expected_stockouts, avg(stockout_prob) AS stockout_share
FROM current_risk WHERE stockout_prob IS NOT NULL GROUP BY ALL
"""


def risk_band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's p50 and p95 coverage of actual sales, which should be about 50% and 95%."""
    return accuracy.band_calibration(
        read_table(spark, data_dir, "risk_history"),
        read_table(spark, data_dir, "daily_sales"),
    )


BAND_CALIBRATION_SQL = f"""
WITH {sql.ACTUALS_CTE},
bands AS (
    SELECT * FROM risk_history WHERE demand_p50 IS NOT NULL AND demand_p95 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, store_id, product_id, processed_at
        ORDER BY demand_p95 DESC, demand_p50 DESC) = 1
)
SELECT processed_at, count(*) AS n_pairs,
    avg((units <= demand_p50)::INTEGER) AS within_p50, avg((units <= demand_p95)::INTEGER) AS within_p95
FROM bands JOIN actuals USING (sale_date, store_id, product_id) GROUP BY ALL
"""


def forecast_accuracy_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, MAE, RMSE and WAPE of the planners' forecasts for each product."""
    return accuracy.forecast_accuracy(
        read_table(spark, data_dir, "demand_forecasts"),
        read_table(spark, data_dir, "daily_sales"),
    )


FORECAST_ACCURACY_SQL = f"""
WITH {sql.ACTUALS_CTE}, {sql.PLANNED_DEMAND_CTE},
pairs AS (
    SELECT product_id, units, expected_demand - units AS miss
    FROM planned JOIN actuals USING (sale_date, store_id, product_id)
)
SELECT product_id, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, sum(abs(miss)) / nullif(sum(units), 0) AS wape
FROM pairs GROUP BY ALL
"""
