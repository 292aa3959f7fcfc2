"""Sales reporting queries: totals, seasonality and per-series statistics."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.operators import sales_reports, series_stats
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per day across all stores."""
    return sales_reports.compute_daily_totals(
        read_table(spark, data_dir, "daily_sales")
    )


DAILY_TOTALS_SQL = f"WITH {sql.SILVER_CTE} SELECT sale_date, {sql.TOTAL_AGGREGATES} FROM silver GROUP BY ALL"


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per product over the full history."""
    return sales_reports.compute_product_totals(
        read_table(spark, data_dir, "daily_sales")
    )


PRODUCT_TOTALS_SQL = f"SELECT product_id, {sql.TOTAL_AGGREGATES} FROM daily_sales WHERE units >= 0 GROUP BY ALL"


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by units sold."""
    return sales_reports.top_products(read_table(spark, data_dir, "daily_sales"))


TOP_PRODUCTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_units DESC, product_id))::INTEGER AS position, *
FROM ({PRODUCT_TOTALS_SQL}) WHERE product_id IS NOT NULL QUALIFY position <= 20
"""


def store_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per store and category, with subtotals for each and a grand total."""
    return sales_reports.compute_store_category_totals(
        read_table(spark, data_dir, "daily_sales")
    )


STORE_CATEGORY_TOTALS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT ['store_category', 'store', 'category', 'total'][grouping(store_id, category) + 1] AS grain,
    store_id, category, {sql.TOTAL_AGGREGATES}
FROM silver GROUP BY CUBE (store_id, category) HAVING count(*) > 0
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean units sold by day of week to show weekly seasonality."""
    return sales_reports.compute_weekday_profile(
        read_table(spark, data_dir, "daily_sales")
    )


WEEKDAY_PROFILE_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT (dayofweek(sale_date) + 1)::INTEGER AS day_of_week, (isodow(sale_date) >= 6)::INTEGER AS is_weekend,
    count(*) AS n_rows, avg(units) AS mean_units
FROM silver WHERE sale_date IS NOT NULL GROUP BY ALL
"""


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean units sold by calendar month to show yearly seasonality."""
    return sales_reports.compute_month_profile(
        read_table(spark, data_dir, "daily_sales")
    )


MONTH_PROFILE_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT month(sale_date)::INTEGER AS month, count(*) AS n_rows, avg(units) AS mean_units
FROM silver WHERE sale_date IS NOT NULL GROUP BY ALL
"""


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' ratio of mean units on promotion days to mean units on regular days."""
    return sales_reports.compute_promo_uplift(
        read_table(spark, data_dir, "daily_sales")
    )


PROMO_UPLIFT_SQL = """
SELECT store_id, product_id,
    count(*) FILTER (on_promo = 1) AS n_promo, avg(units) FILTER (on_promo = 1) AS promo_units,
    count(*) FILTER (on_promo = 0) AS n_regular, avg(units) FILTER (on_promo = 0) AS regular_units,
    promo_units / nullif(regular_units, 0) AS uplift
FROM daily_sales WHERE units >= 0 AND store_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY store_id, product_id HAVING n_promo > 0 AND n_regular > 0
"""


def product_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 200 rows for exploratory analysis."""
    return sales_reports.select_product_subset(
        read_table(spark, data_dir, "daily_sales")
    )


PRODUCT_SUBSET_SQL = f"""
WITH {sql.KEYED_SALES_CTE}
SELECT (row_number() OVER (ORDER BY product_id, sale_date, store_id, units))::INTEGER AS position,
    product_id, sale_date, store_id, units
FROM keyed WHERE product_id IN (SELECT DISTINCT product_id FROM keyed ORDER BY product_id LIMIT 2)
QUALIFY position <= 200
"""


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of store-level daily sales per product, without a full sort."""
    return sales_reports.estimate_demand_quantiles(
        read_table(spark, data_dir, "daily_sales")
    )


def approx_active_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of products sold each month, per store and across all stores."""
    return sales_reports.estimate_active_assortment(
        read_table(spark, data_dir, "daily_sales")
    )


def fit_series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series to identify growing or declining demand."""
    return series_stats.fit_trends(read_table(spark, data_dir, "daily_sales"))


SERIES_TRENDS_SQL = f"""
WITH {sql.ACTUALS_CTE},
aged AS (
    SELECT *, sale_date - min(sale_date) OVER (PARTITION BY store_id, product_id) AS age FROM actuals
)
SELECT store_id, product_id, min(sale_date) AS first_date, count(*) AS n_days,
    {sql.snap_to_zero("regr_intercept(units, age)")} AS intercept,
    {sql.snap_to_zero("regr_slope(units, age)")} AS slope,
    CASE WHEN min(units) < max(units) THEN {sql.snap_to_zero("regr_r2(units, age)")} END AS r2
FROM aged GROUP BY ALL HAVING n_days >= 2
"""


def smooth_series_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day demand per series with exponential smoothing, which needs no global model."""
    return series_stats.smooth_demand(read_table(spark, data_dir, "daily_sales"))


SMOOTHED_DEMAND_SQL = f"""
WITH {sql.ACTUALS_CTE},
histories AS (
    SELECT store_id, product_id, count(*) AS n_days, unnest([0.125, 0.25, 0.5])::DOUBLE AS alpha,
        list({{'level': units::DOUBLE, 'sse': 0::DOUBLE}} ORDER BY sale_date) AS history
    FROM actuals GROUP BY store_id, product_id HAVING count(*) >= 2
),
fits AS (
    SELECT *, list_reduce(history, lambda state, today: {{
        'level': state.level + alpha * (today.level - state.level),
        'sse': state.sse + (today.level - state.level) * (today.level - state.level)}}) AS fit
    FROM histories
)
SELECT store_id, product_id, n_days, alpha, {sql.snap_to_zero("fit.level")} AS next_demand,
    {sql.snap_to_zero("sqrt(fit.sse / (n_days - 1))")} AS rmse
FROM fits QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY fit.sse, alpha) = 1
"""


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed demand volatility per series, to compare with the risk job's assumption."""
    return series_stats.compute_demand_volatility(
        read_table(spark, data_dir, "daily_sales")
    )


SERIES_VOLATILITY_SQL = f"""
WITH {sql.ACTUALS_CTE},
ratios AS (
    SELECT store_id, product_id, units / avg(units) OVER week_before AS ratio FROM actuals
    WINDOW week_before AS (
        PARTITION BY store_id, product_id ORDER BY sale_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week_before = 7 AND avg(units) OVER week_before > 0
)
SELECT store_id, product_id, count(*) AS n_ratios, avg(ratio) AS mean_ratio,
    {sql.snap_to_zero("stddev_samp(ratio)")} AS volatility
FROM ratios GROUP BY ALL HAVING n_ratios >= 2
"""
