"""Queries over planner-supplied demand scenarios, assuming an opening stock of 500 units."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.columns import DATE, PRODUCT, RISK_MEASURES
from stockrisk.operators import scenarios
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table


def project_scenario_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative demand, projected stock and the stock-out flag for each scenario path."""
    return scenarios.compute_scenario_stock(
        read_table(spark, data_dir, "demand_scenarios")
    )


SCENARIO_STOCK_SQL = f"WITH {sql.build_scenario_paths_cte()} SELECT * FROM paths"


def summarize_scenario_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk per store, product and date from supplied scenarios instead of simulated ones."""
    return scenarios.compute_scenario_risk(
        read_table(spark, data_dir, "demand_scenarios")
    )


SCENARIO_RISK_SQL = f"""
WITH {sql.build_scenario_paths_cte()}
SELECT sale_date, store_id, product_id, count(*) AS n_scenarios, avg(stockout) AS stockout_prob,
    quantile_disc(demand, 0.5) AS demand_p50, quantile_disc(demand, 0.95) AS demand_p95,
    avg(projected_stock) AS expected_stock
FROM paths GROUP BY ALL
"""


def summarize_product_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario risk per product, with stock pooled across stores and interpolated percentiles."""
    demand_scenarios = read_table(spark, data_dir, "demand_scenarios")
    risk = scenarios.compute_scenario_risk(
        demand_scenarios, [PRODUCT], interpolate=True
    )
    return risk.select(PRODUCT, DATE, "n_scenarios", *RISK_MEASURES)


PRODUCT_SCENARIO_RISK_SQL = f"""
WITH {sql.build_scenario_paths_cte("product_id")}
SELECT product_id, sale_date, count(*) AS n_scenarios, avg(stockout) AS stockout_prob,
    quantile_cont(demand, 0.5) AS demand_p50, quantile_cont(demand, 0.95) AS demand_p95,
    avg(projected_stock) AS expected_stock
FROM paths GROUP BY ALL
"""


def first_stockout_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' earliest and median first stock-out date across scenarios."""
    return scenarios.find_first_stockout_dates(project_scenario_stock(spark, data_dir))


FIRST_STOCKOUT_DATES_SQL = f"""
WITH {sql.build_scenario_paths_cte()},
outcomes AS (
    SELECT store_id, product_id, scenario_id, min(sale_date) FILTER (stockout = 1) AS out_on
    FROM paths GROUP BY ALL
)
SELECT store_id, product_id, count(*) AS n_scenarios, count(out_on) AS n_stockouts,
    min(out_on) AS earliest_date,
    list(out_on ORDER BY out_on NULLS LAST)[(count(*) + 1) // 2] AS median_date
FROM outcomes GROUP BY ALL
"""

_SCENARIO_TOTALS_CTE = f"""{sql.build_scenario_paths_cte()},
totals AS (
    SELECT store_id, product_id, scenario_id, sum(demand) AS total, min(sale_date) AS first_date
    FROM paths GROUP BY ALL
)"""


def stock_for_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock each series needs to cover demand in 95% of its scenarios."""
    return scenarios.compute_service_level_stock(
        read_table(spark, data_dir, "demand_scenarios")
    )


SERVICE_LEVEL_STOCK_SQL = f"""
WITH {_SCENARIO_TOTALS_CTE}
SELECT store_id, product_id, count(*) AS n_scenarios,
    ceil(quantile_disc(total, 0.95))::BIGINT AS required_stock,
    greatest(required_stock - 500, 0) AS extra_units, avg((total <= 500)::INTEGER) AS service_at_500
FROM totals GROUP BY store_id, product_id
"""


def expected_lost_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost to stock-outs per series, to compare with the cost of extra stock."""
    return scenarios.estimate_lost_revenue(
        read_table(spark, data_dir, "demand_scenarios"),
        read_table(spark, data_dir, "daily_sales"),
    )


LOST_REVENUE_SQL = f"""
WITH {_SCENARIO_TOTALS_CTE}, {sql.KEYED_SALES_CTE},
losses AS (
    SELECT store_id, product_id, avg(greatest(total - 500, 0)) AS lost_units, min(first_date) AS first_date
    FROM totals GROUP BY ALL
)
SELECT losses.store_id, losses.product_id, lost_units, unit_price, lost_units * unit_price AS lost_revenue
FROM losses LEFT JOIN keyed
    ON losses.store_id = keyed.store_id AND losses.product_id = keyed.product_id
    AND sale_date <= first_date AND isfinite(unit_price) AND unit_price > 0
QUALIFY row_number() OVER (
    PARTITION BY losses.store_id, losses.product_id
    ORDER BY sale_date DESC, ingested_at DESC, unit_price DESC) = 1
"""
