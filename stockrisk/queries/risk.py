"""Stock-out risk queries that simulate 100 reproducible demand scenarios from forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.columns import DEMAND_PERCENTILES
from stockrisk.operators import forecasts, inventory, risk
from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.features import build_features
from stockrisk.operators.prediction import build_baseline_forecast
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.publishing import validate_forecasts
from stockrisk.plans.restocking import validate_orders
from stockrisk.plans.workspace import Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table


def baseline_sales_to_risk(
    spark: SparkSession, data_dir: str, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute risk from bronze sales using a moving-average forecast instead of a trained model."""
    features = build_features(clean_sales(read_table(spark, data_dir, "daily_sales")))
    return risk.compute_daily_risk(build_baseline_forecast(features), settings)


def stockout_risk(
    spark: SparkSession, data_dir: str, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute the probability of a stock-out by each forecast date, per store and product."""
    return risk.compute_daily_risk(
        _load_planned_demand(Workspace.scratch(spark), data_dir), settings
    )


def product_stockout_risk(
    spark: SparkSession, data_dir: str, settings: RiskSettings = risk.PRODUCT_SETTINGS
) -> DataFrame:
    """Compute risk per product with stock pooled across stores, as in a central warehouse."""
    return risk.compute_product_risk(
        _load_planned_demand(Workspace.scratch(spark), data_dir), settings
    )


def risk_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' end-of-horizon risk over a grid of volatility and opening stock values."""
    return risk.compute_risk_sensitivity(
        _load_planned_demand(Workspace.scratch(spark), data_dir)
    )


def risk_with_counted_stock(
    spark: SparkSession, data_dir: str, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute risk using on-hand stock counts where available."""
    demand = _load_planned_demand(Workspace.scratch(spark), data_dir)
    stock_counts = read_table(spark, data_dir, "stock_counts")
    return inventory.compute_risk_with_counted_stock(
        demand, stock_counts, settings
    ).drop(*DEMAND_PERCENTILES)


def risk_with_restocking(
    spark: SparkSession, data_dir: str, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute risk assuming restock orders arrive after their supplier lead times."""
    workspace = Workspace.scratch(spark)
    arrivals = validate_orders(
        workspace,
        read_table(spark, data_dir, "restock_orders"),
        read_table(spark, data_dir, "supply_terms"),
    )
    demand = _load_planned_demand(workspace, data_dir)
    return inventory.compute_risk_with_restocking(demand, arrivals, settings).drop(
        *DEMAND_PERCENTILES
    )


def unusable_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid forecasts that the risk jobs reject, so planners can correct them."""
    return forecasts.find_invalid_forecasts(
        read_table(spark, data_dir, "demand_forecasts")
    )


UNUSABLE_FORECASTS_SQL = f"""
SELECT *, CASE WHEN NOT ({sql.HAS_KEY}) THEN 'key'
    WHEN isfinite(expected_demand) IS NOT TRUE THEN 'demand' END AS reason
FROM demand_forecasts WHERE reason IS NOT NULL
"""


def _load_planned_demand(workspace: Workspace, data_dir: str) -> DataFrame:
    return validate_forecasts(
        workspace, read_table(workspace.spark, data_dir, "demand_forecasts")
    )
