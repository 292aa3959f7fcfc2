"""Jobs that use order receipts to build the current stock layer and assess late-delivery risk."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockrisk.columns import DATE, SERIES_KEYS
from stockrisk.operators.cleaning import all_present
from stockrisk.operators.deliveries import (
    check_receipts,
    current_stock,
    order_progress,
    risk_with_late_deliveries,
)
from stockrisk.operators.inventory import find_orders_without_lead_time
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.publishing import validate_forecasts
from stockrisk.plans.workspace import CURRENT_STOCK, ORDER_PROGRESS, Workspace
from stockrisk.sources.scratch import materialize_as_parquet


def publish_current_stock(
    workspace: Workspace,
    bronze: DataFrame,
    stock_counts: DataFrame,
    restock_orders: DataFrame,
    order_receipts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Overwrite order progress and current stock with end-of-day snapshots for ``as_of``; return the stock."""
    receipts = materialize_as_parquet(
        check_receipts(order_receipts, restock_orders, as_of)
    )
    workspace.set_aside("unusable_receipts", receipts.filter(all_present("reason")))
    orders = workspace.write(ORDER_PROGRESS, order_progress(restock_orders, receipts))
    return workspace.write(
        CURRENT_STOCK, current_stock(bronze, stock_counts, orders, as_of)
    )


def assess_late_deliveries(
    workspace: Workspace,
    forecasts: DataFrame,
    supply_terms: DataFrame,
    as_of: date,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Compute stockout risk from the stored stock and orders, accounting for late deliveries.

    Series without a stock count and orders without a valid lead time are quarantined.
    """
    stock = workspace.read(CURRENT_STOCK)
    orders = workspace.read(ORDER_PROGRESS)
    demand = materialize_as_parquet(
        validate_forecasts(workspace, forecasts).filter(col(DATE) > as_of)
    )
    unmatched_demand = demand.join(
        stock.filter(all_present("on_hand")), list(SERIES_KEYS), "left_anti"
    )
    workspace.set_aside(
        "uncounted_series", unmatched_demand.select(*SERIES_KEYS).distinct()
    )
    workspace.set_aside(
        "orders_without_lead_time", find_orders_without_lead_time(orders, supply_terms)
    )
    return risk_with_late_deliveries(
        demand, stock, orders, supply_terms, as_of, settings
    )
