"""End-to-end purchase planning: train on sales, forecast demand, assess risk and schedule orders."""

from datetime import timedelta
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockrisk.columns import DATE
from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.inventory import (
    compute_expected_arrivals,
    find_orders_without_lead_time,
)
from stockrisk.operators.prediction import ALL_LAGS
from stockrisk.operators.purchasing import (
    PlanPeriod,
    project_period_demand,
    get_last_sale_date,
    plan_orders,
    summarize_plan_outcomes,
    build_planning_inputs,
    stock_before,
    compute_baseline_demand,
)
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.layers import build_gold
from stockrisk.plans.publishing import publish_future_demand
from stockrisk.plans.training import map_concurrently, train_forest
from stockrisk.plans.workspace import PURCHASE_OUTCOMES, PURCHASE_PLAN, Workspace
from stockrisk.sources.scratch import materialize


def validate_orders(
    workspace: Workspace, restock_orders: DataFrame, supply_terms: DataFrame
) -> DataFrame:
    """Quarantine orders without a valid lead time and return the expected arrivals for the rest."""
    workspace.set_aside(
        "orders_without_lead_time",
        find_orders_without_lead_time(restock_orders, supply_terms),
    )
    return compute_expected_arrivals(restock_orders, supply_terms)


def plan_restocking(
    workspace: Workspace,
    bronze: DataFrame,
    stock_counts: DataFrame,
    supply_terms: DataFrame,
    restock_orders: DataFrame,
    order_rules: DataFrame | None = None,
    period: PlanPeriod | None = None,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Overwrite the purchase plan, which by default covers the 13 weeks after the last sale date.

    Training uses only sales dated before the period. Every series with sales or a stock count is
    reported in ``PURCHASE_OUTCOMES``. Series that cannot be planned are also quarantined rather
    than given imputed inputs.
    """
    if period is None:
        last_sale_date = get_last_sale_date(bronze)
        if last_sale_date is None:
            raise ValueError("There are no dated sales to plan from")
        period = PlanPeriod(last_sale_date + timedelta(1))

    def train_and_forecast() -> DataFrame:
        build_gold(
            workspace,
            clean_sales(bronze).filter(col(DATE) < period.first_day),
            ALL_LAGS,
        )
        train_forest(workspace)
        return publish_future_demand(workspace)

    def prepare_inputs() -> tuple[DataFrame, DataFrame]:
        arrivals = materialize(validate_orders(workspace, restock_orders, supply_terms))
        stock = stock_before(period.first_day, bronze, stock_counts, arrivals)
        baseline_demand = compute_baseline_demand(bronze, period.first_day)
        return arrivals, materialize(
            build_planning_inputs(
                baseline_demand, stock, supply_terms, period, order_rules
            )
        )

    # The jobs are independent, so run them concurrently to use cores left idle between stages.
    forecast, (arrivals, plan_inputs) = map_concurrently(
        workspace.spark, call, [train_and_forecast, prepare_inputs]
    )
    demand = project_period_demand(forecast, plan_inputs, period)
    orders = workspace.write(
        PURCHASE_PLAN, plan_orders(demand, plan_inputs, arrivals, period, settings)
    )
    workspace.write(PURCHASE_OUTCOMES, summarize_plan_outcomes(plan_inputs, orders))
    workspace.set_aside(
        "unplanned_series", plan_inputs.filter(col("reason").isNotNull())
    )
    return orders
