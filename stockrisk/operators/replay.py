"""Backtesting of the reorder rule against historical sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stockrisk.columns import DATE, PRODUCT, SERIES_KEYS
from stockrisk.operators.cleaning import all_present
from stockrisk.operators.features import MOVING_AVERAGE
from stockrisk.operators.inventory import total_demand_p95, get_known_lead_times
from stockrisk.operators.scenarios import RiskSettings

_COUNTER_COLUMNS = ("n_days", "demand_units", "lost_units", "n_short_days", "n_orders")


def replay_reorder_rule(
    daily_sales: DataFrame,
    supply_terms: DataFrame,
    volatility: float = RiskSettings.volatility,
) -> DataFrame:
    """Simulate an end-of-day order-up-to policy and return lost demand and mean stock per series.

    ``daily_sales`` must have one row per series and calendar day. Each day's target stock covers p95
    demand, based on its moving average, until that day's order arrives (lead time plus one day).
    Opening stock equals the first target. Each day depends on the previous one, so a series' days are
    collected into an array and folded in order; the date range bounds the array size.
    """
    cover_days = col("lead_days").cast("long") + 1

    def compute_target_stock(day: Column) -> Column:
        return ceil(
            day[MOVING_AVERAGE] * total_demand_p95(cover_days, cover_days, volatility)
        )

    def simulate_day(state: Column, day: Column) -> Column:
        # ``pending`` is a FIFO queue holding each day's order, including zero-unit orders, until it is due.
        is_due = size(state["pending"]) == cover_days
        received = when(is_due, get(state["pending"], 0)).otherwise(0)
        balance = state["stock"] + received - day["units"]
        stock = greatest(balance, lit(0))
        on_order = state["on_order"] - received
        order_units = greatest(compute_target_stock(day) - stock - on_order, lit(0))
        open_orders = F.slice(
            state["pending"], 1 + is_due.cast("int"), size(state["pending"])
        )
        increments = (
            1,
            day["units"],
            stock - balance,
            (balance < 0).cast("int"),
            (order_units > 0).cast("int"),
        )
        return struct(
            *(
                (state[name] + increment).alias(name)
                for name, increment in zip(_COUNTER_COLUMNS, increments)
            ),
            (state["stock_days"] + stock).alias("stock_days"),
            (on_order + order_units).alias("on_order"),
            stock.alias("stock"),
            concat(open_orders, array(order_units)).alias("pending"),
        )

    initial_state = struct(
        *(
            lit(0).cast("long").alias(name)
            for name in (*_COUNTER_COLUMNS, "stock_days", "on_order")
        ),
        compute_target_stock(col("days")[0]).alias("stock"),
        array().cast("array<long>").alias("pending"),
    )
    return (
        daily_sales.filter(all_present(MOVING_AVERAGE))
        .groupBy(*SERIES_KEYS)
        .agg(
            sort_array(collect_list(struct(DATE, "units", MOVING_AVERAGE))).alias(
                "days"
            )
        )
        .join(get_known_lead_times(supply_terms), PRODUCT)
        .select(
            *SERIES_KEYS,
            "lead_days",
            aggregate("days", initial_state, simulate_day).alias("end"),
        )
        .select(*SERIES_KEYS, "lead_days", "end.*")
        .select(
            *SERIES_KEYS,
            "lead_days",
            *_COUNTER_COLUMNS,
            (col("stock_days") / col("n_days")).alias("mean_stock"),
        )
    )
