"""Purchase planning: order quantities, suppliers and dates that keep stock sufficient for high demand."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    date_add,
    datediff,
    dayofweek,
    explode,
    get,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from stockrisk.columns import DATE, PRODUCT, SERIES_KEYS, SERIES_DAY_KEYS
from stockrisk.functions.dates import to_utc_date
from stockrisk.operators.cleaning import (
    all_present,
    corrected_units,
    keep_valid_units,
    filter_keyed_sales,
    parse_dates,
)
from stockrisk.operators.groups import cumulative_window
from stockrisk.operators.inventory import (
    total_demand_p95,
    get_latest_stock_counts,
    get_lead_times,
    roll_stock_forward,
    get_units_since_count,
    with_cumulative_receipts,
)
from stockrisk.operators.prediction import FORECAST_DAYS
from stockrisk.operators.risk import compute_daily_risk
from stockrisk.operators.scenarios import RiskSettings

_DAYS_PER_WEEK = 7
_ORDER_RULES_SCHEMA = (
    "product_id string, pack_size int, min_order_units int, order_weekdays array<int>"
)


@dataclass(frozen=True)
class PlanPeriod:
    """The planning horizon. Orders can be placed on its first day and then at a fixed interval.

    For a series with a long lead time, the horizon extends through the days covered by its first order.
    A lead time above ``max_lead_days`` is treated as a data error and reported.
    """

    first_day: date
    n_days: int = 13 * _DAYS_PER_WEEK
    days_between_orders: int = _DAYS_PER_WEEK
    max_lead_days: int = 10 * 365

    @property
    def last_day(self) -> date:
        return self.first_day + timedelta(self.n_days - 1)


def get_last_sale_date(bronze: DataFrame) -> date | None:
    """Return the latest sale date. Rows dated after their ingestion are ignored as typos."""
    sales = keep_valid_units(bronze).filter(all_present(*SERIES_KEYS))
    sale_dates = parse_dates(
        sales.groupBy(DATE).agg(F.max("ingested_at").alias("last_load")), strict=False
    )
    return sale_dates.agg(
        F.max(when(col(DATE) <= to_utc_date(col("last_load")), col(DATE)))
    ).first()[0]


def compute_baseline_demand(
    sales: DataFrame, as_of: date, n_days: int = 8 * _DAYS_PER_WEEK
) -> DataFrame:
    """Return ``last_sale_date`` and ``usual_units`` for each series with sales before ``as_of``.

    ``usual_units`` is the mean of corrected units over the preceding ``n_days``, or null if there were no sales.
    """
    age_days = datediff(lit(as_of), DATE)
    prior_sales = filter_keyed_sales(sales).filter(age_days >= 1)
    history = corrected_units(prior_sales.filter(age_days <= n_days)).unionByName(
        prior_sales.filter(age_days > n_days).select(*SERIES_DAY_KEYS),
        allowMissingColumns=True,
    )
    return history.groupBy(*SERIES_KEYS).agg(
        F.max(DATE).alias("last_sale_date"), avg("units").alias("usual_units")
    )


def project_period_demand(
    forecast: DataFrame, planning_inputs: DataFrame, period: PlanPeriod
) -> DataFrame:
    """Project daily demand over the horizon for each series that :func:`build_planning_inputs` accepts.

    ``forecast`` must cover at least a week. Later days repeat the pattern of its last week, scaled to
    :func:`compute_baseline_demand`. Otherwise an active promotion, or drift in the recursive forecast,
    would distort orders for months. A series without a current forecast, such as a new listing, uses
    baseline demand throughout.
    """
    sorted_days = sort_array(collect_list(struct("forecast_date", "expected_demand")))
    series_forecasts = forecast.groupBy(*SERIES_KEYS).agg(
        F.max("forecast_date").alias("ends"),
        sorted_days["expected_demand"].alias("forecast"),
    )
    end_offset = datediff(DATE, "ends")
    last_week = F.slice("forecast", -_DAYS_PER_WEEK, _DAYS_PER_WEEK)
    weekly_total = aggregate(last_week, lit(0.0), lambda total, units: total + units)
    weight = try_divide(
        get("last_week", pmod(end_offset - 1, lit(_DAYS_PER_WEEK))) * _DAYS_PER_WEEK,
        "weekly",
    )
    forecast_units = get("forecast", size("forecast") - 1 + end_offset)
    expected_demand = coalesce(
        forecast_units, coalesce(weight, lit(1)) * col("usual_units")
    )
    first_cycle_end = date_add(
        "first_order_on", col("lead_days") + col("cycle_days") - 1
    )
    plan_dates = sequence(
        lit(period.first_day), greatest(lit(period.last_day), first_cycle_end)
    )
    return (
        planning_inputs.filter(col("reason").isNull())
        .join(
            series_forecasts.filter(col("ends") >= period.first_day),
            list(SERIES_KEYS),
            "left",
        )
        .withColumns({"last_week": last_week, "weekly": weekly_total})
        .withColumn(DATE, explode(plan_dates))
        .select(*SERIES_DAY_KEYS, expected_demand.alias("expected_demand"))
    )


def stock_before(
    as_of: date, sales: DataFrame, stock_counts: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Compute ``opening_stock`` on ``as_of`` from each series' latest stock count, actual sales and deliveries."""
    counts = get_latest_stock_counts(stock_counts.filter(col("counted_on") < as_of))
    sales_since_count = (
        get_units_since_count(sales, counts)
        .filter(col(DATE) < as_of)
        .join(counts, list(SERIES_KEYS))
    )
    # Add a row at each end of the date range so that deliveries are included even when nothing was sold.
    boundary_dates = array(date_add("counted_on", 1), lit(as_of - timedelta(1)))
    boundary_rows = counts.withColumn(DATE, explode(boundary_dates)).withColumn(
        "units", lit(0)
    )
    daily_demand = (
        sales_since_count.drop("ingested_at")
        .unionByName(boundary_rows.filter(datediff(lit(as_of), "counted_on") > 1))
        .groupBy(*SERIES_DAY_KEYS, col("on_hand").alias("opening_stock"))
        .agg(F.sum("units").alias("expected_demand"))
    )
    closing = (
        roll_stock_forward(daily_demand, arrivals)
        .groupBy(*SERIES_KEYS)
        .agg(max_by("closing_stock", DATE).alias("rolled"))
    )
    return counts.join(closing, list(SERIES_KEYS), "left").select(
        *SERIES_KEYS, coalesce("rolled", "on_hand").alias("opening_stock")
    )


def build_planning_inputs(
    baseline_demand: DataFrame,
    stock: DataFrame,
    supply_terms: DataFrame,
    period: PlanPeriod,
    order_rules: DataFrame | None = None,
) -> DataFrame:
    """Join demand, stock and ordering terms for each series that has sales or a stock count.

    ``reason`` is set if the series cannot be planned. A series without sales in the last ``FORECAST_DAYS``
    is considered inactive. In ``order_rules``, nulls, empty lists and values below 1 impose no constraint.
    A product with fixed order weekdays is ordered on the first matching date, then at whole-week intervals.
    """
    if order_rules is None:
        order_rules = baseline_demand.sparkSession.createDataFrame(
            [], _ORDER_RULES_SCHEMA
        )
    first_week = lit(
        [period.first_day + timedelta(offset) for offset in range(_DAYS_PER_WEEK)]
    )
    first_allowed = get(
        F.filter(
            first_week, lambda day: array_contains("order_weekdays", dayofweek(day))
        ),
        0,
    )
    rounded_cycle_days = (
        math.ceil(period.days_between_orders / _DAYS_PER_WEEK) * _DAYS_PER_WEEK
    )
    rule_columns = [
        greatest("pack_size", lit(1)).alias("pack_size"),
        greatest("min_order_units", lit(1)).alias("min_order_units"),
        coalesce(first_allowed, lit(period.first_day)).alias("first_order_on"),
        when(first_allowed.isNull(), period.days_between_orders)
        .otherwise(rounded_cycle_days)
        .alias("cycle_days"),
    ]
    is_active = datediff(lit(period.first_day), "last_sale_date") <= FORECAST_DAYS
    reason = (
        when(~is_active.eqNullSafe(True), "not_selling")
        .when(col("opening_stock").isNull(), "no_count")
        .when(col("lead_days").isNull(), "no_lead_time")
        .when(col("lead_days") > period.max_lead_days, "implausible_lead_time")
    )
    return (
        baseline_demand.join(stock, list(SERIES_KEYS), "full")
        .join(get_lead_times(supply_terms), PRODUCT, "left")
        .join(order_rules, PRODUCT, "left")
        .withColumn("reason", reason)
        .select(
            *SERIES_KEYS,
            "usual_units",
            "opening_stock",
            "supplier_id",
            "lead_days",
            *rule_columns,
            "reason",
        )
    )


def plan_orders(
    demand: DataFrame,
    planning_inputs: DataFrame,
    arrivals: DataFrame,
    period: PlanPeriod,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Plan the latest and smallest permitted orders that cover the 95th percentile of cumulative demand.

    An order covers the days from its arrival until the next possible delivery. ``forecast_units`` is
    the demand over those days. ``stockout_prob`` is their maximum risk with open orders only, and
    ``remaining_prob`` also includes the planned orders. Expected unmet demand before the first
    possible delivery is reported as ``lost_units``; it is neither purchased nor backordered.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    running_window = cumulative_window(SERIES_KEYS, [DATE])
    units = col("expected_demand")
    supply = col("opening_stock") + col("received_to_date")
    p95 = total_demand_p95(
        F.sum(units).over(running_window),
        F.sum(units * units).over(running_window),
        settings.volatility,
    )
    slack_days = datediff(DATE, "first_order_on") - col("lead_days")
    order_on = date_add("first_order_on", slack_days - slack_days % col("cycle_days"))
    order_window = series_window.orderBy("order_on")
    daily_plan = (
        with_cumulative_receipts(demand, arrivals)
        .join(planning_inputs.filter(col("reason").isNull()), list(SERIES_KEYS))
        .withColumns(
            {
                "forecast_units": units,
                "order_on": when(slack_days >= 0, order_on),
                "shortfall": when(slack_days >= 0, p95 - supply),
                "unserved": when(
                    slack_days < 0, F.sum(units).over(running_window) - supply
                ),
            }
        )
        .withColumn(
            "lost_units", greatest(F.max("unserved").over(series_window), lit(0.0))
        )
        .withColumn(
            "needed", ceil(F.max("shortfall").over(order_window) - col("lost_units"))
        )
        .withColumn("needs", sort_array(collect_set("needed").over(order_window)))
        .withColumn(
            "bought",
            aggregate("needs", lit(0).cast("long"), _cumulative_units_after_order),
        )
    )

    cycle_columns = [
        "supplier_id",
        "lead_days",
        "opening_stock",
        "lost_units",
        "order_on",
        "bought",
    ]
    planned_supply = supply + col("lost_units") + col("bought")
    passthrough_columns = [*cycle_columns, "received_to_date", "forecast_units"]
    return (
        compute_daily_risk(
            daily_plan,
            settings,
            stock=supply,
            other_stock=planned_supply,
            keep=passthrough_columns,
        )
        .filter(col("order_on").isNotNull())
        .groupBy(*SERIES_KEYS, *cycle_columns)
        .agg(
            F.max("received_to_date").alias("on_order"),
            F.sum("forecast_units").alias("forecast_units"),
            F.max("stockout_prob").alias("stockout_prob"),
            F.max("other_stockout_prob").alias("remaining_prob"),
        )
        .withColumn(
            "order_units",
            col("bought") - lag("bought", 1, 0).over(series_window.orderBy("order_on")),
        )
        .filter(col("order_units") > 0)
        .select(
            "supplier_id",
            "order_on",
            date_add("order_on", "lead_days").alias("arrives_on"),
            *SERIES_KEYS,
            "order_units",
            "opening_stock",
            "on_order",
            "forecast_units",
            "lost_units",
            "stockout_prob",
            "remaining_prob",
        )
    )


def summarize_plan_outcomes(planning_inputs: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each series' ``order_units`` and ``outcome``: ordered, enough_stock, or why it was not planned."""
    order_totals = orders.groupBy(*SERIES_KEYS).agg(
        F.sum("order_units").alias("order_units")
    )
    planned_outcome = when(col("order_units") > 0, "ordered").otherwise("enough_stock")
    outcomes = planning_inputs.join(order_totals, list(SERIES_KEYS), "left").fillna(
        0, ["order_units"]
    )
    return outcomes.withColumn("outcome", coalesce("reason", planned_outcome)).drop(
        "reason"
    )


def _cumulative_units_after_order(bought: Column, needed: Column) -> Column:
    """Return cumulative units purchased after the smallest permitted order that reaches ``needed``."""
    n_packs = ceil(greatest(needed - bought, "min_order_units") / col("pack_size"))
    return when(needed > bought, bought + n_packs * col("pack_size")).otherwise(bought)
