"""Delivery tracking: receipt-to-order reconciliation, current stock and supplier reliability."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    get,
    greatest,
    inline,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from stockrisk.columns import DATE, PRODUCT, SCENARIO, SERIES_KEYS, SERIES_DAY_KEYS
from stockrisk.functions.noise import build_rng_key, random_bits
from stockrisk.operators.cleaning import all_present, corrected_units, union_batches
from stockrisk.operators.groups import (
    RANK,
    Groups,
    percentile_of_ranked,
    rank_rows,
    cumulative_window,
    repartition_by_keys,
)
from stockrisk.operators.inventory import (
    get_known_lead_times,
    get_latest_stock_counts,
    get_valid_orders,
)
from stockrisk.operators.scenarios import RiskSettings, expand_scenarios, perturb_demand

_RECEIPT_COLUMNS = ["receipt_id", "order_id", "received_on", "units"]


def check_receipts(
    order_receipts: DataFrame, restock_orders: DataFrame, as_of: date
) -> DataFrame:
    """Deduplicate and validate receipts at ``as_of``. ``reason`` is the first failed check, or null if valid."""
    reason = (
        when(~all_present(*_RECEIPT_COLUMNS), "incomplete")
        .when(col("units") <= 0, "units")
        .when(col("ordered_on").isNull(), "unknown_order")
        .when(col("received_on") < col("ordered_on"), "before_order")
        .when(col("received_on") > as_of, "future")
    )
    orders = get_valid_orders(restock_orders).select("order_id", "ordered_on")
    receipts = order_receipts.select(*_RECEIPT_COLUMNS).distinct()
    return receipts.join(orders, "order_id", "left").select(
        *_RECEIPT_COLUMNS, reason.alias("reason")
    )


def order_progress(restock_orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Reconcile each valid order with the receipts accepted by :func:`check_receipts`.

    Adds daily ``deliveries`` (null if there are none), ``open_units`` and ``completed_on``, the date
    on which cumulative receipts first reached the ordered units.
    """
    daily_receipts = receipts.filter(col("reason").isNull()).groupBy(
        "order_id", "received_on"
    )
    daily_receipts = daily_receipts.agg(F.sum("units").alias("received"))
    running_total = F.sum("received").over(
        cumulative_window(["order_id"], ["received_on"])
    )
    deliveries = sort_array(
        collect_list(struct("received_on", "received", "so_far"))
    ).alias("deliveries")
    order_deliveries = (
        daily_receipts.withColumn("so_far", running_total)
        .groupBy("order_id")
        .agg(deliveries)
    )

    received = coalesce(array_max(col("deliveries.so_far")), lit(0))
    fulfilling_deliveries = F.filter(
        "deliveries", lambda delivery: delivery["so_far"] >= col("units")
    )
    orders = get_valid_orders(restock_orders).join(order_deliveries, "order_id", "left")
    return orders.withColumns(
        {
            "open_units": greatest(col("units") - received, lit(0)),
            "completed_on": array_min(fulfilling_deliveries["received_on"]),
        }
    )


def current_stock(
    sales: DataFrame, stock_counts: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest stock count, movements since then, and units on hand and on order per series.

    Covers every series with a sale, stock count or order. ``orders`` is the output of
    :func:`order_progress`. ``on_hand`` is null for series without a stock count.
    """
    latest_counts = get_latest_stock_counts(
        stock_counts.filter(col("counted_on") <= as_of)
    )
    movements = union_batches(
        corrected_units(sales)
        .filter(col(DATE) <= as_of)
        .select(*SERIES_DAY_KEYS, "units"),
        orders.select(*SERIES_KEYS, inline("deliveries"))
        .groupBy(*SERIES_KEYS, "received_on")
        .agg(F.sum("received").alias("received")),
        orders.groupBy(*SERIES_KEYS).agg(F.sum("open_units").alias("open_units")),
    )

    def sum_since_count(units_col: str, date_col: str) -> Column:
        total = coalesce(
            F.sum(when(col(date_col) > col("counted_on"), col(units_col))), lit(0)
        )
        return when(col("counted_on").isNotNull(), total)

    received = sum_since_count("received", "received_on")
    sold = sum_since_count("units", DATE)
    stock_count_cols = ["counted_on", "counted_units"]
    balance = col("counted_units") + received - sold
    return (
        movements.join(
            latest_counts.withColumnRenamed("on_hand", "counted_units"),
            list(SERIES_KEYS),
            "full",
        )
        .groupBy(*SERIES_KEYS, *stock_count_cols)
        .agg(
            F.max(DATE).alias("last_sale_date"),
            received.alias("received"),
            sold.alias("sold"),
            when(balance < 0, 0).otherwise(balance).alias("on_hand"),
            coalesce(F.sum("open_units"), lit(0)).alias("on_order"),
        )
        .select(
            *SERIES_KEYS,
            "last_sale_date",
            *stock_count_cols,
            "received",
            "sold",
            "on_hand",
            "on_order"
        )
    )


def supplier_report(
    orders: DataFrame, supply_terms: DataFrame, as_of: date
) -> DataFrame:
    """Report on-time delivery, fill rate and lead times per supplier for orders due by ``as_of``."""
    delay = col("delay")
    n_orders = col("n_orders")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    n_complete = sum_if(n_orders, delay.isNotNull())
    total_lead_days = sum_if(col("lead_days"), delay.isNotNull())
    return (
        _orders_by_delay(orders, supply_terms, as_of)
        .groupBy("supplier_id")
        .agg(
            F.sum(n_orders).alias("n_due"),
            n_complete.alias("n_complete"),
            sum_if(n_orders, delay <= 0).alias("n_on_time"),
            F.sum("n_undelivered").alias("n_undelivered"),
            (F.sum("filled_units") / F.sum("units")).alias("fill_rate"),
            try_divide(total_lead_days, n_complete).alias("agreed_days"),
            try_divide(total_lead_days + F.sum(delay * n_orders), n_complete).alias(
                "actual_days"
            ),
            percentile_of_ranked(delay, 95).alias("delay_p95"),
        )
    )


def risk_with_late_deliveries(
    demand: DataFrame,
    stock: DataFrame,
    orders: DataFrame,
    supply_terms: DataFrame,
    as_of: date,
    settings: RiskSettings = RiskSettings(),
) -> DataFrame:
    """Simulate stockout risk after ``as_of``, sampling open orders' delays from supplier history.

    ``stock`` is the output of :func:`current_stock`. ``on_time_prob`` is the stockout probability
    under the same demand scenarios if every order arrives on its due date. Forecast days and arrivals
    form one timeline per series, which is expanded into scenarios only after the shuffle.
    """
    due_day = unix_date("ordered_on").cast("long") + col("lead_days")
    open_orders = orders.filter(col("open_units") > 0).join(
        get_known_lead_times(supply_terms), PRODUCT
    )

    def get_arrival_day(delay: Column | int) -> Column:
        return greatest(due_day + delay, unix_date(lit(as_of + timedelta(1)))).alias(
            "day"
        )

    on_time_arrivals = open_orders.groupBy(*SERIES_KEYS, get_arrival_day(0)).agg(
        F.sum("open_units").alias("on_time")
    )
    sampled_arrivals = (
        _add_sampled_delays(
            open_orders, _orders_by_delay(orders, supply_terms, as_of), settings
        )
        .groupBy(*SERIES_KEYS, get_arrival_day(col("delay")), SCENARIO)
        .agg(F.sum("open_units").alias("units"))
        .groupBy(*SERIES_KEYS, "day")
        .agg(
            map_from_entries(collect_list(struct(SCENARIO, "units"))).alias("arriving")
        )
    )
    future_demand = demand.filter(col(DATE) > as_of).withColumn("day", unix_date(DATE))
    timeline = (
        repartition_by_keys(
            union_batches(future_demand, on_time_arrivals, sampled_arrivals),
            SERIES_KEYS,
        )
        .join(
            stock.filter(all_present("on_hand")).select(*SERIES_KEYS, "on_hand"),
            list(SERIES_KEYS),
        )
        .fillna(0, ["expected_demand", "on_time"])
    )

    def project_stock(arriving_units: Column) -> Column:
        net_change = coalesce(arriving_units, lit(0)) - col("demand")
        return col("on_hand") + F.sum(net_change).over(
            Window.partitionBy(*SERIES_KEYS, SCENARIO).orderBy("day")
        )

    delayed_units = try_element_at("arriving", col(SCENARIO))
    return (
        perturb_demand(expand_scenarios(timeline, settings.n_scenarios), settings)
        .withColumns(
            {
                "stock": project_stock(delayed_units),
                "stock_if_on_time": project_stock(col("on_time")),
            }
        )
        .filter(all_present(DATE))
        .groupBy(*SERIES_DAY_KEYS, "on_hand")
        .agg(
            avg((col("stock") < 0).cast("int")).alias("stockout_prob"),
            avg((col("stock_if_on_time") < 0).cast("int")).alias("on_time_prob"),
            avg("stock").alias("expected_stock"),
        )
    )


def _orders_by_delay(
    orders: DataFrame, supply_terms: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate due orders by supplier and ``delay`` (null for incomplete orders), then rank by delay."""
    due_orders = orders.join(get_known_lead_times(supply_terms), PRODUCT)
    due_orders = due_orders.filter(
        datediff(lit(as_of), "ordered_on") >= col("lead_days")
    )
    delay = datediff("completed_on", "ordered_on") - col("lead_days")
    totals = due_orders.groupBy(
        "supplier_id", delay.alias("delay"), delay.isNull().alias("incomplete")
    ).agg(
        count("*").alias("n_orders"),
        count_if(col("deliveries").isNull()).alias("n_undelivered"),
        F.sum("units").alias("units"),
        F.sum(col("units") - col("open_units")).alias("filled_units"),
        F.sum("lead_days").alias("lead_days"),
    )
    return rank_rows(
        totals, Groups(["supplier_id", "incomplete"]), ["delay"], weight="n_orders"
    )


def _add_sampled_delays(
    open_orders: DataFrame, delay_history: DataFrame, settings: RiskSettings
) -> DataFrame:
    """Sample a ``delay`` per order and scenario from the supplier's completed orders, or 0 if it has none."""
    distributions = delay_history.filter(all_present("delay")).groupBy(
        struct("supplier_id").alias("supplier")
    )
    ranked_delays = sort_array(collect_list(struct(RANK, "delay")))
    distributions = distributions.agg(
        ranked_delays.alias("past"), F.max(RANK).alias("n")
    )
    sampled_rank = pmod(
        random_bits(build_rng_key(settings.seed, "order_id"), col(SCENARIO)), col("n")
    )
    delay = get(F.filter("past", lambda entry: entry[RANK] > col("rank")), 0)["delay"]
    joined = open_orders.withColumn("supplier", struct("supplier_id")).join(
        distributions, "supplier", "left"
    )
    order_scenarios = expand_scenarios(joined, settings.n_scenarios).withColumn(
        "rank", sampled_rank
    )
    return order_scenarios.withColumn("delay", coalesce(delay, lit(0)))
