"""Inventory planning from forecast demand, stock counts, supplier lead times and orders.

``demand`` always has one row per series and date with its ``expected_demand``. Counts and orders
are reduced to one row per series, or per series and date, before they are combined with it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    greatest,
    lag,
    lit,
    sqrt,
    try_add,
    try_divide,
    unix_date,
    when,
)

from stockrisk.columns import DATE, PRODUCT, SERIES_KEYS, SERIES_DAY_KEYS
from stockrisk.operators.cleaning import (
    all_present,
    corrected_units,
    filter_keyed_sales,
)
from stockrisk.operators.groups import cumulative_window, repartition_by_keys
from stockrisk.operators.risk import compute_daily_risk
from stockrisk.operators.scenarios import OPENING_STOCK, RiskSettings
from stockrisk.operators.selection import deduplicate_by_precedence

# The 95th percentile of the standard normal distribution, to the customary three decimals.
Z_95 = 1.645


def get_latest_stock_counts(stock_counts: DataFrame) -> DataFrame:
    """Return the latest complete stock count per series, floored at 0. Same-day ties use the lowest count."""
    columns = [*SERIES_KEYS, "counted_on", "on_hand"]
    counts = stock_counts.filter(all_present(*columns)).select(
        *columns, (-col("on_hand").cast("long")).alias("scarcity")
    )
    latest = deduplicate_by_precedence(
        counts, SERIES_KEYS, ["counted_on", "scarcity"]
    ).drop("scarcity")
    return latest.withColumn("on_hand", greatest("on_hand", lit(0)))


def get_lead_times(supply_terms: DataFrame) -> DataFrame:
    """Return each product's supplier and ``lead_days``, with negative lead times set to null."""
    lead_days = when(col("lead_days") >= 0, col("lead_days"))
    return supply_terms.select(PRODUCT, "supplier_id", lead_days.alias("lead_days"))


def get_known_lead_times(supply_terms: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_lead_times` with a non-null lead time."""
    return get_lead_times(supply_terms).filter(all_present("lead_days"))


def get_valid_orders(restock_orders: DataFrame) -> DataFrame:
    """Return deduplicated orders that have all required fields and a positive quantity."""
    columns = ["order_id", *SERIES_KEYS, "ordered_on", "units"]
    return (
        restock_orders.filter(all_present(*columns) & (col("units") > 0))
        .select(*columns)
        .distinct()
    )


def find_orders_without_lead_time(
    restock_orders: DataFrame, supply_terms: DataFrame
) -> DataFrame:
    """Return valid orders that are excluded from planning because their lead time is unknown."""
    orders = get_valid_orders(restock_orders)
    return orders.join(get_known_lead_times(supply_terms), PRODUCT, "left_anti").select(
        *orders.columns
    )


def compute_expected_arrivals(
    restock_orders: DataFrame, supply_terms: DataFrame
) -> DataFrame:
    """Compute the units ``arriving`` per series and date."""
    arrival_date = date_from_unix_date(
        try_add(unix_date("ordered_on"), col("lead_days"))
    )
    return (
        _aggregate_daily_orders(restock_orders)
        .join(get_lead_times(supply_terms), PRODUCT)
        .select(
            arrival_date.alias(DATE), *SERIES_KEYS, col("ordered").alias("arriving")
        )
        .filter(all_present(DATE))
    )


def with_opening_stock(
    demand: DataFrame, stock_counts: DataFrame, default: int = OPENING_STOCK
) -> DataFrame:
    """Add ``opening_stock``: the series' latest count, or ``default`` if it was never counted."""
    joined = demand.join(
        get_latest_stock_counts(stock_counts), list(SERIES_KEYS), "left"
    )
    return joined.select(
        *demand.columns, coalesce("on_hand", lit(default)).alias("opening_stock")
    )


def with_cumulative_receipts(demand: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``received_to_date``: arrivals from the series' first date through each row's date.

    Demand rows and arrivals are unioned into one timeline, which avoids a range join. An arrival
    between two forecast dates counts from the later one.
    """
    timeline = demand.withColumn("_is_day", lit(True)).unionByName(
        arrivals.select(*SERIES_DAY_KEYS, "arriving"), allowMissingColumns=True
    )
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy(DATE)
    series_started = F.max("_is_day").over(date_window)
    return (
        repartition_by_keys(timeline, SERIES_KEYS)
        .withColumn("arriving", when(series_started, col("arriving")))
        .withColumn(
            "received_to_date", coalesce(F.sum("arriving").over(date_window), lit(0))
        )
        .filter("_is_day")
        .drop("_is_day", "arriving")
    )


def compute_risk_with_counted_stock(
    demand: DataFrame, stock_counts: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute daily risk using each series' latest stock count as its opening stock."""
    demand_with_stock = with_opening_stock(demand, stock_counts, settings.opening_stock)
    return compute_daily_risk(
        demand_with_stock, settings, stock=col("opening_stock"), keep=["opening_stock"]
    )


def compute_risk_with_restocking(
    demand: DataFrame, arrivals: DataFrame, settings: RiskSettings = RiskSettings()
) -> DataFrame:
    """Compute daily risk with stock replenished by arrivals; shortfalls carry over as backorders."""
    stock = settings.opening_stock + col("received_to_date")
    return compute_daily_risk(
        with_cumulative_receipts(demand, arrivals),
        settings,
        stock=stock,
        keep=["received_to_date"],
    )


def roll_stock_forward(demand: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Roll ``opening_stock`` forward in whole units, treating unmet demand as lost sales.

    Flooring stock at zero is a recurrence with a closed form (Lindley, 1952): cumulative lost
    sales equal the largest deficit that the unconstrained running balance has reached.
    """
    running_window = cumulative_window(SERIES_KEYS, [DATE])
    date_window = Window.partitionBy(*SERIES_KEYS).orderBy(DATE)

    def diff_from_previous(name: str) -> Column:
        return col(name) - lag(name, 1, 0).over(date_window)

    total_supply = col("opening_stock") + col("received_to_date")
    return (
        with_cumulative_receipts(demand, arrivals)
        .withColumn("demand", F.round("expected_demand").cast("long"))
        .withColumn("balance", total_supply - F.sum("demand").over(running_window))
        .withColumn(
            "lost_to_date", greatest(-F.min("balance").over(running_window), lit(0))
        )
        .withColumns(
            {
                "received": diff_from_previous("received_to_date"),
                "lost": diff_from_previous("lost_to_date"),
            }
        )
        .select(
            *SERIES_DAY_KEYS,
            "demand",
            "received",
            (col("demand") - col("lost")).alias("sold"),
            "lost",
            (col("balance") + col("lost_to_date")).alias("closing_stock"),
        )
    )


def flag_stock_levels(
    demand: DataFrame, stock_counts: DataFrame, supply_terms: DataFrame
) -> DataFrame:
    """Flag understock (below lead-time demand) and overstock (above total forecast demand)."""
    series_demand = demand.groupBy(*SERIES_KEYS).agg(
        avg("expected_demand").alias("daily_demand"),
        F.sum("expected_demand").alias("total_demand"),
    )
    on_hand = col("on_hand")
    daily_demand = col("daily_demand")
    status = (
        when(~all_present("on_hand", "lead_days"), "unknown")
        .when(on_hand < daily_demand * col("lead_days"), "understock")
        .when(on_hand > col("total_demand"), "overstock")
        .otherwise("ok")
    )
    return (
        series_demand.join(
            get_latest_stock_counts(stock_counts), list(SERIES_KEYS), "left"
        )
        .join(get_lead_times(supply_terms), PRODUCT, "left")
        .select(
            *SERIES_KEYS,
            on_hand,
            "lead_days",
            daily_demand,
            try_divide(on_hand, daily_demand).alias("cover_days"),
            status.alias("status"),
        )
    )


def total_demand_p95(
    total: Column, sum_of_squares: Column, volatility: float
) -> Column:
    """Return the 95th percentile of total demand, assuming days are independent."""
    return total + Z_95 * volatility * sqrt(sum_of_squares)


def suggest_orders(
    demand: DataFrame,
    stock_counts: DataFrame,
    supply_terms: DataFrame,
    restock_orders: DataFrame,
    volatility: float = RiskSettings.volatility,
) -> DataFrame:
    """Suggest order quantities so that stock and open orders cover 95th-percentile lead-time demand.

    Only series with a stock count and a lead time get a suggestion.
    """
    stock_and_terms = get_latest_stock_counts(stock_counts).join(
        get_known_lead_times(supply_terms), PRODUCT
    )
    events = demand.unionByName(
        _aggregate_daily_orders(restock_orders), allowMissingColumns=True
    )
    events = events.withColumn(
        "first_date", F.min(DATE).over(Window.partitionBy(*SERIES_KEYS))
    )
    lead_demand = when(
        datediff(DATE, "first_date") <= col("lead_days"), col("expected_demand")
    )
    in_transit = datediff("first_date", "ordered_on").between(1, col("lead_days"))
    requirements = (
        events.filter(all_present("first_date"))
        .join(stock_and_terms, list(SERIES_KEYS))
        .groupBy(*SERIES_KEYS, "supplier_id", "on_hand")
        .agg(
            F.sum(when(in_transit, col("ordered")).otherwise(0)).alias("on_order"),
            total_demand_p95(
                F.sum(lead_demand), F.sum(lead_demand * lead_demand), volatility
            ).alias("lead_demand_p95"),
        )
    )
    shortfall = ceil(col("lead_demand_p95") - col("on_hand") - col("on_order"))
    return requirements.withColumn("suggested_units", greatest(shortfall, lit(0)))


def get_units_since_count(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Return corrected daily units for dates after each series' count from :func:`get_latest_stock_counts`."""
    after_earliest_count = col(DATE) > counts.agg(F.min("counted_on")).scalar()
    daily_units = corrected_units(
        filter_keyed_sales(sales).filter(after_earliest_count)
    )
    return (
        daily_units.join(counts, list(SERIES_KEYS))
        .filter(col(DATE) > col("counted_on"))
        .select(*daily_units.columns)
    )


def find_stockout_alerts(daily_units: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the first date per series on which cumulative corrected units since the count exceed the counted stock."""
    return (
        daily_units.join(counts, list(SERIES_KEYS))
        .filter(col(DATE) > col("counted_on"))
        .withColumn(
            "units_sold", F.sum("units").over(cumulative_window(SERIES_KEYS, [DATE]))
        )
        .filter(col("units_sold") > col("on_hand"))
        .groupBy(*SERIES_KEYS, "counted_on", "on_hand")
        .agg(
            F.min(DATE).alias("stockout_date"), F.min("units_sold").alias("units_sold")
        )
    )


def _aggregate_daily_orders(restock_orders: DataFrame) -> DataFrame:
    return (
        get_valid_orders(restock_orders)
        .groupBy(*SERIES_KEYS, "ordered_on")
        .agg(F.sum("units").alias("ordered"))
    )
