"""Descriptive sales reports. Each accepts sales from any layer and includes only rows with valid units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    desc,
    grouping_id,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from stockrisk.columns import DATE, PRODUCT, SERIES_KEYS, STORE
from stockrisk.functions.numbers import sum_ignoring_nan
from stockrisk.operators.cleaning import (
    all_present,
    fill_category,
    keep_valid_units,
    filter_keyed_sales,
    parse_dates,
)
from stockrisk.operators.features import add_calendar, add_weekend_flag
from stockrisk.operators.selection import preview


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Sum units and revenue per date. Missing or unparseable dates are grouped under a null date."""
    return _aggregate_by_raw_date(sales).groupBy(DATE).agg(*_total_aggregates())


def compute_product_totals(sales: DataFrame) -> DataFrame:
    """Sum units and revenue per product. Sales without a product are grouped under a null id."""
    return keep_valid_units(sales).groupBy(PRODUCT).agg(*_total_aggregates())


def top_products(sales: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` products by units sold."""
    totals = compute_product_totals(sales.filter(all_present(PRODUCT)))
    return preview(totals, [desc("total_units"), PRODUCT], k)


def compute_store_category_totals(sales: DataFrame) -> DataFrame:
    """Sum units and revenue per store and category, with subtotals. ``grain`` gives the aggregation level."""
    # Pre-aggregate before the cube so that individual sales rows are not replicated for each grain.
    base_totals = (
        fill_category(keep_valid_units(sales))
        .groupBy(STORE, "category")
        .agg(*_total_aggregates(prefix=""))
    )
    grain = lit(["store_category", "store", "category", "total"])[grouping_id()]
    cube = base_totals.cube(STORE, "category").agg(
        grain.alias("grain"), *_total_aggregates()
    )
    return cube.select("grain", STORE, "category", "total_units", "total_revenue")


def compute_weekday_profile(sales: DataFrame) -> DataFrame:
    """Compute mean units per row by day of the week."""
    return _compute_seasonal_profile(sales, "day_of_week", "is_weekend")


def compute_month_profile(sales: DataFrame) -> DataFrame:
    """Compute mean units per row by calendar month across all years."""
    return _compute_seasonal_profile(sales, "month")


def compute_promo_uplift(sales: DataFrame) -> DataFrame:
    """Compare mean units with and without a promotion, for series that have both kinds of sales."""
    promo_units = when(col("on_promo") == 1, col("units"))
    regular_units = when(col("on_promo") == 0, col("units"))
    return (
        keep_valid_units(sales)
        .filter(all_present(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(
            count(promo_units).alias("n_promo"),
            avg(promo_units).alias("promo_units"),
            count(regular_units).alias("n_regular"),
            avg(regular_units).alias("regular_units"),
        )
        .filter(all_present("promo_units", "regular_units"))
        .withColumn("uplift", try_divide("promo_units", "regular_units"))
    )


def select_product_subset(
    sales: DataFrame, n_products: int = 2, n_rows: int = 200
) -> DataFrame:
    """Return a small deterministic sample: the earliest rows of the products with the smallest ids."""
    sort_columns = [PRODUCT, DATE, STORE, "units"]
    keyed = filter_keyed_sales(sales).select(*sort_columns)
    selected_ids = keyed.select(PRODUCT).distinct().orderBy(PRODUCT).limit(n_products)
    return preview(
        keyed.filter(col(PRODUCT) <= selected_ids.agg(F.max(PRODUCT)).scalar()),
        sort_columns,
        n_rows,
    )


def estimate_demand_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50 and p95 units per product, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = percentile_approx("units", [0.5, 0.95], accuracy)
    return (
        keep_valid_units(sales)
        .filter(all_present(PRODUCT))
        .groupBy(PRODUCT)
        .agg(
            count("*").alias("n_rows"),
            quantiles[0].alias("units_p50"),
            quantiles[1].alias("units_p95"),
        )
    )


def estimate_active_assortment(
    sales: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Estimate the number of distinct products sold per month and store. A null store marks the chain-wide total."""
    positive_sales = filter_keyed_sales(sales).filter(col("units") > 0)
    sales_with_month = positive_sales.withColumn("month_start", trunc(DATE, "month"))
    return sales_with_month.groupingSets(
        [["month_start", STORE], ["month_start"]], "month_start", STORE
    ).agg(
        count("*").alias("n_rows"),
        approx_count_distinct(PRODUCT, relative_error).alias("n_products"),
    )


def _total_aggregates(prefix: str = "total_") -> list[Column]:
    return [
        F.sum("units").alias(f"{prefix}units"),
        sum_ignoring_nan(col("revenue")).alias(f"{prefix}revenue"),
    ]


def _aggregate_by_raw_date(sales: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by raw date before parsing, so that parsing runs once per distinct value instead of per row."""
    grouped = keep_valid_units(sales).groupBy(DATE)
    return parse_dates(
        grouped.agg(*(measures or _total_aggregates(prefix=""))), strict=False
    )


def _compute_seasonal_profile(sales: DataFrame, *group_columns: str) -> DataFrame:
    daily_totals = _aggregate_by_raw_date(
        sales, count("*").alias("n_rows"), F.sum("units").alias("units")
    )
    return (
        add_weekend_flag(add_calendar(daily_totals))
        .groupBy(*group_columns)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("units") / F.sum("n_rows")).alias("mean_units"),
        )
        .filter(all_present(*group_columns))
    )
