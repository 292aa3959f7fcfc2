"""Dashboard queries over the serving table, to which every risk run appends its rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    min_by,
    row_number,
)

from stockrisk.columns import (
    DATE,
    PRODUCT,
    RISK_MEASURES,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    STORE,
)
from stockrisk.functions.numbers import decimal_mean
from stockrisk.operators.cleaning import all_present
from stockrisk.operators.selection import deduplicate_by_precedence, preview

# Deduplication order per series and date: latest run first, with ties broken by the most severe risk measures.
RISK_PRECEDENCE = ("processed_at", *RISK_MEASURES)
CHART_BARS = 50


def current_risk(history: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per series and date, dropping rows with incomplete keys."""
    return deduplicate_by_precedence(
        history.filter(all_present(*SERIES_DAY_KEYS)), SERIES_DAY_KEYS, RISK_PRECEDENCE
    )


def rank_products_by_stockout_prob(
    history: DataFrame, n: int = CHART_BARS
) -> DataFrame:
    """Return the ``n`` products with the highest mean stock-out probability."""
    means = history.groupBy(PRODUCT).agg(_mean("stockout_prob"))
    return preview(
        means, [desc_nulls_last("mean_stockout_prob"), asc_nulls_last(PRODUCT)], n
    )


def rank_products_by_expected_stock(
    history: DataFrame, n: int = CHART_BARS
) -> DataFrame:
    """Return the ``n`` products with the lowest mean expected stock."""
    means = history.groupBy(PRODUCT).agg(_mean("expected_stock"))
    return preview(
        means, [asc_nulls_last("mean_expected_stock"), asc_nulls_last(PRODUCT)], n
    )


def summarize_demand_band_by_date(history: DataFrame) -> DataFrame:
    """Return mean p50 and p95 demand per date. These are means of percentiles, not percentiles of a total."""
    return history.groupBy(DATE).agg(
        decimal_mean(col("demand_p50")).alias("mean_p50"),
        decimal_mean(col("demand_p95")).alias("mean_p95"),
    )


def preview_risk(history: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows ordered by product and date."""
    sort_columns = [
        asc_nulls_last(name) for name in (PRODUCT, DATE, STORE, *RISK_PRECEDENCE)
    ]
    return preview(history, sort_columns, n)


def get_product_risk_timeline(
    history: DataFrame, product_id: str | None = None
) -> DataFrame:
    """Return a product's mean stock-out probability and stock per date, defaulting to the smallest product id."""
    selected_id = (
        history.agg(F.min(PRODUCT)).scalar() if product_id is None else lit(product_id)
    )
    return (
        history.filter((col(PRODUCT) == selected_id) & all_present(DATE))
        .groupBy(PRODUCT, DATE)
        .agg(_mean("stockout_prob"), _mean("expected_stock"))
        .orderBy(DATE)
    )


def find_risk_changes(history: DataFrame) -> DataFrame:
    """Find changes in stock-out probability between the last two runs for each series and date."""
    runs = (
        history.filter(all_present(*SERIES_DAY_KEYS, "stockout_prob"))
        .groupBy(*SERIES_DAY_KEYS, "processed_at")
        .agg(F.max("stockout_prob").alias("prob"))
    )
    # Spark also applies a row_number limit before the shuffle (window group limit pushdown).
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_DAY_KEYS).orderBy(desc("processed_at"))
    )
    last_two_runs = runs.withColumn("age", recency_rank).filter(col("age") <= 2)
    return (
        last_two_runs.groupBy(*SERIES_DAY_KEYS)
        .agg(
            F.min("processed_at").alias("previous_at"),
            min_by("prob", "processed_at").alias("previous_prob"),
            F.max("processed_at").alias("latest_at"),
            max_by("prob", "processed_at").alias("latest_prob"),
        )
        .withColumn("prob_change", col("latest_prob") - col("previous_prob"))
        .filter(col("prob_change") != 0)
    )


def get_riskiest_products(
    history: DataFrame, n: int = 10, threshold: float = 0.5
) -> DataFrame:
    """Return the ``n`` products per store whose stock-out probability reaches ``threshold`` earliest."""
    at_risk = (
        _get_current_probability(history)
        .filter(col("stockout_prob") >= threshold)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(DATE).alias("risk_date"),
            min_by("stockout_prob", DATE).alias("stockout_prob"),
        )
    )
    rank_window = Window.partitionBy(STORE).orderBy(
        "risk_date", desc("stockout_prob"), PRODUCT
    )
    return at_risk.select(
        STORE,
        row_number().over(rank_window).alias("position"),
        PRODUCT,
        "risk_date",
        "stockout_prob",
    ).filter(col("position") <= n)


def summarize_store_risk_by_date(history: DataFrame) -> DataFrame:
    """Return the expected number and share of out-of-stock products per store and date."""
    return (
        _get_current_probability(history)
        .filter(all_present("stockout_prob"))
        .groupBy(STORE, DATE)
        .agg(
            count("*").alias("n_products"),
            F.sum("stockout_prob").cast("double").alias("expected_stockouts"),
            decimal_mean(col("stockout_prob")).alias("stockout_share"),
        )
    )


def _get_current_probability(history: DataFrame) -> DataFrame:
    """Deduplicate like :func:`current_risk`, omitting columns that only break ties between equal probabilities."""
    precedence = RISK_PRECEDENCE[:2]
    keyed = history.filter(all_present(*SERIES_DAY_KEYS)).select(
        *SERIES_DAY_KEYS, *precedence
    )
    return deduplicate_by_precedence(keyed, SERIES_DAY_KEYS, precedence)


def _mean(column_name: str) -> Column:
    return decimal_mean(col(column_name)).alias(f"mean_{column_name}")
