"""Data quality audits: missing values, rows dropped by cleaning, date gaps and late-arriving sales."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnan,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from stockrisk.columns import DATE, PRODUCT, SERIES_KEYS, STORE, quoted
from stockrisk.functions.dates import to_utc_date
from stockrisk.operators.cleaning import (
    all_present,
    partition_by_series,
    has_valid_units,
    filter_keyed_sales,
    parse_dates,
    union_batches,
)
from stockrisk.operators.groups import Groups, percentile_of_ranked, rank_rows

KEY_COLUMNS = (PRODUCT, DATE, "units", "revenue")


def row_audit(df: DataFrame, predicate: Column) -> DataFrame:
    """Count the rows before and after a filter in a single pass."""
    return df.agg(count("*").alias("n_before"), count_if(predicate).alias("n_after"))


def null_profile(df: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Count the null or NaN values in each of ``columns``."""

    def profile_column(name: str) -> Column:
        value = col(quoted(name))
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        is_missing = value.isNull() | isnan(value) if is_float else value.isNull()
        return struct(
            lit(name).alias("column_name"),
            count_if(is_missing).alias("n_missing"),
            count("*").alias("n_rows"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("profiles")).select(
        inline("profiles")
    )


def date_range(sales: DataFrame) -> DataFrame:
    """Return the earliest and latest sale dates, ignoring malformed values."""
    return parse_dates(sales.select(DATE).distinct(), strict=False).agg(*_date_bounds())


def profile_layers(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, series count and date range of each layer, including empty layers."""

    def profile_layer(name: str, sales: DataFrame) -> DataFrame:
        grouped = parse_dates(sales, strict=False).groupBy(*SERIES_KEYS)
        return grouped.agg(count("*").alias("n_rows"), *_date_bounds()).agg(
            lit(name).alias("layer"),
            coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
            count_if(all_present(*SERIES_KEYS)).alias("n_series"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )

    return union_batches(
        *(profile_layer(name, sales) for name, sales in layers.items())
    )


def cleaning_audit(bronze: DataFrame) -> DataFrame:
    """Count rows per source file before and after cleaning, with a breakdown of drops and repairs."""
    is_valid = has_valid_units()
    units = col("units")
    return (
        parse_dates(bronze, strict=False)
        .groupBy("source_file")
        .agg(
            count("*").alias("n_before"),
            count_if(is_valid).alias("n_after"),
            count_if(units < 0).alias("n_negative"),
            count_if(units.isNull()).alias("n_null_units"),
            count_if(is_valid & col("category").isNull()).alias("n_category_filled"),
            count_if(is_valid & col(DATE).isNull()).alias("n_undated"),
        )
    )


def series_continuity(sales: DataFrame) -> DataFrame:
    """Report date gaps and duplicate dates per series, both of which shift row-based lags."""
    previous_date = lag(DATE).over(Window.partitionBy(*SERIES_KEYS).orderBy(DATE))
    daily_counts = (
        filter_keyed_sales(partition_by_series(sales))
        .groupBy(*SERIES_KEYS, DATE)
        .count()
    )
    return (
        daily_counts.withColumn(
            "gap", coalesce(datediff(DATE, previous_date) - 1, lit(0))
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            *_date_bounds(),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_days"),
            count_if(col("count") > 1).alias("n_repeated_days"),
            F.sum("gap").alias("n_missing_days"),
            F.max("gap").alias("longest_gap"),
        )
    )


def late_arrival_profile(bronze: DataFrame, expected_delay_days: int = 1) -> DataFrame:
    """Profile the sale-to-ingestion delay per store. Rows exceeding ``expected_delay_days`` count as late."""
    sales = parse_dates(bronze, strict=False).filter(all_present(STORE, DATE))
    ingestion_delay = datediff(to_utc_date(col("ingested_at")), DATE)
    delay_counts = sales.groupBy(STORE, ingestion_delay.alias("delay")).count()
    delay = col("delay")
    return (
        rank_rows(delay_counts, Groups([STORE]), [delay], weight="count")
        .groupBy(STORE)
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(delay > expected_delay_days, col("count")).otherwise(0)).alias(
                "n_late"
            ),
            percentile_of_ranked(delay, 95).alias("delay_p95"),
            F.max(delay).alias("max_delay"),
        )
    )


def _date_bounds() -> list[Column]:
    return [F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date")]
