"""Clean raw sales (bronze) into analysis-ready sales (silver)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StringType

from stockrisk.columns import DATE, SERIES_KEYS, SERIES_DAY_KEYS, quoted
from stockrisk.functions.dates import try_parse_date
from stockrisk.operators.groups import Groups
from stockrisk.operators.selection import deduplicate_by_precedence

# The label under which sales without a category are reported.
DEFAULT_CATEGORY = "Sin Categoria"


def has_valid_units() -> Column:
    """Check that units are non-negative. Zero (no sales that day) is valid; net returns and nulls are not."""
    return col("units") >= 0


def all_present(*columns: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(
        lambda left, right: left & right, (col(name).isNotNull() for name in columns)
    )


def parse_dates(sales: DataFrame, strict: bool = True) -> DataFrame:
    """Convert ``sale_date`` to a date. Malformed strings fail the job if ``strict``, otherwise become null."""
    raw_date = col(DATE)
    if not isinstance(sales.schema[DATE].dataType, StringType):
        return sales.withColumn(DATE, raw_date.cast("date"))
    parsed_date = try_parse_date(raw_date)
    if strict:
        parse_error = raise_error(
            concat(lit("Malformed sale_date '"), raw_date, lit("'"))
        )
        parsed_date = coalesce(parsed_date, when(raw_date.isNotNull(), parse_error))
    return sales.withColumn(DATE, parsed_date)


def fill_category(sales: DataFrame, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Fill null categories with ``default``, leaving empty and blank strings unchanged."""
    return sales.withColumn("category", coalesce("category", lit(default)))


def keep_valid_units(sales: DataFrame) -> DataFrame:
    """Drop rows whose units are negative (net returns) or null."""
    return sales.filter(has_valid_units())


def clean_sales(sales: DataFrame, strict: bool = False) -> DataFrame:
    """Apply the silver rules: drop invalid units, parse dates and fill null categories.

    Duplicate rows are kept and all other columns pass through. The operation is idempotent.
    """
    return fill_category(parse_dates(keep_valid_units(sales), strict))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, or in any column of ``subset``."""
    return df.dropna(
        subset=[quoted(name) for name in (df.columns if subset is None else subset)]
    )


def filter_keyed_sales(sales: DataFrame) -> DataFrame:
    """Return sales that have valid units, a store, a product and a parseable date."""
    parsed = parse_dates(keep_valid_units(sales), strict=False)
    if isinstance(sales.schema[DATE].dataType, StringType):
        # The explode blocks predicate pushdown; otherwise every date filter would parse the string again.
        parsed = parsed.withColumn(DATE, explode(array(DATE)))
    return parsed.filter(all_present(*SERIES_DAY_KEYS))


def corrected_units(sales: DataFrame) -> DataFrame:
    """Deduplicate to the latest ingested row per series and day, breaking ties by highest units."""
    keyed_sales = filter_keyed_sales(sales).select(
        *SERIES_DAY_KEYS, "units", "ingested_at"
    )
    return deduplicate_by_precedence(
        keyed_sales, [*SERIES_KEYS, DATE], ["ingested_at", "units"]
    )


def partition_by_series(df: DataFrame) -> DataFrame:
    """Drop rows with a null store or product and partition the rest for successive per-series steps."""
    keyed_df = df.filter(all_present(*SERIES_KEYS))
    return Groups.measure(keyed_df, SERIES_KEYS).gather(keyed_df)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    if not batches:
        raise ValueError("At least one batch is needed")
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
