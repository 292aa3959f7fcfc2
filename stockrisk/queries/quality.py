"""Data quality queries for the landing files and the medallion layers."""

from pyspark.sql import DataFrame, SparkSession

from stockrisk.operators import audits
from stockrisk.operators.cleaning import clean_sales, has_valid_units
from stockrisk.operators.features import build_features
from stockrisk.operators.line_checks import infer_column_types
from stockrisk.plans.layers import quarantine_lines
from stockrisk.plans.workspace import Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landing file to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "landing_lines"))


LANDING_SCHEMA_SQL = f"""
WITH {sql.LINE_FIELDS_CTE},
cells AS (
    SELECT file_name, line_no, unnest(fields) AS cell, generate_subscripts(fields, 1)::INTEGER AS position
    FROM line_fields
),
header AS (SELECT file_name, position, cell AS column_name FROM cells WHERE line_no = 1),
body AS (SELECT file_name, position, cell FROM cells WHERE line_no <> 1 AND cell <> '')
SELECT file_name, position, column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count({sql.parse_integer("cell")}) THEN 'int'
        WHEN count({sql.parse_integer("cell", "BIGINT")}) THEN 'bigint'
        WHEN count({sql.parse_double("cell")}) THEN 'double'
        WHEN count({sql.parse_date("cell")}) THEN 'date'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_values
FROM header LEFT JOIN body USING (file_name, position) GROUP BY ALL
"""


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing lines and return them for reporting to upstream producers."""
    return quarantine_lines(
        Workspace.scratch(spark), read_table(spark, data_dir, "landing_lines")
    )


QUARANTINED_LINES_SQL = f"""
WITH {sql.LANDED_CTE}
SELECT source_file AS file_name, line_no, line_text,
    CASE WHEN len(fields) <> 8 THEN 'field_count'
        WHEN {sql.parse_date("sale_date")} IS NULL THEN 'date'
        WHEN store_id IS NULL OR product_id IS NULL THEN 'key'
        WHEN fields[4] <> '' AND units IS NULL OR fields[5] <> '' AND unit_price IS NULL
            OR fields[6] <> '' AND on_promo IS NULL OR fields[8] <> '' AND revenue IS NULL THEN 'number'
        WHEN units IS NULL OR units < 0 THEN 'units' END AS reason
FROM landed WHERE reason IS NOT NULL
"""


def profile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, series count and date range of the bronze, silver and gold layers."""
    bronze = read_table(spark, data_dir, "daily_sales")
    silver = clean_sales(bronze)
    return audits.profile_layers(
        {"bronze": bronze, "silver": silver, "gold": build_features(silver)}
    )


_PROFILE_AGGREGATES = """count(*) AS n_rows,
    count(DISTINCT (store_id, product_id)) FILTER (store_id IS NOT NULL AND product_id IS NOT NULL)
        AS n_series,
    min(sale_date) AS first_date, max(sale_date) AS last_date"""

LAYER_PROFILE_SQL = f"""
WITH {sql.GOLD_CTE}
SELECT 'bronze' AS layer, {_PROFILE_AGGREGATES} FROM dated
UNION ALL SELECT 'silver', {_PROFILE_AGGREGATES} FROM silver
UNION ALL SELECT 'gold', {_PROFILE_AGGREGATES} FROM gold
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the bronze sales columns that reports depend on."""
    return audits.null_profile(read_table(spark, data_dir, "daily_sales"))


NULL_PROFILE_SQL = """
SELECT unnest(['product_id', 'sale_date', 'units', 'revenue']) AS column_name,
    count(*) - unnest([
        count(product_id), count(sale_date), count(units), count(*) FILTER (NOT isnan(revenue))
    ]) AS n_missing,
    count(*) AS n_rows
FROM daily_sales
"""


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last dates in the bronze sales."""
    return audits.date_range(read_table(spark, data_dir, "daily_sales"))


DATE_RANGE_SQL = f"""
WITH {sql.DATED_SALES_CTE} SELECT min(sale_date) AS first_date, max(sale_date) AS last_date FROM dated
"""


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales rows before and after cleaning."""
    return audits.row_audit(
        read_table(spark, data_dir, "daily_sales"), has_valid_units()
    )


ROW_AUDIT_SQL = "SELECT count(*) AS n_before, count(*) FILTER (units >= 0) AS n_after FROM daily_sales"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops or repairs per source file, to trace data loss."""
    return audits.cleaning_audit(read_table(spark, data_dir, "daily_sales"))


CLEANING_AUDIT_SQL = f"""
WITH {sql.DATED_SALES_CTE}
SELECT source_file, count(*) AS n_before, count(*) FILTER (units >= 0) AS n_after,
    count(*) FILTER (units < 0) AS n_negative, count(*) FILTER (units IS NULL) AS n_null_units,
    count(*) FILTER (units >= 0 AND category IS NULL) AS n_category_filled,
    count(*) FILTER (units >= 0 AND sale_date IS NULL) AS n_undated
FROM dated GROUP BY ALL
"""


def series_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate dates per series, since lag features assume one row per day."""
    return audits.series_continuity(read_table(spark, data_dir, "daily_sales"))


SERIES_CONTINUITY_SQL = f"""
WITH {sql.KEYED_SALES_CTE},
reported AS (
    SELECT store_id, product_id, sale_date, count(*) AS n,
        sale_date - lag(sale_date) OVER (PARTITION BY store_id, product_id ORDER BY sale_date) - 1 AS gap
    FROM keyed GROUP BY store_id, product_id, sale_date
)
SELECT store_id, product_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
    sum(n)::BIGINT AS n_rows, count(*) AS n_days, count(*) FILTER (n > 1) AS n_repeated_days,
    max(sale_date) - min(sale_date) + 1 - count(*) AS n_missing_days,
    coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM reported GROUP BY ALL
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion delay per store to size the lookback window for reruns."""
    return audits.late_arrival_profile(read_table(spark, data_dir, "daily_sales"))


LATE_ARRIVALS_SQL = f"""
WITH {sql.DATED_SALES_CTE},
delays AS (
    SELECT store_id, (make_timestamp(epoch_us(ingested_at))::DATE - sale_date)::INTEGER AS delay
    FROM dated WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT store_id, count(*) AS n_rows, count(*) FILTER (delay > 1) AS n_late,
    quantile_disc(delay, 0.95) AS delay_p95, max(delay) AS max_delay
FROM delays GROUP BY ALL
"""
