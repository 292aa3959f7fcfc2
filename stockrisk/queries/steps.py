"""Individual pipeline steps exposed as queries, for debugging intermediate results."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from stockrisk.columns import DATE, SERIES_DAY_KEYS
from stockrisk.operators import cleaning, features, models, scenarios
from stockrisk.operators.forecasts import get_planned_demand
from stockrisk.operators.models import FOREST_INPUTS
from stockrisk.plans.layers import replay_landing
from stockrisk.plans.workspace import Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.queries.publishing import RUN_TIME
from stockrisk.sources import landing, layers
from stockrisk.sources.layers import read_table
from stockrisk.sources.scratch import new_scratch_dir


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing files and read them with the typed CSV reader."""
    lines = read_table(spark, data_dir, "landing_lines")
    return landing.read_sales_csv(
        spark, replay_landing(Workspace.scratch(spark), lines)
    )


LANDED_SALES_SQL = f"""
WITH {sql.LANDED_CTE}
SELECT sale_date, store_id, product_id, units, unit_price, on_promo, category, revenue FROM landed
"""


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ingestion timestamp and source to the archived sales, which predate lineage tracking."""
    return landing.add_lineage(
        read_table(spark, data_dir, "archive_sales"), "archive", RUN_TIME
    )


STAMPED_ARCHIVE_SQL = f"""
SELECT *, TIMESTAMPTZ '{RUN_TIME}' AS ingested_at, 'archive' AS source_file FROM archive_sales
"""


def write_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver layer partitioned by month to enable partition pruning, and read it back."""
    uri = new_scratch_dir(spark, "monthly-silver")
    silver = _load_clean_sales(spark, data_dir).withColumn(
        "sale_month", trunc(DATE, "month")
    )
    return layers.write_layer(silver, uri, partition_by=["sale_month"])


MONTHLY_SILVER_SQL = f"""
WITH {sql.SILVER_CTE} SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM silver
"""


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates in the bronze sales, setting unparseable values to null."""
    return cleaning.parse_dates(
        read_table(spark, data_dir, "daily_sales"), strict=False
    )


DATED_SALES_SQL = f"WITH {sql.DATED_SALES_CTE} SELECT * FROM dated"


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null categories in the bronze sales with a default value."""
    return cleaning.fill_category(read_table(spark, data_dir, "daily_sales"))


CATEGORISED_SALES_SQL = """
SELECT * REPLACE (coalesce(category, 'Sin Categoria') AS category) FROM daily_sales
"""


def keep_valid_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out bronze sales whose units are null or negative (net returns)."""
    return cleaning.keep_valid_units(read_table(spark, data_dir, "daily_sales"))


VALID_SALES_SQL = "SELECT * FROM daily_sales WHERE units >= 0"


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the silver cleaning rules to the archived sales, preserving legacy columns and notes."""
    return cleaning.clean_sales(read_table(spark, data_dir, "archive_sales"))


CLEAN_ARCHIVE_SQL = f"""
SELECT * REPLACE (
    {sql.parse_date("sale_date")} AS sale_date, coalesce(category, 'Sin Categoria') AS category)
FROM archive_sales WHERE units >= 0
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned sales rows with any missing value, since feature rows must be complete."""
    return cleaning.drop_incomplete(_load_clean_sales(spark, data_dir))


COMPLETE_SALES_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT * FROM silver WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(unit_price) AND NOT isnan(revenue)
"""

_SERIES_WINDOW = """WINDOW series AS (
    PARTITION BY store_id, product_id ORDER BY sale_date NULLS FIRST, ingested_at, units)"""


def add_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-row and 7-row lags of units to the cleaned sales, keeping incomplete rows."""
    return features.add_lags(_load_sales_units(spark, data_dir))


LAGS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT sale_date, store_id, product_id, ingested_at, units, row_number() OVER series AS series_row,
    lag(units, 1) OVER series AS lag_1, lag(units, 7) OVER series AS lag_7
FROM silver {_SERIES_WINDOW}
"""


def add_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the moving average of units to the cleaned sales, keeping incomplete rows."""
    return features.add_moving_average(_load_sales_units(spark, data_dir))


MOVING_AVERAGE_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT sale_date, store_id, product_id, ingested_at, units, row_number() OVER series AS series_row,
    avg(units) OVER (series ROWS 6 PRECEDING) AS moving_avg_7
FROM silver {_SERIES_WINDOW}
"""


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day-of-week and month features to the cleaned sales."""
    return features.add_calendar(_load_sales_units(spark, data_dir))


CALENDAR_FIELDS_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT sale_date, store_id, product_id, ingested_at, units,
    (dayofweek(sale_date) + 1)::INTEGER AS day_of_week, month(sale_date)::INTEGER AS month
FROM silver
"""


def add_weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the weekend flag used by the linear model to the cleaned sales."""
    return features.add_weekend_flag(_load_sales_units(spark, data_dir))


WEEKEND_FLAG_SQL = f"""
WITH {sql.SILVER_CTE}
SELECT sale_date, store_id, product_id, ingested_at, units, (isodow(sale_date) >= 6)::INTEGER AS is_weekend
FROM silver
"""


def add_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each complete feature row with the units of the next row in its series."""
    return features.labelled_features(_load_clean_sales(spark, data_dir))


LABELLED_FEATURES_SQL = f"WITH {sql.SPLIT_CTE} SELECT * FROM labelled"


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the random forest's feature vector and expand it into one column per feature."""
    assembled = models.assemble_features(
        features.build_features(_load_clean_sales(spark, data_dir))
    )
    feature_columns = [
        col("inputs")[index].alias(name) for index, name in enumerate(FOREST_INPUTS)
    ]
    return assembled.withColumn("inputs", vector_to_array("features")).select(
        *SERIES_DAY_KEYS, *feature_columns
    )


MODEL_INPUTS_SQL = f"""
WITH {sql.GOLD_CTE}
SELECT sale_date, store_id, product_id, {", ".join(f"{name}::DOUBLE AS {name}" for name in FOREST_INPUTS)}
FROM gold
"""


def expand_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the planned demand for each of the 100 scenarios."""
    return scenarios.expand_scenarios(
        get_planned_demand(read_table(spark, data_dir, "demand_forecasts"))
    )


EXPANDED_FORECAST_SQL = f"WITH {sql.PLANNED_DEMAND_CTE} SELECT *, unnest(range(100)) AS scenario_id FROM planned"


def perturb_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the per-scenario demand used to compute risk from the planners' forecasts."""
    return scenarios.perturb_demand(expand_scenarios(spark, data_dir))


def _load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_sales(read_table(spark, data_dir, "daily_sales"))


def _load_sales_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_clean_sales(spark, data_dir).select(
        *SERIES_DAY_KEYS, "ingested_at", "units"
    )
