"""Queries that publish results and run the end-to-end pipeline."""

import uuid
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stockrisk.functions.dates import to_utc_date
from stockrisk.operators.cleaning import clean_sales, union_batches
from stockrisk.operators.risk_reports import current_risk
from stockrisk.operators.serving import (
    FORECAST_REPORT_SCHEMA,
    PROCESSED_AT,
    RISK_REPORT_SCHEMA,
)
from stockrisk.plans.flow import run_flow
from stockrisk.plans.layers import build_gold, replay_landing
from stockrisk.plans.merges import merge_risk
from stockrisk.plans.publishing import (
    export_risk,
    publish_forecasts,
    publish_risk,
    serve,
)
from stockrisk.plans.training import train_forest
from stockrisk.plans.workspace import BRONZE, FEATURES, RISK, SILVER, Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.queries.scenarios import SCENARIO_RISK_SQL, summarize_scenario_risk
from stockrisk.sources.exports import read_export
from stockrisk.sources.layers import read_table, write_layer
from stockrisk.sources.serving_tables import CatalogTable

RUN_TIME = datetime(2024, 12, 2, 6, tzinfo=UTC)


def run_sales_to_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages on the landing CSV files: ingest, clean, build features, train and publish."""
    workspace = Workspace.scratch(spark)
    landing_dir = replay_landing(
        workspace, read_table(spark, data_dir, "landing_lines")
    )
    return run_flow(
        spark,
        landing_dir,
        workspace.root,
        _create_serving_table(workspace, RISK_REPORT_SCHEMA),
    ).read(RISK)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a pipeline crash, resume the run and report the state of each stage.

    The crash occurs at the worst-case point: after the risk rows are appended to the serving table but
    before the stage is marked complete. Returns each stage's attempt count and stored row count.
    """
    workspace = Workspace.scratch(spark)
    landing_dir = replay_landing(
        workspace, read_table(spark, data_dir, "landing_lines")
    )
    serving_table = _create_serving_table(workspace, RISK_REPORT_SCHEMA)
    with suppress(_SimulatedCrash):
        run_flow(
            spark,
            landing_dir,
            workspace.root,
            _CrashAfterAppendTable(**vars(serving_table)),
            run_id="drill",
        )
    run_flow(spark, landing_dir, workspace.root, serving_table, run_id="drill")

    train_size_df = workspace.run_log.read().filter(col("name") == "n_train")
    counts_by_stage = {
        "ingest": workspace.read(BRONZE).groupBy().count(),
        "clean": workspace.read(SILVER).groupBy().count(),
        "features": workspace.read(FEATURES).groupBy().count(),
        "train": train_size_df.agg(F.max(col("parameter").cast("long")).alias("count")),
        "risk": serving_table.read().groupBy().count(),
    }
    journal = workspace.journal("drill")
    return union_batches(
        *(
            count_df.select(
                lit(stage).alias("stage"),
                lit(journal.attempts(stage)).alias("attempts"),
                col("count").alias("n_rows"),
            )
            for stage, count_df in counts_by_stage.items()
        )
    )


def score_and_publish_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full sales history with the random forest and publish risk to Parquet, CSV and SQL."""
    workspace = Workspace.scratch(spark)
    build_gold(workspace, clean_sales(read_table(spark, data_dir, "daily_sales")))
    train_forest(workspace)
    return publish_risk(
        workspace,
        _create_serving_table(workspace, RISK_REPORT_SCHEMA),
        datetime.now(UTC),
    )


def append_risk_report(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Seed a serving table with the risk history and append the planners' scenario risk as a new run."""
    workspace = Workspace.scratch(spark)
    serving_table = _create_serving_table(workspace, RISK_REPORT_SCHEMA)
    write_layer(read_table(spark, data_dir, "risk_history"), serving_table.location)
    serve(
        workspace,
        serving_table,
        workspace.write(RISK, summarize_scenario_risk(spark, data_dir)),
        at,
        "risk",
    )
    return serving_table.read()


def _round_sql(column: str, precision: int = 10) -> str:
    """Build SQL that rounds a double via VARCHAR, so rounding uses its decimal rather than binary form."""
    return f"try_cast({column}::VARCHAR AS DECIMAL({precision}, 4)) AS {column}"


_FITS_SCHEMA_PREDICATE = (
    "length(store_id) <= 50 AND length(product_id) <= 50 AND COLUMNS(*) IS NOT NULL"
)

RISK_REPORT_SQL = f"""
SELECT * FROM risk_history
UNION ALL
SELECT * FROM (
    SELECT sale_date, product_id, store_id, {_round_sql("stockout_prob", 5)}, {_round_sql("demand_p50")},
        {_round_sql("demand_p95")}, {_round_sql("expected_stock")}, TIMESTAMPTZ '{RUN_TIME}' AS processed_at
    FROM ({SCENARIO_RISK_SQL}))
WHERE {_FITS_SCHEMA_PREDICATE}
"""


def publish_forecast_report(
    spark: SparkSession, data_dir: str, at: datetime = RUN_TIME
) -> DataFrame:
    """Publish the planners' latest forecasts to a new serving table."""
    workspace = Workspace.scratch(spark)
    serving_table = _create_serving_table(workspace, FORECAST_REPORT_SCHEMA)
    publish_forecasts(
        workspace, serving_table, read_table(spark, data_dir, "demand_forecasts"), at
    )
    return serving_table.read()


FORECAST_REPORT_SQL = f"""
WITH {sql.PLANNED_DEMAND_CTE}
SELECT * FROM (
    SELECT sale_date, product_id, store_id, {_round_sql("expected_demand")},
        TIMESTAMPTZ '{RUN_TIME}' AS processed_at
    FROM latest_forecasts)
WHERE {_FITS_SCHEMA_PREDICATE}
"""


def export_risk_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current risk as sorted CSV, split into files by size, and read it back."""
    risk_df = current_risk(read_table(spark, data_dir, "risk_history")).drop(
        PROCESSED_AT
    )
    return read_export(
        spark,
        export_risk(Workspace.scratch(spark), risk_df, single_file=False),
        risk_df.schema,
    )


RISK_EXPORT_SQL = f"""
WITH {sql.CURRENT_RISK_CTE}
SELECT row_number() OVER (ORDER BY product_id, sale_date, store_id) AS row_no, * EXCLUDE (processed_at)
FROM current_risk
"""


def upsert_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier runs into a keyed table, then upsert the latest day's runs."""
    workspace = Workspace.scratch(spark)
    history_df = read_table(spark, data_dir, "risk_history")
    run_date = to_utc_date(col(PROCESSED_AT))
    is_earlier = run_date < lit(history_df.agg(F.max(run_date)).first()[0])
    merge_risk(workspace, history_df.filter(is_earlier), batch_id="earlier")
    return merge_risk(workspace, history_df.filter(~is_earlier), batch_id="last_day")


LATEST_RISK_SQL = f"WITH {sql.CURRENT_RISK_CTE} SELECT * FROM current_risk"


def _create_serving_table(workspace: Workspace, schema: StructType) -> CatalogTable:
    return CatalogTable(
        workspace.spark, f"report_{uuid.uuid4().hex}", schema, workspace.uri("serving")
    )


class _SimulatedCrash(BaseException):
    """A simulated kill signal. Subclasses BaseException so that it bypasses the retry logic."""


class _CrashAfterAppendTable(CatalogTable):
    def append(self, df: DataFrame) -> None:
        super().append(df)
        raise _SimulatedCrash
