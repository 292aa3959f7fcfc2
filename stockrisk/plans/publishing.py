"""Jobs that publish results to the risk layer, CSV export and serving tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockrisk.columns import DATE, PRODUCT, SERIES_DAY_KEYS, STORE
from stockrisk.operators.cleaning import partition_by_series
from stockrisk.operators.features import get_series_end_rows
from stockrisk.operators.forecasts import (
    latest_forecasts,
    get_planned_demand,
    find_invalid_forecasts,
)
from stockrisk.operators.models import predict_demand
from stockrisk.operators.prediction import FORECAST_DAYS, forecast_future
from stockrisk.operators.risk import compute_stockout_risk
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.operators.serving import PROCESSED_AT, find_schema_violations, to_report
from stockrisk.plans.workspace import (
    FEATURES,
    FOREST_MODEL,
    FUTURE_DEMAND,
    RISK,
    RISK_EXPORT,
    Workspace,
)
from stockrisk.sources.exports import export_csv
from stockrisk.sources.model_store import load_model
from stockrisk.sources.serving_tables import ServingTable


def publish_risk(
    workspace: Workspace,
    serving_table: ServingTable,
    at: datetime,
    settings: RiskSettings = RiskSettings(),
    single_file: bool = False,
) -> DataFrame:
    """Score the gold layer with the saved model, publish stockout risk and return the risk layer.

    Risk is computed once, and the other outputs read from the stored layer. ``at`` identifies the
    run: rerunning with the same timestamp does not publish duplicate rows. Only reruns need to
    read the serving table.
    """
    model = load_model(workspace.spark, workspace.uri(FOREST_MODEL))
    forecast = predict_demand(model, workspace.read(FEATURES))
    risk = workspace.write(RISK, compute_stockout_risk(forecast, settings))
    export_risk(workspace, risk, single_file)
    journal = workspace.journal(f"serving-{_format_run_name(at)}")
    unpublished_risk = (
        _exclude_published_rows(risk, serving_table, at)
        if journal.attempts("risk")
        else risk
    )
    journal.start("risk")
    serve(workspace, serving_table, unpublished_risk, at, "risk")
    return risk


def export_risk(workspace: Workspace, risk: DataFrame, single_file: bool = True) -> str:
    """Overwrite the CSV export with ``risk`` sorted by product, date and store, and return its URI."""
    export_csv(risk, workspace.uri(RISK_EXPORT), [PRODUCT, DATE, STORE], single_file)
    return workspace.uri(RISK_EXPORT)


def serve(
    workspace: Workspace, table: ServingTable, df: DataFrame, at: datetime, name: str
) -> None:
    """Append rows that fit the table's schema, and quarantine the rest by ``name`` and ``run``."""
    table.create_if_missing()
    workspace.set_aside(
        f"unserved_{name}/run={_format_run_name(at)}",
        find_schema_violations(df, table.schema),
    )
    table.append(to_report(df, table.schema, at))


def publish_forecasts(
    workspace: Workspace,
    serving_table: ServingTable,
    forecasts: DataFrame,
    at: datetime,
) -> None:
    """Append the latest forecast per series and day, never falling back to an older version."""
    workspace.set_aside("unusable_forecasts", find_invalid_forecasts(forecasts))
    serve(workspace, serving_table, latest_forecasts(forecasts), at, "forecasts")


def validate_forecasts(workspace: Workspace, forecasts: DataFrame) -> DataFrame:
    """Quarantine invalid forecasts and return the planned demand from the valid ones."""
    workspace.set_aside("unusable_forecasts", find_invalid_forecasts(forecasts))
    return get_planned_demand(partition_by_series(forecasts))


def publish_future_demand(
    workspace: Workspace, n_days: int = FORECAST_DAYS
) -> DataFrame:
    """Overwrite the future demand forecast using the saved model. The gold layer must contain every lag."""
    model = load_model(workspace.spark, workspace.uri(FOREST_MODEL))
    series_end_rows = get_series_end_rows(workspace.read(FEATURES))
    return workspace.write(
        FUTURE_DEMAND, forecast_future(model, series_end_rows, n_days)
    )


def _format_run_name(at: datetime) -> str:
    return f"{at.astimezone(UTC):%Y%m%dT%H%M%S.%fZ}"


def _exclude_published_rows(
    df: DataFrame, table: ServingTable, at: datetime
) -> DataFrame:
    table.create_if_missing()
    published_rows = table.read().filter(col(PROCESSED_AT) == at)
    return (
        df
        if published_rows.isEmpty()
        else df.join(published_rows, list(SERIES_DAY_KEYS), "left_anti")
    )
