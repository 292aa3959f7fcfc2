"""Queries that train demand models on the sales history, evaluate them and generate predictions."""

from collections.abc import Sequence
from dataclasses import astuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockrisk.columns import SERIES_DAY_KEYS, SERIES_ROW
from stockrisk.operators import evaluation, models, prediction, splits
from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.features import LAGS, labelled_features
from stockrisk.operators.models import FOREST_INPUTS
from stockrisk.operators.resampling import build_observed_errors
from stockrisk.operators.risk import compute_stockout_risk
from stockrisk.plans.layers import build_gold
from stockrisk.plans.publishing import publish_future_demand
from stockrisk.plans.training import (
    backtest_forest,
    train_forest,
    train_linear,
    tune_forest,
)
from stockrisk.plans.workspace import FEATURES, FOREST_MODEL, Workspace
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table
from stockrisk.sources.model_store import load_model


def label_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled examples with their train/test assignment and the cutoff date."""
    examples_df = labelled_features(_load_clean_sales(spark, data_dir))
    return splits.temporal_split(
        examples_df.select(*SERIES_DAY_KEYS, "units", *FOREST_INPUTS, "label")
    )


LABELLED_SPLIT_SQL = f"""
WITH {sql.SPLIT_CTE}
SELECT sale_date, store_id, product_id, units, {", ".join(FOREST_INPUTS)}, label, cutoff_date, split
FROM split_rows
"""


def date_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train/test cutoff date and the row count of each split."""
    return splits.date_cutoff(labelled_features(_load_clean_sales(spark, data_dir)))


DATE_CUTOFF_SQL = f"""
WITH {sql.SPLIT_CTE}
SELECT max(cutoff_date) AS cutoff_date, count(*) AS n_rows,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'test') AS n_test
FROM split_rows
"""


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoff date and exact split sizes for callers that accept an approximate cutoff.

    Exact sizes require row counts per date, which also give the exact cutoff at no extra cost.
    """
    return date_cutoff(spark, data_dir)


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the baseline forecasts that a useful model must outperform."""
    return evaluation.baseline_metrics(
        labelled_features(_load_clean_sales(spark, data_dir))
    )


_ERROR_METRIC_AGGREGATES = """count(*) AS n_test, sqrt(avg((label - guess) ** 2)) AS rmse, avg(abs(label - guess)) AS mae,
    CASE WHEN min(label) < max(label) THEN 1 - avg((label - guess) ** 2) / var_pop(label) END AS r2"""

BASELINE_METRICS_SQL = f"""
WITH {sql.SPLIT_CTE}, test AS (SELECT * FROM split_rows WHERE split = 'test')
SELECT 'last_units' AS method, {_ERROR_METRIC_AGGREGATES} FROM (SELECT label, units AS guess FROM test)
UNION ALL SELECT 'moving_avg_7', {_ERROR_METRIC_AGGREGATES} FROM (SELECT label, moving_avg_7 AS guess FROM test)
UNION ALL SELECT 'train_mean', {_ERROR_METRIC_AGGREGATES}
FROM (SELECT label, (SELECT avg(label) FROM split_rows WHERE split = 'train') AS guess FROM test)
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the training and test periods."""
    return evaluation.feature_drift(
        labelled_features(_load_clean_sales(spark, data_dir)), [*FOREST_INPUTS, "label"]
    )


def _build_drift_sql(feature: str) -> str:
    return f"""SELECT '{feature}' AS feature,
        avg({feature}) FILTER (split = 'train') AS train_mean,
        stddev_pop({feature}) FILTER (split = 'train') AS train_std,
        avg({feature}) FILTER (split = 'test') AS test_mean,
        stddev_pop({feature}) FILTER (split = 'test') AS test_std,
        (test_mean - train_mean) / nullif(train_std, 0) AS shift
    FROM split_rows"""


FEATURE_DRIFT_SQL = f"WITH {sql.SPLIT_CTE} " + " UNION ALL ".join(
    map(_build_drift_sql, (*FOREST_INPUTS, "label"))
)


def train_demand_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the next-day random forest, and report its test metrics and feature importances."""
    result = train_forest(_create_gold_workspace(spark, data_dir))
    rows = [
        (*importance, *result.holdout.sizes().values(), *astuple(result.errors))
        for importance in models.get_feature_importances(result.model).items()
    ]
    return _create_report_df(
        spark,
        rows,
        "feature string, importance double, cutoff_date date, n_train bigint, n_test bigint, "
        "rmse double, mae double, r2 double",
    )


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return the run's logged status, parameters and metrics."""
    workspace = _create_gold_workspace(spark, data_dir)
    train_forest(workspace)
    return workspace.run_log.read().select(
        "run_name", "status", "name", "parameter", "metric"
    )


def fit_linear_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the next-day linear model, and report its coefficients in units of demand."""
    result = train_linear(_create_gold_workspace(spark, data_dir))
    rows = [
        (*term, result.holdout.n_train, result.errors.rmse)
        for term in models.get_linear_coefficients(result.model).items()
    ]
    return _create_report_df(
        spark, rows, "term string, coefficient double, n_train bigint, test_rmse double"
    )


def backtest_demand_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest at three successive cutoffs to check that its accuracy is stable."""
    folds = backtest_forest(_create_gold_workspace(spark, data_dir).read(FEATURES))
    rows = [
        (
            fold_number,
            *result.holdout.sizes().values(),
            baseline.rmse,
            result.errors.rmse,
            result.errors.mae,
        )
        for fold_number, (result, baseline) in enumerate(folds, start=1)
    ]
    return _create_report_df(
        spark,
        rows,
        "fold int, cutoff_date date, n_train bigint, n_test bigint, "
        "baseline_rmse double, rmse double, mae double",
    )


def tune_demand_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search forest hyperparameters on a validation set, then refit, test and save the best model."""
    tuning = tune_forest(_create_gold_workspace(spark, data_dir))
    rows = [
        (
            settings.num_trees,
            settings.max_depth,
            *result.holdout.sizes().values(),
            result.errors.rmse,
            settings == tuning.best,
            tuning.final.errors.rmse if settings == tuning.best else None,
        )
        for settings, result in tuning.trials.items()
    ]
    return _create_report_df(
        spark,
        rows,
        "num_trees int, max_depth int, validation_cutoff date, n_fit bigint, n_validation bigint, "
        "validation_rmse double, is_best boolean, test_rmse double",
    )


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day demand for every feature row with the saved random forest."""
    return _build_forest_forecast(spark, data_dir).drop(SERIES_ROW)


def forecast_future_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for the 14 days after each series' last date with the saved random forest."""
    workspace = _create_gold_workspace(spark, data_dir, prediction.ALL_LAGS)
    train_forest(workspace)
    return publish_future_demand(workspace)


def promo_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict promotional uplift in units for each series with the saved random forest."""
    workspace = _create_gold_workspace(spark, data_dir)
    train_forest(workspace)
    return prediction.predict_promo_impact(
        load_model(spark, workspace.uri(FOREST_MODEL)), workspace.read(FEATURES)
    )


def sales_to_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on ingested sales and compute stockout risk without publishing it."""
    return compute_stockout_risk(_build_forest_forecast(spark, data_dir))


def risk_from_observed_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk like :func:`sales_to_risk`, with scenarios resampled from the model's test residuals.

    Observed residuals have higher variance and skew than the assumed normal noise, especially for
    slow-moving products. Comparing the two outputs shows how much that assumption understates risk.
    """
    workspace = _create_gold_workspace(spark, data_dir)
    result = train_forest(workspace)
    residuals = build_observed_errors(models.score(result.model, result.holdout.test))
    return compute_stockout_risk(
        models.predict_demand(result.model, workspace.read(FEATURES)), errors=residuals
    )


def _load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_sales(read_table(spark, data_dir, "daily_sales"))


def _create_gold_workspace(
    spark: SparkSession, data_dir: str, lags: Sequence[int] = LAGS
) -> Workspace:
    workspace = Workspace.scratch(spark)
    build_gold(workspace, _load_clean_sales(spark, data_dir), lags)
    return workspace


def _build_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = _create_gold_workspace(spark, data_dir)
    train_forest(workspace)
    return models.predict_demand(
        load_model(spark, workspace.uri(FOREST_MODEL)), workspace.read(FEATURES)
    )


def _create_report_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=parsed_schema.names), parsed_schema
    )
