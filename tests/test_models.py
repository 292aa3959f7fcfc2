"""Tests for demand model training and inference on synthetic sales with a known signal."""

import threading
from datetime import timedelta
from math import inf

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import spark_partition_id, xxhash64

from stockrisk.columns import SERIES_KEYS, SERIES_DAY_KEYS, SERIES_ROW
from stockrisk.functions import noise
from stockrisk.operators import groups
from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.evaluation import regression_metrics
from stockrisk.operators.features import get_labelled_rows, get_last_rows
from stockrisk.operators.groups import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_CONF
from stockrisk.operators.models import (
    FOREST_INPUTS,
    LINEAR_INPUTS,
    ForestSettings,
    get_feature_importances,
    score,
    prepare_training_examples,
)
from stockrisk.operators.resampling import build_observed_errors
from stockrisk.operators.risk import compute_stockout_risk
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans import publishing, training
from stockrisk.plans.layers import build_gold
from stockrisk.plans.training import train_forest, train_linear
from stockrisk.plans.workspace import FOREST_MODEL, Workspace
from stockrisk.queries import models as queries
from stockrisk.queries import shared_sql as sql
from stockrisk.sources.layers import read_table
from stockrisk.sources.model_store import load_model
from tests.comparison import run_sql, values
from tests.laws import assert_risk_invariants
from tests.made_up import (
    FORECAST_SCHEMA,
    day,
    make_df,
    generate_synthetic_sales,
    make_sale,
    table,
)


@pytest.fixture(scope="module")
def fit(spark, regular_dir):
    """Train a reference forest. Training is deterministic, so queries on the same sales fit the same model."""
    workspace = Workspace.scratch(spark)
    build_gold(
        workspace,
        clean_sales(read_table(spark, regular_dir, "daily_sales").repartition(3)),
    )
    return train_forest(workspace)


@pytest.fixture(scope="module")
def gold(regular_dir) -> pd.DataFrame:
    return run_sql(
        f"WITH {sql.GOLD_CTE} FROM gold ORDER BY series_row", regular_dir
    ).to_pandas()


@pytest.fixture(scope="module")
def examples(regular_dir) -> pd.DataFrame:
    return run_sql(queries.LABELLED_SPLIT_SQL, regular_dir).to_pandas()


def predict(fit, row, **overrides) -> float:
    features = dict(row) | overrides
    return fit.model.stages[-1].predict(
        Vectors.dense([features[name] for name in FOREST_INPUTS])
    )


def rmse(pdf: pd.DataFrame, prediction) -> float:
    return float(np.sqrt(((pdf.label - prediction) ** 2).mean()))


def split_by_date(pdf: pd.DataFrame, percent: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    cutoff = sorted(pdf.sale_date)[(len(pdf) * percent - 1) // 100]
    return pdf[pdf.sale_date <= cutoff], pdf[pdf.sale_date > cutoff]


def test_forest_learns_demand_signal(spark, regular_dir, fit, examples):
    report = queries.train_demand_forest(spark, regular_dir).collect()
    importance = {row.feature: row.importance for row in report}
    train, test = split_by_date(examples, 80)
    assert importance == pytest.approx(get_feature_importances(fit.model))
    assert sum(importance.values()) == pytest.approx(1)
    assert importance["lag_1"] + importance["lag_7"] + importance["moving_avg_7"] > 0.5
    assert report[0][2:5] == (train.sale_date.max(), len(train), len(test))
    assert report[0].r2 == pytest.approx(
        1 - report[0].rmse ** 2 / test.label.var(ddof=0)
    )
    assert report[0].r2 > 0.8


def test_metrics_match_regression_evaluator(fit):
    scored = score(fit.model, fit.holdout.test)
    for name, value in vars(fit.errors).items():
        assert value == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(scored)
        )


def test_score_bypasses_vector_assembler_and_matches_pipeline(fit, capsys):
    scored = score(fit.model, fit.holdout.test)
    assert values(scored, *scored.columns) == values(
        fit.model.transform(fit.holdout.test), *scored.columns
    )
    scored.explain()
    assert "VectorAssembler" not in capsys.readouterr().out


def test_r2_is_null_for_constant_labels(spark):
    scored = make_df(spark, "label double, prediction double", [(0.1, 2.1)] * 3)
    assert tuple(regression_metrics(scored).first()) == (3, 2.0, 2.0, None)


def test_finished_run_logs_params_metrics_and_model_uri(spark, regular_dir, fit):
    report = queries.training_report(spark, regular_dir).collect()
    logged = {row.name: row.parameter or row.metric for row in report}
    assert {row.status for row in report} == {"FINISHED"}
    assert (logged["num_trees"], logged["max_depth"], logged["seed"]) == (
        "20",
        "5",
        "42",
    )
    assert all(
        logged[name] == str(value) for name, value in fit.holdout.sizes().items()
    )
    assert logged["rmse"] == pytest.approx(fit.errors.rmse)
    assert logged["model_uri"].endswith(FOREST_MODEL) and "importance.lag_7" in logged


@pytest.mark.parametrize(
    ("train", "sales", "side"),
    [
        (train_forest, [make_sale(0, 1)] * 20, "test"),
        (train_linear, [make_sale(0, 1)] * 8, "training"),
    ],
)
def test_empty_split_fails_run_without_saving_model(
    spark, workspace, train, sales, side
):
    build_gold(workspace, clean_sales(table(spark, "daily_sales", sales)))
    with pytest.raises(ValueError, match=f"no {side} rows"):
        train(workspace)
    assert set(values(workspace.run_log.read(), "status")) == {"FAILED"}
    with pytest.raises(FileNotFoundError, match="train one first"):
        load_model(spark, workspace.uri(FOREST_MODEL))


def test_training_handles_infinite_price(spark, workspace, any_group_size):
    sales = [
        *generate_synthetic_sales(3, 30),
        make_sale(12, 5, "S0", "P0", unit_price=inf),
    ]
    build_gold(workspace, clean_sales(table(spark, "daily_sales", sales)))
    assert train_forest(workspace).errors.r2 > 0


def test_group_size_limit_does_not_affect_predictions(spark, configure):
    sales = clean_sales(table(spark, "daily_sales", generate_synthetic_sales(60, 300)))
    predictions = []
    for limit in (DEFAULT_GROUP_LIMIT, 3):
        configure(GROUP_LIMIT_CONF, limit)
        workspace = Workspace.scratch(spark)
        features = build_gold(workspace, sales)
        fit_result = train_forest(workspace)
        assert fit_result.holdout.train.rdd.getNumPartitions() > 1
        predictions.append(
            values(
                score(fit_result.model, features),
                *SERIES_KEYS,
                SERIES_ROW,
                "prediction",
            )
        )
    assert predictions[0] == predictions[1]


def test_examples_are_partitioned_by_key_without_shuffling_key_columns(
    spark, workspace, capsys
):
    features = build_gold(
        workspace,
        clean_sales(table(spark, "daily_sales", generate_synthetic_sales(60, 300))),
    )
    actual = prepare_training_examples(features)
    key_cols = [*SERIES_KEYS, SERIES_ROW]
    expected = (
        get_labelled_rows(features)
        .repartition(2, *key_cols)
        .sortWithinPartitions(xxhash64(*key_cols), *key_cols)
    )
    compare_cols = [spark_partition_id(), *actual.columns]
    assert (
        actual.select(*compare_cols).collect()
        == expected.select(*compare_cols).collect()
    )
    actual.explain()
    assert "product_id" not in capsys.readouterr().out.split("Exchange")[0]


def test_reloaded_model_scores_every_feature_row(spark, regular_dir, fit, gold):
    expected = [
        (*row[list(SERIES_DAY_KEYS)], predict(fit, row)) for _, row in gold.iterrows()
    ]
    forecast = queries.predict_demand(spark, regular_dir)
    assert values(forecast, *SERIES_DAY_KEYS, "expected_demand") == sorted(expected)


def test_future_demand_is_forecast_recursively(spark, regular_dir, fit, gold):
    expected = []
    for series_key, history in gold.groupby(list(SERIES_KEYS)):
        row = dict(history.iloc[-1])
        units = list(history.units)
        assert list(history[SERIES_ROW][-8:].diff()[1:]) == [1] * 7
        for step in range(1, 15):
            units.append(predict(fit, row))
            date = history.sale_date.max() + timedelta(step)
            expected.append((*series_key, step, date, pytest.approx(units[-1])))
            row.update(
                lag_1=units[-2], lag_7=units[-8], moving_avg_7=np.mean(units[-7:])
            )
            row.update(day_of_week=date.isoweekday() % 7 + 1, month=date.month)
    forecast = queries.forecast_future_demand(spark, regular_dir)
    assert values(forecast, *forecast.columns) == expected


def test_forecast_uses_only_last_row_per_series(spark, workspace, monkeypatch):
    sales = [
        *generate_synthetic_sales(3, 30),
        make_sale(40, 5, "S0", "P0", unit_price=None),
    ]
    features = build_gold(workspace, clean_sales(table(spark, "daily_sales", sales)))
    monkeypatch.setattr(publishing, "load_model", lambda *_: None)
    monkeypatch.setattr(publishing, "forecast_future", lambda model, df, n_days: df)
    forecast_input = publishing.publish_future_demand(workspace)
    assert values(forecast_input, *SERIES_KEYS, SERIES_ROW) == values(
        get_last_rows(features), *SERIES_KEYS, SERIES_ROW
    )


def test_promo_what_if_changes_only_promo_feature(spark, regular_dir, fit, gold):
    last_rows = gold.groupby(list(SERIES_KEYS)).last()
    results = queries.promo_what_if(spark, regular_dir).collect()
    assert len(results) == len(last_rows)
    for result in results:
        row = last_rows.loc[result[:2]]
        regular = predict(fit, row, on_promo=0)
        promo = predict(fit, row, on_promo=1)
        assert result[2:] == (
            row.sale_date,
            row.on_promo,
            row.moving_avg_7,
            regular,
            promo,
            promo - regular,
        )


def test_linear_model_matches_least_squares_solution(spark, regular_dir, examples):
    pdf = examples.assign(
        intercept=1.0, is_weekend=examples.day_of_week.isin([1, 7]).astype(float)
    )
    terms, (train, test) = ["intercept", *LINEAR_INPUTS], split_by_date(pdf, 80)
    coefficients = np.linalg.lstsq(train[terms], train.label)[0]
    report = queries.fit_linear_demand(spark, regular_dir).collect()
    assert {row.term: row.coefficient for row in report} == pytest.approx(
        dict(zip(terms, coefficients))
    )
    assert report[0][2:] == pytest.approx(
        (len(train), rmse(test, test[terms] @ coefficients))
    )


def test_backtest_evaluates_each_fold_up_to_next_cutoff(spark, regular_dir, examples):
    folds = queries.backtest_demand_forest(spark, regular_dir).orderBy("fold").collect()
    for fold, percent in zip(folds, (70, 80, 90), strict=True):
        train = split_by_date(examples, percent)[0]
        test = split_by_date(examples, percent + 10)[0].drop(train.index)
        assert fold[1:4] == (train.sale_date.max(), len(train), len(test))
        assert fold.baseline_rmse == pytest.approx(rmse(test, test.moving_avg_7))
        assert fold.mae <= fold.rmse < rmse(test, train.label.mean())


def test_folds_run_sequentially_when_over_memory_budget(
    spark, regular_dir, fit, monkeypatch
):
    thread_ids = []
    monkeypatch.setattr(training, "_FITTED_ROWS_PER_CORE", 10)
    monkeypatch.setattr(
        training,
        "_fit_forest",
        lambda *_: thread_ids.append(threading.get_ident()) or fit,
    )
    queries.backtest_demand_forest(spark, regular_dir)
    assert thread_ids == [thread_ids[0]] * 3


def test_tuning_validates_on_end_of_training_period(spark, regular_dir, examples):
    train, test = split_by_date(examples, 80)
    inner_train, validation = split_by_date(train, 80)
    trials = (
        queries.tune_demand_forest(spark, regular_dir)
        .orderBy("validation_rmse")
        .collect()
    )
    assert {row[:2] for row in trials} == {
        (trees, depth) for trees in (20, 40) for depth in (3, 5, 8)
    }
    assert {row[2:5] for row in trials} == {
        (inner_train.sale_date.max(), len(inner_train), len(validation))
    }
    assert trials[-1].validation_rmse < rmse(validation, inner_train.label.mean())
    assert trials[0].is_best and trials[0].test_rmse < rmse(test, train.label.mean())
    assert {(row.is_best, row.test_rmse) for row in trials[1:]} == {(False, None)}


def test_tuning_prunes_one_forest_for_all_depths_and_matches_separate_fits(
    spark, regular_dir, workspace, monkeypatch
):
    fitted_settings = []
    original_fit = training.fit_random_forest
    monkeypatch.setattr(
        training,
        "fit_random_forest",
        lambda *args: fitted_settings.append(args[1]) or original_fit(*args),
    )
    build_gold(workspace, clean_sales(read_table(spark, regular_dir, "daily_sales")))
    shallow = ForestSettings(20, 3)
    deep = ForestSettings(20, 6)
    tuning = training.tune_forest(workspace, [shallow, deep])
    assert fitted_settings == [deep, tuning.best]
    trial = tuning.trials[shallow]
    separate_fit = training.FitResult.of(
        original_fit(trial.holdout.train, shallow), trial.holdout
    )
    pruned_trees, expected_trees = (
        fit.model.stages[-1].toDebugString.splitlines()[1:]
        for fit in (trial, separate_fit)
    )
    assert pruned_trees == expected_trees
    assert trial.errors.rmse == pytest.approx(separate_fit.errors.rmse, rel=1e-12)


def test_errors_are_resampled_from_matching_demand_level(spark, any_group_size):
    holdout_rows = (
        [(2.0, 2.0 + error) for error in (-1, 0, 0, 3)]
        + [(100.0, 90.0)] * 9
        + [(100.0, 150.0)]
    )
    errors = build_observed_errors(
        make_df(spark, "prediction double, label double", holdout_rows)
    )
    forecast = make_df(
        spark,
        FORECAST_SCHEMA,
        [(day(0), "S1", f"P{units:04}", float(units)) for units in (0, 3, 110, 5000)],
    )
    risk = compute_stockout_risk(
        forecast, RiskSettings(5000, opening_stock=120), errors=errors
    )
    assert values(risk, "demand_p50", "demand_p95", "stockout_prob") == [
        (0, 3, 0),
        (3, 6, 0),
        (100, 160, pytest.approx(0.1, abs=0.02)),
        (4990, 5050, 1),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 10_000])
def test_rare_outlier_error_is_sampled_at_observed_frequency(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    holdout_rows = [(10.0, 10.0 + n % 3) for n in range(4_999)] + [(10.0, 9_000.0)]
    errors = build_observed_errors(
        make_df(spark, "prediction double, label double", holdout_rows)
    )
    forecast = make_df(
        spark, FORECAST_SCHEMA, [(day(0), "S1", f"P{n}", 10.0) for n in range(20_000)]
    )
    stockout_probs = values(
        compute_stockout_risk(forecast, errors=errors), "stockout_prob"
    )
    assert np.mean(stockout_probs) == pytest.approx(1 / 5_000, rel=0.2)


def test_duplicate_errors_are_resampled_without_join_and_match_join_path(
    spark, monkeypatch
):
    holdout_rows = [
        (level, level + min(n % 90, 40) - 2)
        for level in (2.5, 20.25)
        for n in range(701)
    ]
    scored = make_df(spark, "prediction double, label double", holdout_rows)
    forecast = make_df(
        spark,
        FORECAST_SCHEMA,
        [(day(n // 5), "S1", f"P{n % 5}", n % 70 + 0.5) for n in range(200)],
    )
    monkeypatch.setattr(noise, "_BLOCK_BITS", 7)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 100)
    errors = build_observed_errors(scored)
    assert errors.hands is None
    without_join = compute_stockout_risk(forecast, errors=errors)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    with_join = compute_stockout_risk(forecast, errors=build_observed_errors(scored))
    assert values(without_join, *without_join.columns) == values(
        with_join, *with_join.columns
    )


def test_model_risk_depletes_stock_by_predicted_demand(spark, regular_dir, fit, gold):
    risk = queries.sales_to_risk(spark, regular_dir)
    assert_risk_invariants(risk)
    assert values(risk, *SERIES_DAY_KEYS) == sorted(
        set(gold[list(SERIES_DAY_KEYS)].itertuples(index=False))
    )
    pdf = gold.assign(demand=[predict(fit, row) for _, row in gold.iterrows()])
    pdf["consumed"] = pdf.groupby(list(SERIES_KEYS)).demand.cumsum()
    pdf = pdf.drop_duplicates(list(SERIES_DAY_KEYS), keep=False).merge(
        risk.toArrow().to_pandas()
    )
    np.testing.assert_allclose(pdf.demand_p50, pdf.demand, rtol=0.1)
    np.testing.assert_allclose(500 - pdf.expected_stock, pdf.consumed, rtol=0.06)


def test_resampled_error_quantiles_are_calibrated_on_test_period(
    spark, regular_dir, examples
):
    risk = queries.risk_from_observed_errors(spark, regular_dir)
    assert_risk_invariants(risk)
    test = split_by_date(examples, 80)[1].merge(risk.toArrow().to_pandas())
    assert (test.label <= test.demand_p50).mean() == pytest.approx(0.5, abs=0.08)
    assert (test.label <= test.demand_p95).mean() == pytest.approx(0.95, abs=0.04)
