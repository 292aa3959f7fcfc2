"""Demand model evaluation: regression metrics, naive baselines and feature drift.

Labelled examples are expensive to compute, so each operator scans them once. It pre-aggregates by
date and splits the aggregates into train and test once the cutoff is known.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from stockrisk.columns import DATE
from stockrisk.operators.features import MOVING_AVERAGE
from stockrisk.operators.splits import TRAIN_FRACTION, compute_daily_split
from stockrisk.sources.scratch import materialize

# Maps each naive baseline to the feature column that already holds its prediction.
_ROW_BASELINES = {"last_units": "units", MOVING_AVERAGE: MOVING_AVERAGE}


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, RMSE, MAE and R-squared of ``prediction``. R-squared is null for constant labels."""
    label = col("label")
    error = col("prediction") - label
    metrics = _error_metrics(avg(error * error), avg(F.abs(error)), var_pop(label))
    return predictions.groupBy(*group_cols).agg(count("*").alias("n_test"), *metrics)


def baseline_metrics(
    examples: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Compute test-set metrics for three naive baselines to benchmark a trained model against."""
    label, is_train = col("label"), col("trains")

    def compute_mean_errors(method: str) -> Column:
        error = col(_ROW_BASELINES[method]) - label
        return array(avg(error * error), avg(F.abs(error))).alias(method)

    label_stats = materialize(
        examples.groupBy(DATE, label).agg(
            count("*").alias("n_rows"), *map(compute_mean_errors, _ROW_BASELINES)
        )
    )
    daily_stats = compute_daily_split(
        label_stats,
        train_fraction,
        _weighted_mean(label).alias("label"),
        weight="n_rows",
    )
    cutoff, train_mean, test_mean = daily_stats.agg(
        F.max(when(is_train, col(DATE))),
        _weighted_mean(when(is_train, label)),
        _weighted_mean(when(~is_train, label)),
    ).first()

    errors = {method: (col(method)[0], col(method)[1]) for method in _ROW_BASELINES}
    errors["train_mean"] = ((label - train_mean) ** 2, F.abs(label - train_mean))
    results = [
        struct(
            lit(method).alias("method"),
            coalesce(F.sum("n_rows"), lit(0)).alias("n_test"),
            *_error_metrics(
                _weighted_mean(mse),
                _weighted_mean(mae),
                _weighted_mean((label - test_mean) ** 2),
            ),
        )
        for method, (mse, mae) in errors.items()
    ]
    test_stats = label_stats.filter(col(DATE) > cutoff)
    return test_stats.agg(array(*results).alias("results")).select(inline("results"))


def feature_drift(
    examples: DataFrame,
    feature_cols: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Compute each feature's mean and standard deviation on the train and test splits.

    ``shift`` is the test mean minus the training mean, in training standard deviations.
    """

    def compute_daily_moments(name: str) -> Column:
        value = col(name).cast("double")
        # Rounding error could give a constant feature a tiny standard deviation and hence a huge shift.
        has_variance = F.min(value) < F.max(value)
        return struct(
            when(has_variance, avg(value)).otherwise(F.min(value)).alias("mean"),
            when(has_variance, var_pop(value)).otherwise(0.0).alias("variance"),
        ).alias(name)

    def pool_moments(name: str, split: str) -> list[Column]:
        origin = when(col("trains") == (split == "train"), col(f"{name}_origin"))
        offset = col(name)["mean"] - origin
        variance = (
            _weighted_mean(col(name)["variance"] + offset**2)
            - _weighted_mean(offset) ** 2
        )
        return [
            (F.max(origin) + _weighted_mean(offset)).alias(f"{split}_mean"),
            sqrt(variance).alias(f"{split}_std"),
        ]

    # Centre each split on the mean of its day with the most rows to keep the pooled variance numerically stable.
    split_window = Window.partitionBy("trains")
    daily_stats = compute_daily_split(
        examples, train_fraction, *map(compute_daily_moments, feature_cols)
    ).withColumns(
        {
            f"{name}_origin": max_by(col(name)["mean"], "n_rows").over(split_window)
            for name in feature_cols
        }
    )
    profiles = [
        struct(
            lit(name).alias("feature"),
            *pool_moments(name, "train"),
            *pool_moments(name, "test"),
        )
        for name in feature_cols
    ]
    shift = try_divide(col("test_mean") - col("train_mean"), col("train_std"))
    return (
        daily_stats.agg(array(*profiles).alias("all"))
        .select(inline("all"))
        .withColumn("shift", shift)
    )


def _weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of non-null values, weighted by ``n_rows``."""
    return F.sum(value * col("n_rows")) / F.sum(when(value.isNotNull(), col("n_rows")))


def _error_metrics(mse: Column, mae: Column, label_variance: Column) -> list[Column]:
    return [
        sqrt(mse).alias("rmse"),
        mae.alias("mae"),
        when(F.min("label") < F.max("label"), 1 - mse / label_variance).alias("r2"),
    ]
