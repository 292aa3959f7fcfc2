"""Train, evaluate, tune and backtest the demand models on the gold layer."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from itertools import product
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockrisk.columns import DATE
from stockrisk.operators.evaluation import regression_metrics
from stockrisk.operators.features import MOVING_AVERAGE, add_weekend_flag
from stockrisk.operators.models import (
    FOREST_INPUTS,
    LINEAR_INPUTS,
    ForestSettings,
    get_feature_importances,
    fit_linear,
    fit_random_forest,
    get_linear_coefficients,
    score,
    prepare_training_examples,
)
from stockrisk.operators.pruning import prune_forest
from stockrisk.operators.splits import TRAIN_FRACTION, date_cutoff
from stockrisk.plans.workspace import FEATURES, FOREST_MODEL, LINEAR_MODEL, Workspace
from stockrisk.sources.model_store import LoggedRun, persist_model

FOREST_GRID = tuple(
    ForestSettings(trees, depth) for trees, depth in product((20, 40), (3, 5, 8))
)
BACKTEST_FRACTIONS = (0.7, 0.8, 0.9)

# Random forest training leaves executors idle between tree levels; concurrent fits improve utilization.
_MAX_CONCURRENT_FITS = 3
# Each concurrent fit caches its own copy of the training data, on the order of 100 bytes per row.
_FITTED_ROWS_PER_CORE = 1_000_000

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


@dataclass(frozen=True)
class ErrorMetrics:
    """Regression metrics on a holdout set. All are None if the set is empty."""

    rmse: float | None
    mae: float | None
    r2: float | None

    @classmethod
    def of(cls, predictions_df: DataFrame) -> Self:
        return cls(
            *regression_metrics(predictions_df).select("rmse", "mae", "r2").first()
        )


@dataclass(frozen=True)
class HoldoutSplit:
    """A train/test split of labelled examples at a cutoff date."""

    train: DataFrame
    test: DataFrame
    cutoff_date: date
    n_train: int
    n_test: int

    @classmethod
    def of(
        cls, examples_df: DataFrame, fraction: float, required: str | None = "test"
    ) -> Self:
        """Split ``examples_df`` by date.

        ``required`` names the holdout set in the error raised when it is empty. Pass None to allow
        an empty holdout set.
        """
        stats = date_cutoff(examples_df, fraction).first()
        if not stats.n_train:
            raise ValueError(
                "There are no training rows: a series needs nine cleaned rows to give one"
            )
        if required and not stats.n_test:
            raise ValueError(
                f"There are no {required} rows after the cutoff {stats.cutoff_date}"
            )
        is_train = col(DATE) <= stats.cutoff_date
        return cls(
            examples_df.filter(is_train),
            examples_df.filter(~is_train),
            stats.cutoff_date,
            stats.n_train,
            stats.n_test,
        )

    def sizes(self) -> dict[str, date | int]:
        return {
            "cutoff_date": self.cutoff_date,
            "n_train": self.n_train,
            "n_test": self.n_test,
        }


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its train/test split and test metrics."""

    model: PipelineModel
    holdout: HoldoutSplit
    errors: ErrorMetrics

    @classmethod
    def of(cls, model: PipelineModel, holdout: HoldoutSplit) -> Self:
        return cls(model, holdout, ErrorMetrics.of(score(model, holdout.test)))


@dataclass(frozen=True)
class TuningResult:
    """Grid search results: the validation trials, the best hyperparameters and the final refit."""

    trials: dict[ForestSettings, FitResult]
    best: ForestSettings
    final: FitResult


def train_forest(
    workspace: Workspace,
    settings: ForestSettings = ForestSettings(),
    fraction: float = TRAIN_FRACTION,
) -> FitResult:
    """Train, evaluate and save the random forest using a temporal split of the gold layer."""
    with (
        workspace.run_log.run(
            "demand_forest", **asdict(settings), train_fraction=fraction
        ) as run,
        _cached_examples(workspace.read(FEATURES), FOREST_INPUTS) as examples_df,
    ):
        result = _fit_forest(HoldoutSplit.of(examples_df, fraction), settings)
        _save_fitted_model(
            workspace,
            FOREST_MODEL,
            result,
            run,
            importance=get_feature_importances(result.model),
        )
        return result


def train_linear(workspace: Workspace, fraction: float = TRAIN_FRACTION) -> FitResult:
    """Train, evaluate and save the linear model, an interpretable alternative to the random forest."""
    with (
        workspace.run_log.run("demand_linear", train_fraction=fraction) as run,
        _cached_examples(
            add_weekend_flag(workspace.read(FEATURES)), LINEAR_INPUTS
        ) as examples_df,
    ):
        holdout = HoldoutSplit.of(examples_df, fraction, required=None)
        result = FitResult.of(fit_linear(holdout.train), holdout)
        _save_fitted_model(
            workspace,
            LINEAR_MODEL,
            result,
            run,
            coefficient=get_linear_coefficients(result.model),
        )
        return result


def tune_forest(
    workspace: Workspace,
    grid: Sequence[ForestSettings] = FOREST_GRID,
    fraction: float = TRAIN_FRACTION,
) -> TuningResult:
    """Search ``grid`` for the lowest validation RMSE, then refit and save the best model.

    The validation set is the end of the training period; the test set is not used for model
    selection. Ties are broken in favour of the smaller forest.
    """
    with (
        workspace.run_log.run("demand_forest_tuning", train_fraction=fraction) as run,
        _cached_examples(workspace.read(FEATURES), FOREST_INPUTS) as examples_df,
    ):
        holdout = HoldoutSplit.of(examples_df, fraction)
        validation = HoldoutSplit.of(holdout.train, fraction, required="validation")
        trials = _fit_grid(validation, grid)
        for settings, result in trials.items():
            metric_name = (
                f"validation_rmse.trees_{settings.num_trees}.depth_{settings.max_depth}"
            )
            run.metrics[metric_name] = result.errors.rmse
        best_settings = min(
            trials, key=lambda settings: (trials[settings].errors.rmse, settings)
        )
        run.params.update(
            asdict(best_settings), validation_cutoff=validation.cutoff_date
        )
        refit = _fit_forest(holdout, best_settings)
        _save_fitted_model(
            workspace,
            FOREST_MODEL,
            refit,
            run,
            importance=get_feature_importances(refit.model),
        )
        return TuningResult(trials, best_settings, refit)


def backtest_forest(
    features: DataFrame,
    fractions: Sequence[float] = BACKTEST_FRACTIONS,
    settings: ForestSettings = ForestSettings(),
) -> list[tuple[FitResult, ErrorMetrics]]:
    """Run an expanding-window backtest, evaluating each fold up to the next cutoff.

    Returns each fold's fit result with the moving-average baseline metrics on the same test set.
    """

    def evaluate_fold(fold: HoldoutSplit) -> tuple[FitResult, ErrorMetrics]:
        baseline = ErrorMetrics.of(
            fold.test.withColumn("prediction", col(MOVING_AVERAGE))
        )
        return _fit_forest(fold, settings), baseline

    with _cached_examples(features, FOREST_INPUTS) as examples_df:
        splits = [
            HoldoutSplit.of(examples_df, fraction, required=None)
            for fraction in sorted(fractions)
        ]
        folds = [
            replace(
                split,
                test=split.test.filter(col(DATE) <= next_split.cutoff_date),
                n_test=next_split.n_train - split.n_train,
            )
            for split, next_split in zip(splits, splits[1:])
        ]
        spark = features.sparkSession
        return map_concurrently(
            spark,
            evaluate_fold,
            [*folds, splits[-1]],
            _choose_fit_parallelism(spark, splits[-1].n_train),
        )


def map_concurrently(
    spark: SparkSession,
    work: Callable[[_Item], _Result],
    items: Iterable[_Item],
    n_at_once: int = _MAX_CONCURRENT_FITS,
) -> list[_Result]:
    """Apply ``work`` to ``items`` in a thread pool so that their Spark jobs share the executors."""
    with ThreadPoolExecutor(n_at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def _cached_examples(features: DataFrame, inputs: Sequence[str]) -> Iterator[DataFrame]:
    examples_df = prepare_training_examples(features, inputs).persist()
    try:
        yield examples_df
    finally:
        examples_df.unpersist()


def _fit_forest(holdout: HoldoutSplit, settings: ForestSettings) -> FitResult:
    return FitResult.of(fit_random_forest(holdout.train, settings), holdout)


def _fit_grid(
    holdout: HoldoutSplit, grid: Sequence[ForestSettings]
) -> dict[ForestSettings, FitResult]:
    """Fit and evaluate every configuration in ``grid``.

    Configurations that differ only in depth share one fit: the deepest forest is trained, then pruned.
    """
    spark = holdout.train.sparkSession

    def get_deepest_settings(settings: ForestSettings) -> ForestSettings:
        return max(
            other
            for other in grid
            if replace(other, max_depth=settings.max_depth) == settings
        )

    def fit_model(settings: ForestSettings) -> tuple[ForestSettings, PipelineModel]:
        return settings, fit_random_forest(holdout.train, settings)

    def prune_and_evaluate(
        settings: ForestSettings,
    ) -> tuple[ForestSettings, FitResult]:
        return settings, FitResult.of(
            prune_forest(
                spark, models[get_deepest_settings(settings)], settings.max_depth
            ),
            holdout,
        )

    n_at_once = _choose_fit_parallelism(spark, holdout.n_train)
    models = dict(
        map_concurrently(
            spark, fit_model, sorted(set(map(get_deepest_settings, grid))), n_at_once
        )
    )
    return dict(map_concurrently(spark, prune_and_evaluate, grid))


def _choose_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return the number of concurrent fits for a training set of ``n_rows``.

    Large fits run sequentially. Otherwise they would evict each other's cached data to disk and
    reread it at every tree level.
    """
    row_capacity = spark.sparkContext.defaultParallelism * _FITTED_ROWS_PER_CORE
    return max(1, min(_MAX_CONCURRENT_FITS, row_capacity // n_rows))


def _save_fitted_model(
    workspace: Workspace,
    model_path: str,
    result: FitResult,
    run: LoggedRun,
    **weights: dict[str, float],
) -> None:
    inputs = ",".join(result.model.stages[0].getInputCols())
    run.params.update(result.holdout.sizes(), inputs=inputs)
    run.metrics.update(asdict(result.errors))
    for prefix, values in weights.items():
        run.metrics.update(
            {f"{prefix}.{name}": value for name, value in values.items()}
        )
    persist_model(workspace.spark, result.model, workspace.uri(model_path))
    run.params["model_uri"] = workspace.uri(model_path)
