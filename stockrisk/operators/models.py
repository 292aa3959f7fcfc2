"""Demand models: one global model for all series, predicting the units of a series' next row."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    nanvl,
    pmod,
    raise_error,
    xxhash64,
)

from stockrisk.columns import DATE, SERIES_KEYS, SERIES_DAY_KEYS, SERIES_ROW
from stockrisk.operators.features import MOVING_AVERAGE, get_labelled_rows

# Each model's input columns, in feature vector order.
FOREST_INPUTS = (
    "unit_price",
    "on_promo",
    "lag_1",
    "lag_7",
    MOVING_AVERAGE,
    "day_of_week",
    "month",
)
LINEAR_INPUTS = ("day_of_week", "is_weekend", "month", "lag_1", MOVING_AVERAGE)

# MLlib cannot fit infinite values. Tree splits only compare values, so very large finite ones are equivalent.
_INFINITY_REPLACEMENTS = {math.inf: 1e300, -math.inf: -1e300}

_MAX_ROWS_PER_TASK = 1_000_000
_SINGLE_TASK_ROWS = 4_000


@dataclass(frozen=True, order=True)
class ForestSettings:
    """Random forest hyperparameters and seed; smaller forests sort first."""

    num_trees: int = 20
    max_depth: int = 5
    seed: int = 42


def prepare_training_examples(
    gold: DataFrame, input_cols: Sequence[str] = FOREST_INPUTS
) -> DataFrame:
    """Return the date, features and label of each labelled row in a stored gold layer, ready for a reproducible fit.

    Even with a seed, a forest's sampling depends on partitioning and row order. Both are derived here
    from the data alone, so the same features give the same model on any cluster, under any settings and
    after any task retry. Rows are partitioned individually, so large series do not cause skew.

    A row's partition ID and sort key are hashed from its IDs before the shuffle, so only numbers are
    shuffled and the sort uses one column. The 64-bit sort key is assumed to be unique within a partition.
    """
    row_keys = [*SERIES_KEYS, SERIES_ROW]
    output_cols = [DATE, *input_cols, "label"]
    n_tasks = _choose_training_partition_count(gold.count())
    partition_id = pmod(F.hash(*row_keys), lit(n_tasks)).alias("_task")
    sort_key = xxhash64(*row_keys).alias("_turn")
    partitioned = (
        get_labelled_rows(gold)
        .select(*output_cols, partition_id, sort_key)
        .repartitionById(n_tasks, "_task")
    )
    return (
        partitioned.select(*output_cols, "_turn")
        .sortWithinPartitions("_turn")
        .select(*output_cols)
    )


def assemble_features(
    df: DataFrame, input_cols: Sequence[str] = FOREST_INPUTS
) -> DataFrame:
    """Assemble ``input_cols`` into the vector column ``features``."""
    return _build_assembler(input_cols).transform(df)


def fit_random_forest(
    train: DataFrame, settings: ForestSettings = ForestSettings()
) -> PipelineModel:
    """Fit a forest to the ``label`` from :func:`prepare_training_examples`; the model assembles its own features."""
    forest = RandomForestRegressor(
        numTrees=settings.num_trees, maxDepth=settings.max_depth, seed=settings.seed
    )
    finite_train = train.replace(_INFINITY_REPLACEMENTS, subset=["unit_price"])
    examples = finite_train.select(
        _build_feature_vector(FOREST_INPUTS).alias("features"), "label"
    )
    return PipelineModel([_build_assembler(FOREST_INPUTS), forest.fit(examples)])


def fit_linear(
    train: DataFrame, input_cols: Sequence[str] = LINEAR_INPUTS
) -> PipelineModel:
    """Fit ordinary least squares in one pass; the iteration limits only apply to collinear features."""
    regression = LinearRegression(solver="normal", maxIter=10_000, tol=1e-14)
    return Pipeline(stages=[_build_assembler(input_cols), regression]).fit(train)


def score(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction as ``output_col``."""
    assembler, predictor = model.stages
    assembled = df.withColumn(
        "features", _build_feature_vector(assembler.getInputCols())
    )
    return (
        predictor.transform(assembled)
        .drop("features")
        .withColumnRenamed("prediction", output_col)
    )


def predict_demand(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the next ``expected_demand`` for each feature row, keeping the feature row's date."""
    return score(model, features, "expected_demand").select(
        *SERIES_DAY_KEYS, SERIES_ROW, "expected_demand"
    )


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return a forest's feature importances, or uniform importances if it made no splits."""
    assembler, forest = model.stages
    weights = forest.featureImportances.toArray()
    importances = (
        weights.tolist() if weights.any() else [1 / len(weights)] * len(weights)
    )
    return dict(zip(assembler.getInputCols(), importances, strict=True))


def get_linear_coefficients(model: PipelineModel) -> dict[str, float]:
    """Return the intercept and each feature's coefficient, on the feature's original scale."""
    assembler, regression = model.stages
    coefficients = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    return {"intercept": regression.intercept, **dict(coefficients)}


def _choose_training_partition_count(n_rows: int) -> int:
    """Double the partition count for every fourfold increase in rows, since each training pass has per-task overhead."""
    doublings = int(math.log(max(n_rows / _SINGLE_TASK_ROWS, 1), 4))
    return max(2**doublings, math.ceil(n_rows / _MAX_ROWS_PER_TASK))


def _build_assembler(input_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(input_cols), outputCol="features")


def _build_feature_vector(input_cols: Sequence[str]) -> Column:
    """Build a vector of the same values as :func:`_build_assembler`, without the assembler's per-value type checks."""

    def require_double(name: str) -> Column:
        missing_error = raise_error(lit(f"The model input {name} is null or NaN"))
        return nanvl(coalesce(col(name).cast("double"), missing_error), missing_error)

    return array_to_vector(array(*map(require_double, input_cols)))
