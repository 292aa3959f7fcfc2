"""Model persistence and training run tracking."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, max_by, struct

from stockrisk.sources import files
from stockrisk.sources.layers import require_safe_to_overwrite

_RUN_RECORD_SCHEMA = (
    "run_id string, run_name string, status string, logged_at timestamp, "
    "params map<string, string>, metrics map<string, double>"
)


def persist_model(spark: SparkSession, model: PipelineModel, uri: str) -> None:
    """Save a model to ``uri``, overwriting any existing model."""
    require_safe_to_overwrite(spark, uri)
    model.write().overwrite().save(uri)


def load_model(spark: SparkSession, uri: str) -> PipelineModel:
    """Load a model saved by :func:`persist_model`."""
    if not files.exists(spark, uri):
        raise FileNotFoundError(f"There is no model at {uri}; train one first")
    return PipelineModel.load(uri)


@dataclass
class LoggedRun:
    """Metadata for a training run; the job populates ``params`` and ``metrics`` while it runs."""

    name: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    params: dict[str, object] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)


@dataclass(frozen=True)
class RunLog:
    """A directory with one JSON record for the start of each training run and one for its end."""

    spark: SparkSession
    uri: str

    @contextmanager
    def run(self, name: str, **params: object) -> Iterator[LoggedRun]:
        """Log a run as RUNNING on entry, then as FINISHED on success or FAILED on any error."""
        run = LoggedRun(name, params=params)
        self._record(run, "RUNNING")
        try:
            yield run
        except BaseException:
            self._record(run, "FAILED")
            raise
        self._record(run, "FINISHED")

    def read(self) -> DataFrame:
        """Return the latest state of every run, with one row per parameter and per metric."""
        records_df = self.spark.read.schema(_RUN_RECORD_SCHEMA).json(self.uri)
        latest_record = max_by(struct("*"), col("status") != "RUNNING")
        runs_df = (
            records_df.groupBy("run_id").agg(latest_record.alias("run")).select("run.*")
        )
        run_columns = ["run_id", "run_name", "status", "logged_at"]
        params_df = runs_df.select(
            *run_columns, explode("params").alias("name", "parameter")
        )
        metrics_df = runs_df.select(
            *run_columns, explode("metrics").alias("name", "metric")
        )
        return params_df.unionByName(metrics_df, allowMissingColumns=True)

    def _record(self, run: LoggedRun, status: str) -> None:
        record = {
            "run_id": run.run_id,
            "run_name": run.name,
            "status": status,
            "logged_at": datetime.now(UTC).isoformat(),
            "params": {name: str(value) for name, value in run.params.items()},
            "metrics": run.metrics,
        }
        files.write_json_atomically(
            self.spark, files.join(self.uri, f"{run.run_id}-{status}.json"), record
        )
