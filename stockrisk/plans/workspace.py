"""Storage layout for job outputs."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from stockrisk.sources import files
from stockrisk.sources.journal import StageJournal
from stockrisk.sources.layers import read_layer, write_layer
from stockrisk.sources.model_store import RunLog
from stockrisk.sources.scratch import new_scratch_dir

BRONZE = "bronze/sales"
SILVER = "silver/sales"
ORDER_PROGRESS = "silver/order_progress"
FEATURES = "gold/features"
RISK = "gold/risk"
FUTURE_DEMAND = "gold/future_demand"
PURCHASE_PLAN = "gold/purchase_plan"
PURCHASE_OUTCOMES = "gold/purchase_outcomes"
CURRENT_STOCK = "gold/current_stock"
RISK_EXPORT = "exports/risk"
FOREST_MODEL = "models/demand_forest"
LINEAR_MODEL = "models/demand_linear"


@dataclass(frozen=True)
class Workspace:
    """A storage root that holds job outputs at the relative paths defined above."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_dir(spark, "workspace"))

    def uri(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def read(self, layer: str) -> DataFrame:
        return read_layer(self.spark, self.uri(layer))

    def write(self, layer: str, df: DataFrame) -> DataFrame:
        """Overwrite a layer and return the stored data."""
        return write_layer(df, self.uri(layer))

    def set_aside(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Quarantine rejected rows for later inspection."""
        return self.write(f"set_aside/{name}", rejected_df)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.uri("training_runs"))

    def journal(self, run_id: str) -> StageJournal:
        return StageJournal(self.spark, self.uri("runs", run_id))
