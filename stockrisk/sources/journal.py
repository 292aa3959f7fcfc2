"""Persistent stage progress, so that an interrupted run can resume."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from stockrisk.sources import files


@dataclass(frozen=True)
class StageJournal:
    """A directory of marker files: one per stage attempt and one per completed stage."""

    spark: SparkSession
    uri: str

    @cached_property
    def run_time(self) -> datetime:
        """The run's original start time, truncated to seconds so that any database stores it unchanged."""
        uri = files.join(self.uri, "run.json")
        if not files.exists(self.spark, uri):
            self._mark("run")
        return datetime.fromisoformat(files.read_json(self.spark, uri)["at"]).replace(
            microsecond=0
        )

    def attempts(self, stage: str) -> int:
        names = files.list_names(self.spark, self.uri)
        return sum(name.startswith(f"{stage}.started.") for name in names)

    def is_finished(self, stage: str) -> bool:
        return files.exists(self.spark, files.join(self.uri, f"{stage}.finished.json"))

    def start(self, stage: str) -> None:
        self._mark(f"{stage}.started.{self.attempts(stage) + 1}")

    def finish(self, stage: str) -> None:
        self._mark(f"{stage}.finished")

    def _mark(self, event: str) -> None:
        uri = files.join(self.uri, f"{event}.json")
        files.write_json_atomically(
            self.spark, uri, {"at": datetime.now(UTC).isoformat()}
        )
