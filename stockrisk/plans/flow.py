"""End-to-end pipeline, from landing files to published stockout risk.

Each stage reads the stored outputs of upstream stages, so it can also run independently, for example
as an orchestrator task. Concurrent runs must not share a storage root.
"""

import logging
import time
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

from stockrisk.columns import SALES_FIELDS
from stockrisk.operators.models import ForestSettings
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.plans.layers import (
    build_gold,
    build_silver,
    load_bronze,
    load_bronze_by_header,
)
from stockrisk.plans.publishing import publish_risk
from stockrisk.plans.training import train_forest
from stockrisk.plans.workspace import BRONZE, SILVER, Workspace
from stockrisk.sources.journal import StageJournal
from stockrisk.sources.landing import LINEAGE
from stockrisk.sources.serving_tables import ServingTable

STAGES = ("ingest", "clean", "features", "train", "risk")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowSettings:
    """Configuration for a pipeline run. A failed stage is retried up to ``retries`` times, after a delay.

    Columns are matched to ``fields`` by position unless ``by_header`` is set. In that mode, columns
    present in only some files propagate to all layers, and nulls in them do not drop feature rows.
    """

    fields: Mapping[str, str] = field(default_factory=SALES_FIELDS.copy)
    by_header: bool = False
    strict_dates: bool = False
    forest: ForestSettings = ForestSettings()
    risk: RiskSettings = RiskSettings()
    single_csv_file: bool = False
    retries: int = 1
    retry_pause_seconds: float = 0.0


def run_flow(
    spark: SparkSession,
    landing: str,
    root: str,
    serving: ServingTable,
    run_id: str | None = None,
    stages: Collection[str] = STAGES,
    settings: FlowSettings = FlowSettings(),
) -> Workspace:
    """Run ``stages`` in pipeline order and return the workspace that holds the outputs.

    Pass the ``run_id`` of an interrupted run to resume it. A stage is skipped only if it was marked
    finished after writing all its outputs. If a stage exhausts its retries, no downstream stage runs.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    run_id = run_id or uuid.uuid4().hex
    workspace = Workspace(spark, root)
    journal = workspace.journal(run_id)
    run_timestamp = journal.run_time
    jobs = {
        "ingest": lambda: _load_bronze(workspace, landing, settings, run_timestamp),
        "clean": lambda: build_silver(
            workspace, workspace.read(BRONZE), settings.strict_dates
        ),
        "features": lambda: _build_gold(workspace, settings.fields),
        "train": lambda: train_forest(workspace, settings.forest),
        "risk": lambda: publish_risk(
            workspace, serving, run_timestamp, settings.risk, settings.single_csv_file
        ),
    }
    for stage in STAGES:
        if stage in stages and not journal.is_finished(stage):
            log.info("Run %s: starting stage %s", run_id, stage)
            _run_stage(journal, stage, jobs[stage], settings)
    return workspace


def _load_bronze(
    workspace: Workspace, landing: str, settings: FlowSettings, at: datetime
) -> None:
    loader = load_bronze_by_header if settings.by_header else load_bronze
    loader(workspace, landing, settings.fields, at)


def _build_gold(workspace: Workspace, fields: Mapping[str, str]) -> None:
    silver = workspace.read(SILVER)
    build_gold(workspace, silver, optional=silver.drop(*fields, *LINEAGE).columns)


def _run_stage(
    journal: StageJournal, stage: str, job: Callable[[], object], settings: FlowSettings
) -> None:
    for retries_left in range(settings.retries, -1, -1):
        journal.start(stage)
        try:
            job()
        except Exception:
            if not retries_left:
                raise
            log.warning("Stage %s failed and will be tried again", stage, exc_info=True)
            time.sleep(settings.retry_pause_seconds)
        else:
            journal.finish(stage)
            return
