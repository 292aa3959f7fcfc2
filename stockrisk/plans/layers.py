"""Jobs that build the bronze, silver and gold layers from landing files."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from stockrisk.columns import DATE, SALES_FIELDS, quoted
from stockrisk.functions.dates import run_time
from stockrisk.operators.cleaning import clean_sales, has_valid_units
from stockrisk.operators.features import LAGS, build_gold_features
from stockrisk.operators.line_checks import LINE_COLUMNS, validate_lines
from stockrisk.plans.workspace import BRONZE, FEATURES, SILVER, Workspace
from stockrisk.sources.headed_files import file_layouts, read_records, sales_by_header
from stockrisk.sources.landing import (
    LINEAGE,
    add_lineage,
    read_sales_csv,
    write_landing_files,
)
from stockrisk.sources.layers import write_layer
from stockrisk.sources.scratch import materialize_as_parquet

CHECKED_LINES = "bronze/checked_lines"
FILE_LAYOUTS = "bronze/file_layouts"

log = logging.getLogger(__name__)


def replay_landing(workspace: Workspace, lines: DataFrame) -> str:
    """Rebuild a landing directory from a table of archived lines and return its URI."""
    return write_landing_files(lines, workspace.uri("landing"))


def load_bronze(
    workspace: Workspace,
    landing: str,
    fields: Mapping[str, str] = SALES_FIELDS,
    at: datetime | None = None,
) -> DataFrame:
    """Overwrite the bronze layer with typed rows from all landing files, adding ingestion time and source."""
    sales = read_sales_csv(workspace.spark, landing, fields)
    return workspace.write(BRONZE, add_lineage(sales, at=at))


def load_bronze_by_header(
    workspace: Workspace,
    landing: str,
    fields: Mapping[str, str] = SALES_FIELDS,
    at: datetime | None = None,
) -> DataFrame:
    """Like :func:`load_bronze`, but match columns by header name and keep unknown columns as strings.

    Each file's missing and unknown columns are reported in ``FILE_LAYOUTS``.
    """
    records = materialize_as_parquet(read_records(workspace.spark, landing))
    sales = sales_by_header(
        records, workspace.write(FILE_LAYOUTS, file_layouts(records, fields)), fields
    )
    columns = map(quoted, [*sales.drop(*LINEAGE).columns, *LINEAGE])
    return workspace.write(
        BRONZE, sales.withColumn("ingested_at", run_time(at)).select(*columns)
    )


def build_silver(
    workspace: Workspace, bronze: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite the silver layer with cleaned ``bronze`` rows, and log the row counts before and after.

    With ``strict``, a malformed date fails the job before the existing layer is modified.
    """
    if strict:
        clean_sales(bronze, strict=True).agg(F.max(DATE)).collect()
    observation = Observation()
    n_valid = count_if(has_valid_units())
    observed_bronze = bronze.observe(
        observation, count("*").alias("before"), n_valid.alias("after")
    )
    silver = workspace.write(SILVER, clean_sales(observed_bronze))
    log.info("Cleaning kept %(after)d of %(before)d rows", observation.get)
    return silver


def build_gold(
    workspace: Workspace,
    silver: DataFrame,
    lags: Sequence[int] = LAGS,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the gold layer with features from ``silver``; nulls in ``optional`` columns do not drop rows."""
    return workspace.write(FEATURES, build_gold_features(silver, lags, optional))


def quarantine_lines(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Write data lines to accepted and quarantined partitions, and return the quarantined lines.

    Both are written in one pass, so their counts always reconcile. Only quarantined lines keep their text.
    """
    is_invalid = col("reason").isNotNull()
    validated_lines = validate_lines(lines).withColumns(
        {
            "line_text": when(is_invalid, col("line_text")),
            "verdict": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    stored_lines = write_layer(
        validated_lines,
        workspace.uri(CHECKED_LINES),
        partition_by=["verdict"],
        rebalance=False,
    )
    return stored_lines.filter(col("verdict") == "quarantined").select(
        *LINE_COLUMNS, "reason"
    )
