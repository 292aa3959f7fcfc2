"""Incremental batch jobs: upserts into keyed tables and feature refreshes for late-arriving data.

All jobs are safe to rerun after an interruption, and readers never see a partial result.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    least,
    lit,
    max_by,
    struct,
    when,
)

from stockrisk.columns import SALES_FIELDS, SERIES_DAY_KEYS, quoted
from stockrisk.operators.cleaning import all_present, clean_sales
from stockrisk.operators.features import MOVING_AVERAGE, build_features
from stockrisk.operators.refresh import (
    MONTH,
    recompute_changed_features,
    count_monthly_rows,
    find_stale_feature_candidates,
    find_restart_points,
    with_month,
)
from stockrisk.operators.risk_reports import current_risk
from stockrisk.operators.selection import deduplicate_by_precedence
from stockrisk.plans.workspace import Workspace
from stockrisk.sources.landing import add_lineage, delivery_order, read_sales_csv
from stockrisk.sources.layers import write_layer
from stockrisk.sources.scratch import materialize_as_parquet
from stockrisk.sources.versioned import (
    DerivedTable,
    VersionedTable,
    partition_by_period,
)

KEYED_SALES = "silver/keyed_sales"
SALES_BATCHES = "silver/batches"
BATCH_COUNTS = "silver/batch_counts"
LIVE_FEATURES = "gold/live_features"
LATEST_RISK = "gold/latest_risk"

_COMPARED_FEATURES = (*SERIES_DAY_KEYS, "units", "lag_1", "lag_7", MOVING_AVERAGE)


def get_live_features_table(workspace: Workspace) -> DerivedTable:
    """Return the feature table maintained by :func:`refresh_features`."""
    return DerivedTable(
        workspace.spark,
        workspace.uri(LIVE_FEATURES),
        SERIES_DAY_KEYS,
        partition_by_period(),
    )


def merge_bronze(workspace: Workspace, bronze: DataFrame) -> DataFrame:
    """Upsert bronze sales into the keyed silver table, keeping the latest ingested row per series and day.

    This holds even if batches are merged out of order. Future ingestion timestamps are capped at the
    current time, so clock skew cannot block later corrections.
    """
    latest_sales = deduplicate_by_precedence(
        _clean_keyed_sales(bronze), SERIES_DAY_KEYS, ["ingested_at"]
    )
    capped_ingested_at = least(
        col("ingested_at").cast("timestamp"), current_timestamp()
    )
    return _upsert_sales(
        workspace, latest_sales.withColumn("ingested_at", capped_ingested_at)
    )


def merge_landing(
    workspace: Workspace, landing: str, fields: Mapping[str, str] = SALES_FIELDS
) -> DataFrame:
    """Upsert landing files into the keyed silver table, keeping each key's last line in delivery order.

    An update replaces the entire stored row. Returns the table with an ``action`` column showing
    whether this merge ``inserted``, ``updated`` or ``kept`` each row.
    """
    sales = read_sales_csv(workspace.spark, landing, fields).withColumn(
        "delivered", delivery_order()
    )
    latest_sales = deduplicate_by_precedence(
        _clean_keyed_sales(add_lineage(sales)), SERIES_DAY_KEYS, ["delivered"]
    )
    return _upsert_sales(workspace, latest_sales.drop("delivered"))


def merge_risk(workspace: Workspace, batch: DataFrame, batch_id: str) -> DataFrame:
    """Upsert published risk rows into a table that keeps only the latest row per series and day."""
    workspace.set_aside(
        f"risk_without_key/batch_id={batch_id}",
        batch.filter(~all_present(*SERIES_DAY_KEYS)),
    )
    table = VersionedTable(
        workspace.spark,
        workspace.uri(LATEST_RISK),
        SERIES_DAY_KEYS,
        partition_by_period("week"),
        current_risk,
    )
    table.merge(current_risk(batch))
    return table.read()


def refresh_features(
    workspace: Workspace, bronze: DataFrame, batch_id: str
) -> DataFrame:
    """Add a batch of sales to the stored history and incrementally refresh the live feature table.

    Only series in the batch are recomputed, starting from their earliest new date. Replaying a batch
    with the same ``batch_id`` is idempotent. Returns the feature rows whose occurrence count
    changed, with the difference in ``n_change``.
    """
    batch_uri = workspace.uri(SALES_BATCHES, f"batch_id={batch_id}")
    batch = write_layer(
        with_month(clean_sales(bronze)), batch_uri, partition_by=[MONTH]
    )
    new_counts = workspace.write(
        f"{BATCH_COUNTS}/batch_id={batch_id}", count_monthly_rows(batch)
    )
    history = (
        workspace.spark.read.schema(batch.schema)
        .parquet(workspace.uri(SALES_BATCHES))
        .drop("batch_id")
    )
    table = get_live_features_table(workspace)
    if not table.version:
        table.replace(build_features(history.drop(MONTH)), rebalance=False)
        return _diff_features(table.read().limit(0), table.read())

    restart_points = materialize_as_parquet(
        find_restart_points(workspace.read(BATCH_COUNTS), new_counts)
    )
    new_features = materialize_as_parquet(
        recompute_changed_features(history, restart_points)
    )
    stale_features = table.lookup(
        new_features, lambda df: find_stale_feature_candidates(df, restart_points)
    )
    table.replace(new_features)
    return _diff_features(stale_features, new_features)


def _clean_keyed_sales(bronze: DataFrame) -> DataFrame:
    return clean_sales(bronze).filter(all_present(*SERIES_DAY_KEYS))


def _upsert_sales(workspace: Workspace, updates: DataFrame) -> DataFrame:
    """Upsert sales and derive ``action`` from the table versions that inserted and last wrote each row."""
    table = VersionedTable(
        workspace.spark,
        workspace.uri(KEYED_SALES),
        SERIES_DAY_KEYS,
        partition_by_period(),
        _deduplicate_by_latest_load,
    )
    next_version = lit(table.version + 1)
    table.merge(
        updates.withColumns({"written_in": next_version, "inserted_in": next_version})
    )
    action = (
        when(col("inserted_in") == next_version, "inserted")
        .when(col("written_in") == next_version, "updated")
        .otherwise("kept")
    )
    return (
        table.read()
        .withColumn("action", action)
        .drop("ingested_at", "written_in", "inserted_in")
    )


def _deduplicate_by_latest_load(rows: DataFrame) -> DataFrame:
    row_struct = struct(*map(quoted, rows.drop("inserted_in").columns))
    latest_row = max_by(row_struct, struct("ingested_at", "written_in")).alias("row")
    deduplicated = rows.groupBy(*SERIES_DAY_KEYS).agg(
        latest_row, F.min("inserted_in").alias("inserted_in")
    )
    return deduplicated.select("row.*", "inserted_in")


def _diff_features(before: DataFrame, after: DataFrame) -> DataFrame:
    removed = before.select(*_COMPARED_FEATURES, lit(-1).alias("copies"))
    added = after.select(*_COMPARED_FEATURES, lit(1).alias("copies"))
    return (
        removed.unionByName(added)
        .groupBy(*_COMPARED_FEATURES)
        .agg(F.sum("copies").alias("n_change"))
        .filter(col("n_change") != 0)
    )
