"""Streaming ingestion and cleaning of landing files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stockrisk.columns import SALES_FIELDS
from stockrisk.operators.cleaning import clean_sales
from stockrisk.plans.workspace import BRONZE, SILVER, Workspace
from stockrisk.sources.landing import add_lineage, stream_sales_csv
from stockrisk.streaming.live_table import start


@dataclass(frozen=True)
class IngestionQueries:
    """The two streaming queries that append to a workspace's bronze and silver layers."""

    workspace: Workspace
    queries: tuple[StreamingQuery, StreamingQuery]
    silver_schema: StructType

    def silver(self) -> DataFrame:
        """Read the current silver layer, which is empty until the first file is ingested."""
        return self.workspace.spark.read.schema(self.silver_schema).parquet(
            self.workspace.uri(SILVER)
        )


def start_landing_ingestion(
    workspace: Workspace,
    landing_uri: str,
    fields: Mapping[str, str] = SALES_FIELDS,
    interval: str | None = None,
) -> IngestionQueries:
    """Append new landing files to the bronze layer, then clean the new rows and append them to silver.

    Spark's file source and file sink keep metadata logs, so each file is ingested exactly once across
    restarts. Without ``interval``, this blocks until both layers have processed all available data.
    Use a dedicated workspace: the batch jobs overwrite these layers instead of appending to them.
    """

    def start_append_query(stream_df: DataFrame, layer: str) -> StreamingQuery:
        writer = stream_df.writeStream.format("parquet").option(
            "path", workspace.uri(layer)
        )
        query = start(writer, workspace.uri("progress", layer), interval)
        if interval is None:
            query.awaitTermination()
        return query

    sales_df = add_lineage(stream_sales_csv(workspace.spark, landing_uri, fields))
    bronze_query = start_append_query(sales_df, BRONZE)
    cleaned_df = clean_sales(
        workspace.spark.readStream.schema(sales_df.schema).parquet(
            workspace.uri(BRONZE)
        )
    )
    return IngestionQueries(
        workspace,
        (bronze_query, start_append_query(cleaned_df, SILVER)),
        cleaned_df.schema,
    )
