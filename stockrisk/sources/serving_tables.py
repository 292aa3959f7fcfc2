"""Serving tables for dashboards, backed by the Spark catalog or a JDBC database."""

import secrets
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType, VarcharType

from stockrisk.columns import DATE
from stockrisk.sources import files
from stockrisk.sources.scratch import materialize

_MAX_JDBC_CONNECTIONS = "16"
_COMMIT_ATTEMPT_CONF = "mapreduce.job.application.attempt.id"


class ServingTable(Protocol):
    """An append-only table with a fixed schema and no primary key, shared by all runs."""

    schema: StructType

    def create_if_missing(self) -> None:
        """Create the table from ``schema``, leaving an existing table unchanged."""

    def read(self) -> DataFrame:
        """Return all rows from all runs."""

    def append(self, df: DataFrame) -> None:
        """Append each row of ``df`` exactly once, even if tasks are retried."""


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the session catalog, stored in the warehouse or at ``location``."""

    spark: SparkSession
    name: str
    schema: StructType
    location: str | None = None

    def create_if_missing(self) -> None:
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({_schema_to_ddl(self.schema)}) USING parquet"
        sql_args = {"name": self.name}
        if self.location is not None:
            statement += " LOCATION :location"
            sql_args["location"] = files.ensure_directory(self.spark, self.location)
        self.spark.sql(statement, sql_args)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append via a unique commit directory so that files left by a killed write are not published."""
        metadata = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.name}
        ).collect()
        location = next(row.data_type for row in metadata if row.col_name == "Location")
        writer = df.to(self.spark.table(self.name).schema).write.mode("append")
        writer.option(_COMMIT_ATTEMPT_CONF, secrets.randbelow(2**31 - 1) + 1).parquet(
            location
        )
        self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class JdbcTable:
    """A database table; ``options`` are Spark JDBC options, such as user, password and driver."""

    spark: SparkSession
    url: str
    name: str
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create_if_missing(self) -> None:
        data_types = [
            "string" if isinstance(column.dataType, VarcharType) else column.dataType
            for column in self.schema
        ]
        columns = [
            lit(None).cast(dtype).alias(name)
            for name, dtype in zip(self.schema.names, data_types)
        ]
        self._write(self.spark.range(0).select(*columns), self.name)

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by date range."""
        with closing(self._connect()) as connection:
            date_column = _quote_identifier(connection, DATE)
            statement = connection.createStatement()
            bounds = statement.executeQuery(
                f"SELECT MIN({date_column}), MAX({date_column}) FROM {self.name}"
            )
            bounds.next()
            min_date = bounds.getString(1)
            max_date = bounds.getString(2)
        partition_options = dict(
            partitionColumn=DATE,
            lowerBound=min_date,
            upperBound=max_date,
            numPartitions=_MAX_JDBC_CONNECTIONS,
        )
        properties = {**(partition_options if min_date else {}), **self.options}
        return self.spark.read.jdbc(self.url, self.name, properties=properties)

    def append(self, df: DataFrame) -> None:
        """Load a staging table in parallel, then insert its rows into the target in one statement.

        Spark commits per task, so a task that is retried after committing writes its rows twice.
        Row IDs allow those rows to be deduplicated, and the single insert makes the append atomic.
        """
        staging_table = f"{self.name}_{secrets.token_hex(6)}"
        indexed_df = materialize(
            df.select(*self.schema.names, monotonically_increasing_id().alias("row_id"))
        )
        self._write(indexed_df.limit(0), staging_table, mode="errorifexists")
        try:
            self._write(indexed_df, staging_table)
            with closing(self._connect()) as connection:
                column_list = ", ".join(
                    _quote_identifier(connection, name) for name in self.schema.names
                )
                connection.createStatement().executeUpdate(
                    f"INSERT INTO {self.name} ({column_list}) "
                    f"SELECT {column_list} FROM (SELECT DISTINCT * FROM {staging_table}) staged"
                )
        finally:
            with closing(self._connect()) as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def _write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        options = {
            "createTableColumnTypes": _schema_to_ddl(self.schema),
            **self.options,
        }
        write_jdbc(df, self.url, table, options, mode)

    def _connect(self) -> JavaObject:
        if "driver" in self.options:
            # A JDBC driver supplied with --jars is visible only to Spark's own class loader.
            registry_class = (
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
            )
            getattr(self.spark._jvm, registry_class).register(self.options["driver"])
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return java.sql.DriverManager.getConnection(self.url, properties)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write ``df`` to a database table in batches, using at most 16 connections by default."""
    properties = {
        "numPartitions": _MAX_JDBC_CONNECTIONS,
        "batchsize": "10000",
        **(options or {}),
    }
    df.write.jdbc(url, table, mode, properties)


def _quote_identifier(connection: JavaObject, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{name}{quote}"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )
