"""Bringing results into the fixed types of the tables that dashboards read."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

from stockrisk.columns import DATE, PRODUCT, STORE
from stockrisk.functions.dates import run_time

PROCESSED_AT = "processed_at"


def _build_report_schema(**measures: DecimalType) -> StructType:
    columns = {
        DATE: DateType(),
        PRODUCT: VarcharType(50),
        STORE: VarcharType(50),
        **measures,
    }
    fields = [StructField(name, kind) for name, kind in columns.items()]
    return StructType([*fields, StructField(PROCESSED_AT, TimestampType())])


# The column types of the two serving tables.
FORECAST_REPORT_SCHEMA = _build_report_schema(expected_demand=DecimalType(10, 4))
RISK_REPORT_SCHEMA = _build_report_schema(
    stockout_prob=DecimalType(5, 4),
    demand_p50=DecimalType(10, 4),
    demand_p95=DecimalType(10, 4),
    expected_stock=DecimalType(10, 4),
)


def to_report(
    rows: DataFrame, schema: StructType, at: datetime | None = None
) -> DataFrame:
    """The rows that fit ``schema``, rounded half away from zero and stamped with the run's time."""
    stamped = rows.filter(_first_invalid_column(schema).isNull()).withColumn(
        PROCESSED_AT, run_time(at)
    )
    decimals = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }
    return stamped.withColumns(decimals).select(*schema.names)


def find_schema_violations(rows: DataFrame, schema: StructType) -> DataFrame:
    """The rows that :func:`to_report` leaves out rather than cut; ``reason`` names the column."""
    return rows.withColumn("reason", _first_invalid_column(schema)).filter(
        col("reason").isNotNull()
    )


def to_risk_report(risk: DataFrame, at: datetime | None = None) -> DataFrame:
    """The risk table as the serving table holds it."""
    return to_report(risk, RISK_REPORT_SCHEMA, at)


def to_forecast_report(forecast: DataFrame, at: datetime | None = None) -> DataFrame:
    """A forecast as the serving table holds it."""
    return to_report(forecast, FORECAST_REPORT_SCHEMA, at)


def _first_invalid_column(schema: StructType) -> Column:
    limited = [
        field
        for field in schema
        if isinstance(field.dataType, (VarcharType, DecimalType))
    ]
    return coalesce(*(when(_overflows(field), field.name) for field in limited))


def _overflows(field: StructField) -> Column:
    kind = field.dataType
    if isinstance(kind, VarcharType):
        return length(field.name) > kind.length
    rounds_out_of_range = (10**kind.precision - Decimal("0.5")).scaleb(-kind.scale)
    # NaN compares above every number, so it overflows too.
    return F.abs(field.name) >= float(rounds_out_of_range)
