"""Validation and schema inference for landing files before they are loaded.

``lines`` has one row per line of a file: ``file_name``, a 1-based ``line_no`` and ``line_text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    greatest,
    lit,
    posexplode,
    size,
    when,
)

from stockrisk.columns import DATE, SALES_FIELDS, SERIES_KEYS
from stockrisk.functions.csv_fields import (
    field_text,
    is_blank,
    split_fields,
    typed_fields,
)
from stockrisk.functions.dates import try_parse_date
from stockrisk.functions.numbers import is_plain_number
from stockrisk.operators.cleaning import all_present, has_valid_units, parse_dates

LINE_COLUMNS = ("file_name", "line_no", "line_text")

# Candidate column types in order of preference, each mapped to the value types it can hold.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return every data line with its typed fields and its first rejection ``reason``, if any."""
    text = col("line_text")
    data_lines = lines.filter((col("line_no") != 1) & ~is_blank(text))
    fields = col("fields")
    raw_values = [field_text(fields, index) for index in range(len(SALES_FIELDS))]
    parsed = data_lines.select(
        *LINE_COLUMNS, split_fields(text).alias("fields")
    ).select("*", *typed_fields(raw_values, SALES_FIELDS))
    cast_failures = [
        raw_value.isNotNull() & col(name).isNull()
        for raw_value, (name, data_type) in zip(raw_values, SALES_FIELDS.items())
        if data_type != "string"
    ]
    reason = (
        when(size(fields) != len(SALES_FIELDS), "field_count")
        .when(col(DATE).isNull(), "date")
        .when(~all_present(*SERIES_KEYS), "key")
        .when(greatest(*cast_failures), "number")
        .when(~has_valid_units().eqNullSafe(True), "units")
    )
    return parse_dates(parsed, strict=False).withColumn("reason", reason).drop("fields")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each file and header column."""
    is_header = col("line_no") == 1
    text = col("line_text")
    field = col("field")
    fields = lines.filter(is_header | ~is_blank(text)).select(
        "file_name", "line_no", posexplode(split_fields(text)).alias("index", "field")
    )
    type_counts = fields.groupBy(
        "file_name",
        (col("index") + 1).alias("position"),
        when(is_header, field).alias("column_name"),
        when(~is_header & (field != ""), _infer_narrowest_type(field)).alias("kind"),
    ).count()

    value_type = col("kind")
    candidate_types = [
        when(every(value_type.isin(*types)), name)
        for name, types in _COMPATIBLE_TYPES.items()
    ]
    return (
        type_counts.groupBy("file_name", "position")
        .agg(
            F.max("column_name").alias("column_name"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
            F.sum(when(value_type.isNotNull(), col("count")).otherwise(0)).alias(
                "n_values"
            ),
        )
        .filter(all_present("column_name"))
    )


def _infer_narrowest_type(text: Column) -> Column:
    return (
        when(
            ~is_plain_number(text),
            when(try_parse_date(text).isNull(), "string").otherwise("date"),
        )
        .when(text.contains("."), "double")
        .when(text.try_cast("int").isNotNull(), "int")
        .when(text.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
