"""Shared helpers for operators on document DataFrames."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from stockrisk.columns import quoted
from stockrisk.llm.arrays import SLICE_BYTES, slice_texts
from stockrisk.operators.groups import broadcast_if_small
from stockrisk.sources.scratch import materialize_as_parquet

# Join key that narrow tables use to reference a document. The columns are never null and distinguish
# different texts even when ids are missing or duplicated.
DOC_KEY = ["_id", "_check"]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SLICE_BYTES``, unless the session already configures a limit.

    The default allows 64 MB per batch, and each task holds several copies of a batch off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def key_columns() -> list[Column]:
    """Return the column expressions that compute a document's ``DOC_KEY``."""
    numeric_id = coalesce(col("doc_id").cast("long"), lit(-1))
    return [numeric_id.alias("_id"), xxhash64("doc_id", "text").alias("_check")]


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_bytes() -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``_row`` struct to avoid name collisions with intermediate columns."""
    return struct(*map(quoted, df.columns)).alias("_row")


def map_texts(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to size-limited slices of ``texts`` in an Arrow UDF, producing one value per text."""

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(batch[text_slice]) for text_slice in slice_texts(batch, slice_bytes)]
        )

    return arrow_udf(process_batch, return_type)(texts)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small, to avoid shuffling texts in a join."""
    materialized = materialize_as_parquet(df)
    return broadcast_if_small(materialized, materialized.count())


def join_annotations(
    docs: DataFrame, annotations: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add ``columns`` computed from a left join with ``annotations``, which must be unique on ``DOC_KEY``."""
    joined = docs.select(*key_columns(), pack_row(docs.drop(*columns))).join(
        annotations, DOC_KEY, "left"
    )
    return joined.select(
        "_row.*", *(column.alias(name) for name, column in columns.items())
    )


def exclude_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``DOC_KEY`` is not in ``keys``."""
    return (
        docs.select(*key_columns(), pack_row(docs))
        .join(keys, DOC_KEY, "left_anti")
        .select("_row.*")
    )


def keep_representatives(docs: DataFrame, group_members: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping the chosen representative of each group.

    ``group_members`` holds the ``DOC_KEY`` and ``chosen`` flag of every row that belongs to a group.
    If several rows share a chosen key, the row with the smallest hash is kept.
    """
    per_key = group_members.groupBy(*DOC_KEY).agg(
        F.max("chosen").alias("chosen"), count("*").alias("n_rows")
    )
    affected_keys = materialize_as_parquet(
        per_key.filter(~col("chosen") | (col("n_rows") > 1))
    )
    n_affected_keys, n_duplicate_keys = affected_keys.agg(
        count("*"), count_if("chosen")
    ).first()
    unaffected_docs = exclude_by_key(
        docs, broadcast_if_small(affected_keys, n_affected_keys)
    )
    if not n_duplicate_keys:
        return unaffected_docs
    duplicate_keys = broadcast_if_small(
        affected_keys.filter("chosen"), n_duplicate_keys
    )
    duplicates = docs.select(*key_columns(), pack_row(docs)).join(
        duplicate_keys, DOC_KEY, "left_semi"
    )
    deduplicated = duplicates.groupBy(*DOC_KEY).agg(
        min_by("_row", xxhash64(to_json("_row"))).alias("_row")
    )
    return unaffected_docs.union(deduplicated.select("_row.*"))
