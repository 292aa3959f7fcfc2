"""Readers and writers for Parquet tables and layers."""

import re
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from stockrisk.columns import get_scalar_columns, quoted
from stockrisk.sources import files

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_.*|\..*\.crc|\.spark-staging.*|.+=.*|metadata|stages"
)
_MAX_ENTRIES_TO_INSPECT = 100
_SALTS_PER_PARTITION = 8
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def get_table_uri(data_dir: str, name: str) -> str:
    """Return the URI of table ``name`` in ``data_dir``: a single Parquet file or a directory of them."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.parquet(get_table_uri(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a table as a file stream that processes each file once, including files added later."""
    schema = read_table(spark, data_dir, name).schema
    # The file stream source requires a directory or a glob; a glob also matches single-file tables.
    escaped_dir = _GLOB_CHARACTERS.sub(r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(get_table_uri(escaped_dir, "{" + name + "}"))


def read_layer(spark: SparkSession, uri: str) -> DataFrame:
    """Read a layer, raising an error if its write is still in progress or was interrupted."""
    if files.exists(spark, files.join(uri, "_temporary")):
        raise FileNotFoundError(f"The layer {uri} is only half written")
    return spark.read.parquet(uri)


def write_layer(
    df: DataFrame, uri: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the layer at ``uri`` with ``df`` and read it back.

    ``rebalance`` adds a shuffle via :func:`rebalance_for_write`, which is not worth the cost when there
    are only a few partitions.
    """
    spark = df.sparkSession
    require_safe_to_overwrite(spark, uri)
    output_df = (
        rebalance_for_write(df, partition_by) if partition_by and rebalance else df
    )
    output_df.write.parquet(uri, mode="overwrite", partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(uri)


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle so that small partitions produce few files and large ones are split across many tasks.

    Salting reduces skew across a few uneven partitions; adaptive query execution splits any that
    remain too large.
    """
    salt = pmod(
        xxhash64(*map(quoted, get_scalar_columns(df))), lit(_SALTS_PER_PARTITION)
    )
    return (
        df.withColumn("_salt", salt)
        .hint("rebalance", *partition_by, "_salt")
        .drop("_salt")
    )


def require_safe_to_overwrite(spark: SparkSession, uri: str) -> None:
    """Raise unless ``uri`` is unused or holds Spark output, to prevent data loss from a mistyped path."""
    for name in islice(files.list_names(spark, uri), _MAX_ENTRIES_TO_INSPECT):
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Refusing to replace {uri}: {name} is not a job's output"
            )
