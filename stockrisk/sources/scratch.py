"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stockrisk.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, used for data that must survive executor loss.

    If none is configured, a local session falls back to a temporary directory. On a cluster that
    directory would not be shared between nodes, so a missing setting raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stockrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory URI under the shared checkpoint directory."""
    return files.join(
        get_checkpoint_dir(spark), "stockrisk", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it is computed once and executor loss cannot change its rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to enable column pruning and size statistics."""
    spark = df.sparkSession
    uri = new_scratch_dir(spark, "table")
    df.write.parquet(uri)
    return spark.read.schema(df.schema).parquet(uri)
