"""Merge-on-read Parquet tables with atomic upserts whose cost scales with the batch size.

Each commit writes its rows to a new directory, then publishes a manifest listing the directories of
each partition. Until that manifest exists, readers see the previous version. Rows are merged at read
time, and partitions with too many directories are compacted. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import StructType

from stockrisk.columns import DATE, SERIES_KEYS, quoted
from stockrisk.sources import files
from stockrisk.sources.layers import rebalance_for_write

MAX_FOLDERS_PER_PARTITION = 8
DEFAULT_BUCKETS = 16

_PARTITION_COLUMN = "_partition"
_REVISION, _IS_MARK = "_revision", "_is_mark"


def partition_by_period(period: str = "month") -> Column:
    """Partition by ``day``, ``week`` or ``month``, for tables whose batches cover recent dates."""
    return col(DATE) if period == "day" else trunc(DATE, period)


def partition_by_series(n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Hash-partition by series key, for tables that are read and replaced per series."""
    return pmod(xxhash64(*SERIES_KEYS), lit(n_buckets))


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A table at ``uri`` holding the result of applying ``reduce`` to all merged batches.

    ``reduce`` must operate per ``keys`` group, preserve the schema, and be commutative and
    associative. Keys must not be null. ``partition`` maps them to a date or a small integer,
    so that the partition count stays low as the table grows.
    """

    spark: SparkSession
    uri: str
    keys: Sequence[str]
    partition: Column
    reduce: Callable[[DataFrame], DataFrame]

    @property
    def version(self) -> int:
        """The commit count, found by binary search as a long-running stream creates too many to list."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._version_uri(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def read(self) -> DataFrame:
        """Return an immutable snapshot of the current version. Single-directory partitions skip ``reduce``."""
        schema, partitions = self._contents(self.version)
        compacted_df = self._scan(
            schema, (dirs for dirs in partitions.values() if len(dirs) == 1)
        )
        uncompacted = [dirs for dirs in partitions.values() if len(dirs) > 1]
        return (
            compacted_df.unionByName(self.reduce(self._scan(schema, uncompacted)))
            if uncompacted
            else compacted_df
        )

    def lookup(
        self,
        lookup_df: DataFrame,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``, in a single scan of their partitions.

        ``prefilter`` can reduce the shuffle by dropping stored rows whose keys are known not to match.
        """
        schema, partitions = self._contents(self.version)
        partition_values = (
            lookup_df.select(self.partition.cast("string")).distinct().collect()
        )
        stored_df = self._scan(
            schema, (partitions.get(name, []) for (name,) in partition_values)
        )
        stored_df = prefilter(stored_df) if prefilter else stored_df
        keys_df = lookup_df.select(*self.keys).distinct()
        return self.reduce(
            stored_df.join(keys_df, list(self.keys), "left_semi").select(stored_df["*"])
        )

    def merge(self, batch: DataFrame, rebalance: bool = True) -> None:
        """Upsert an already reduced batch. Existing rows are read only when compaction is needed.

        Disable ``rebalance`` for a large batch that a previous shuffle has already distributed evenly.
        """
        version = self.version
        partitions = self._contents(version)[1] if version else {}
        for name, directory in self._write(batch, rebalance).items():
            partitions.setdefault(name, []).append(directory)

        fragmented = (
            name
            for name, dirs in partitions.items()
            if len(dirs) > MAX_FOLDERS_PER_PARTITION
        )
        if compaction_plan := {
            name: self._worth_compacting(partitions[name]) for name in fragmented
        }:
            compacted_dirs = self._write(
                self.reduce(self._scan(batch.schema, compaction_plan.values()))
            )
            for name, dirs in compaction_plan.items():
                partitions[name][-len(dirs) :] = (
                    [compacted_dirs[name]] if name in compacted_dirs else []
                )
        manifest = {"schema": batch.schema.jsonValue(), "partitions": partitions}
        files.write_json_atomically(
            self.spark, self._version_uri(version + 1), manifest
        )

    def superseded(self) -> list[str]:
        """List partition directories not referenced by the current version, for retention cleanup."""
        referenced_dirs = set(chain(*self._contents(self.version)[1].values()))
        write_ids = files.list_names(self.spark, files.join(self.uri, "data"))
        all_dirs = {
            directory
            for write_id in write_ids
            for directory in self._folders_of(write_id).values()
        }
        return sorted(
            files.join(self.uri, directory) for directory in all_dirs - referenced_dirs
        )

    def _worth_compacting(self, dirs: list[str]) -> list[str]:
        """Select the newer half of ``dirs``, extended back to any no larger than all newer ones combined.

        A large directory is therefore rewritten only after an equal amount of data has been added,
        which keeps write amplification logarithmic.
        """
        sizes = [
            files.get_total_bytes(self.spark, files.join(self.uri, directory))
            for directory in dirs
        ]
        midpoint = len(dirs) // 2
        return dirs[
            next(
                (i for i in range(midpoint) if sizes[i] <= sum(sizes[i + 1 :])),
                midpoint,
            ) :
        ]

    def _write(self, df: DataFrame, rebalance: bool = True) -> dict[str, str]:
        write_id = uuid.uuid4().hex
        with_partition_df = df.withColumn(_PARTITION_COLUMN, self.partition)
        output_df = (
            rebalance_for_write(with_partition_df, [_PARTITION_COLUMN])
            if rebalance
            else with_partition_df
        )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            files.join(self.uri, "data", write_id)
        )
        return self._folders_of(write_id)

    def _scan(self, schema: StructType, partitions: Iterable[list[str]]) -> DataFrame:
        paths = [files.join(self.uri, directory) for directory in chain(*partitions)]
        return self.spark.read.schema(schema).parquet(*paths)

    def _folders_of(self, write_id: str) -> dict[str, str]:
        names = files.list_names(self.spark, files.join(self.uri, "data", write_id))
        return {
            name.partition("=")[2]: files.join("data", write_id, name)
            for name in names
            if name.startswith(_PARTITION_COLUMN)
        }

    def _contents(self, version: int) -> tuple[StructType, dict[str, list[str]]]:
        """Read a version's manifest and return its schema and each partition's directories, oldest first."""
        if not version:
            raise FileNotFoundError(f"Nothing has been stored in {self.uri} yet")
        manifest = files.read_json(self.spark, self._version_uri(version))
        return StructType.fromJson(manifest["schema"]), manifest["partitions"]

    def _version_uri(self, version: int) -> str:
        return files.join(self.uri, "versions", f"{version:010d}.json")


class DerivedTable:
    """A versioned result table in which each revision of a key replaces all of its earlier rows."""

    def __init__(
        self, spark: SparkSession, uri: str, keys: Sequence[str], partition: Column
    ):
        self.revisions = VersionedTable(
            spark, uri, keys, partition, self._last_revisions
        )

    @property
    def version(self) -> int:
        return self.revisions.version

    def read(self) -> DataFrame:
        return _drop_revision_markers(self.revisions.read())

    def lookup(
        self,
        lookup_df: DataFrame,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        return _drop_revision_markers(self.revisions.lookup(lookup_df, prefilter))

    def replace(
        self, df: DataFrame, revised: DataFrame | None = None, rebalance: bool = True
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys that appear only in ``revised``."""
        batch_df = df.withColumn(_IS_MARK, lit(False))
        if revised is not None:
            tombstones_df = revised.select(
                *self.revisions.keys, lit(True).alias(_IS_MARK)
            ).distinct()
            batch_df = batch_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.revisions.merge(
            batch_df.withColumn(_REVISION, lit(self.version + 1)), rebalance
        )

    def _last_revisions(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*self.revisions.keys).agg(
            F.max(_REVISION).alias(_REVISION)
        )
        return df.join(latest_df, latest_df.columns, "left_semi").select(
            *map(quoted, df.columns)
        )


def _drop_revision_markers(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.filter(~col(_IS_MARK)).drop(_IS_MARK, _REVISION)
