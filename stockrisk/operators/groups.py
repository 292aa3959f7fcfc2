"""Skew-aware ranking and window operations.

A window function sends each group to one task. That is the cheapest plan for small groups, but it
stalls the job when a faulty POS terminal re-sends one row a billion times. :class:`Groups` measures
group sizes first. Regular groups use a plain window; only oversized ones are split into ranges that
are processed in parallel. The result is the same either way.

Windows over one row per calendar day need no skew handling, since the date range bounds their size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stockrisk.columns import get_scalar_columns, quoted
from stockrisk.functions.numbers import integer_divide
from stockrisk.sources.scratch import materialize

# Maximum rows of one group that a single task handles. The default covers over 50 years of daily rows.
GROUP_LIMIT_CONF = "spark.stockrisk.maxGroupRows"
DEFAULT_GROUP_LIMIT = 20_000

# Lookups of oversized groups and their ranges are broadcast up to this size; larger ones use a regular join.
MAX_BROADCAST_ROWS = 250_000

RANK = "_rank"
SIZE = "_size"

# Chained aggregations and sorts hold several copies of each row, a few hundred bytes in total.
_ROWS_PER_TASK = 500_000

Transform = Callable[[DataFrame], DataFrame]
Order = Sequence[Column | str]
WindowColumns = Callable[[WindowSpec], Mapping[str, Column]]


def get_group_limit(spark: SparkSession) -> int:
    """Return the session's maximum number of rows per group in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_CONF, str(DEFAULT_GROUP_LIMIT)))


@dataclass(frozen=True, eq=False)
class Groups:
    """The grouping keys of a DataFrame and the groups that are too large for one task.

    ``Groups(keys)`` assumes that no group is oversized. A measurement is also valid for any subset
    of the measured rows, so consecutive steps can reuse it.
    """

    keys: Sequence[str]
    n_rows: int | None = None
    oversized: DataFrame | None = None
    n_oversized: int = 0
    n_oversized_rows: int = 0

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Measure group sizes in one pass that reads only the key columns."""
        sizes = df.groupBy(xxhash64(*keys).alias("_group_hash")).count()
        is_oversized = col("count") > get_group_limit(df.sparkSession)
        n_rows, n_oversized, n_oversized_rows = sizes.agg(
            F.sum("count"),
            count_if(is_oversized),
            F.sum(when(is_oversized, col("count"))),
        ).first()
        if n_oversized == 0:
            return cls(keys, n_rows or 0)
        hashes = materialize(sizes.filter(is_oversized).drop("count"))
        return cls(
            keys,
            n_rows,
            broadcast_if_small(hashes, n_oversized),
            n_oversized,
            n_oversized_rows,
        )

    @classmethod
    def of_numbered(cls, df: DataFrame, keys: Sequence[str], position: str) -> Self:
        """Call :meth:`measure` unless the range of ``position`` (unique within a group) rules out oversized groups."""
        n_rows, span = df.agg(count("*"), F.max(position) - F.min(position)).first()
        return (
            cls(keys, n_rows)
            if (span or 0) < get_group_limit(df.sparkSession)
            else cls.measure(df, keys)
        )

    def refine(self, df: DataFrame, *extra_keys: str) -> "Groups":
        """Return the groups for a subset of rows or extra keys, re-measuring only if a group was oversized."""
        keys = [*self.keys, *extra_keys]
        return (
            Groups(keys, self.n_rows)
            if self.oversized is None
            else Groups.measure(df, keys)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys if no group is oversized, so that all per-group steps share one shuffle.

        Otherwise return ``df`` unchanged, so the next aggregation reduces it before the shuffle.
        """
        return (
            repartition_by_keys(df, self.keys, self.n_rows)
            if self.oversized is None
            else df
        )

    def route(self, df: DataFrame, whole: Transform, split: Transform) -> DataFrame:
        """Apply ``whole`` to regular groups and ``split`` to oversized groups, then union the results."""
        if self.oversized is None:
            return whole(df)
        join_condition = xxhash64(*self.keys) == col("_group_hash")
        regular = whole(df.join(self.oversized, join_condition, "left_anti"))
        return regular.unionByName(
            split(df.join(self.oversized, join_condition, "left_semi"))
        )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, sized for ``n_rows`` or taken from the session.

    Adaptive query execution sizes partitions by bytes, which gives too few tasks when rows are expensive to process.
    """
    spark = df.sparkSession
    if n_rows is None:
        return df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
        )
    return df.repartition(_n_tasks(spark, n_rows), *keys)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``max_rows``, a guaranteed upper bound on its row count, is small."""
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def cumulative_window(keys: Sequence[str], order: Order) -> WindowSpec:
    """Return a window from the start of each group through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def weighted_count(weight: str | None) -> Column:
    """Return an aggregate expression for the row count, weighted by ``weight`` if given."""
    return count("*") if weight is None else F.sum(weight)


def rank_rows(
    df: DataFrame, groups: Groups, order: Order, weight: str | None = None
) -> DataFrame:
    """Add ``RANK``, each row's 1-based position in its group, and ``SIZE``, the group's row count.

    With ``weight``, a row counts as that many rows and ``RANK`` is the last of their positions.
    """
    return groups.route(
        df,
        whole=lambda subset: _rank_in_window(subset, groups.keys, order, weight),
        split=lambda subset: _rank_in_ranges(subset, groups, order, weight),
    )


def percentile_of_ranked(
    value: Column, percent: int, interpolate: bool = False
) -> Column:
    """Return an aggregate expression for an exact percentile of a group ranked by ``value`` with :func:`rank_rows`.

    The result is the smallest value with at least ``percent`` of the group at or below it or, with
    ``interpolate``, the linearly interpolated value at that fraction between the first and last rank.
    """
    rank, size = col(RANK), col(SIZE)
    if not interpolate:
        return F.min(when(rank * 100 >= size * percent, value))
    scaled_index = (size - 1) * percent
    lower = F.min(when(rank * 100 > scaled_index, value))
    upper = F.min(when((rank - 1) * 100 >= scaled_index, value))
    return lower + (upper - lower) * (F.max(scaled_index % 100) / 100)


def add_window_columns(
    df: DataFrame,
    groups: Groups,
    order: Order,
    columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add ``RANK`` and window ``columns`` that read up to ``before`` preceding and ``after`` following rows.

    An oversized group is split into chunks, which overlap adjacent chunks by that many rows while
    the columns are computed.
    """

    def process_regular(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*groups.keys).orderBy(*order)
        if groups.keys and (groups.n_rows or 0) > _ROWS_PER_TASK:
            subset = repartition_by_keys(subset, groups.keys, groups.n_rows)
        return subset.withColumns(
            {RANK: row_number().over(window).cast("long"), **columns(window)}
        )

    def process_oversized(subset: DataFrame) -> DataFrame:
        first_chunk, last_chunk = (
            _stretch(subset, col(RANK) + offset) for offset in (-after, before)
        )
        ranked = _rank_in_ranges(subset, groups, order, weight=None).drop(SIZE)
        with_overlap = ranked.withColumn(
            "_stretch", explode(sequence(first_chunk, last_chunk))
        )
        return _apply_window_per_chunk(with_overlap, groups, RANK, columns)

    return groups.route(df, process_regular, process_oversized)


def add_window_columns_by_position(
    df: DataFrame,
    groups: Groups,
    position: str,
    columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Like :func:`add_window_columns`, for rows that already have a unique ``position`` in their group.

    No ranking is needed. Positions may have gaps, so each chunk's overlap is selected from the few
    boundary rows of the other chunks.
    """

    def process_regular(subset: DataFrame) -> DataFrame:
        return subset.withColumns(
            dict(columns(Window.partitionBy(*groups.keys).orderBy(position)))
        )

    def get_overlap_rows(
        chunked: DataFrame, sort_order: Column, overlap_size: int
    ) -> DataFrame:
        boundary_rank = row_number().over(
            Window.partitionBy(*groups.keys, "_stretch").orderBy(sort_order)
        )
        overlap_window = (
            Window.partitionBy(*groups.keys)
            .orderBy(sort_order)
            .rowsBetween(-overlap_size, -1)
        )
        return (
            chunked.withColumn("_depth", boundary_rank)
            .filter(col("_depth") <= overlap_size)
            .withColumn("_borrowers", collect_set("_stretch").over(overlap_window))
            .withColumn(
                "_stretch", explode(array_remove("_borrowers", col("_stretch")))
            )
            .drop("_depth", "_borrowers")
        )

    def process_oversized(subset: DataFrame) -> DataFrame:
        with_overlap = chunked = subset.withColumn(
            "_stretch", _stretch(subset, col(position))
        )
        for sort_order, overlap_size in (
            (desc(position), before),
            (asc(position), after),
        ):
            if overlap_size:
                with_overlap = with_overlap.unionByName(
                    get_overlap_rows(chunked, sort_order, overlap_size)
                )
        return _apply_window_per_chunk(with_overlap, groups, position, columns)

    return groups.route(df, process_regular, process_oversized)


def _stretch(df: DataFrame, position: Column) -> Column:
    return integer_divide(
        greatest(position - 1, lit(0)), get_group_limit(df.sparkSession)
    )


def _apply_window_per_chunk(
    df: DataFrame, groups: Groups, position: str, columns: WindowColumns
) -> DataFrame:
    """Compute ``columns`` per chunk, then drop the overlap rows."""
    chunk_keys = [*groups.keys, "_stretch"]
    return (
        repartition_by_keys(df, chunk_keys, groups.n_oversized_rows)
        .withColumns(dict(columns(Window.partitionBy(*chunk_keys).orderBy(position))))
        .filter(col("_stretch") == _stretch(df, col(position)))
        .drop("_stretch")
    )


def _rank_in_window(
    df: DataFrame, keys: Sequence[str], order: Order, weight: str | None
) -> DataFrame:
    window = cumulative_window(keys, order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            RANK: weighted_count(weight).over(window),
            SIZE: weighted_count(weight).over(full_window),
        }
    )


def _rank_in_ranges(
    df: DataFrame, groups: Groups, order: Order, weight: str | None
) -> DataFrame:
    """Range-partition the rows, rank within each range, and offset by the group's rows in earlier ranges.

    Row IDs break ties, so identical rows can span ranges too. The IDs are assigned in an order
    derived from the row values, so a retried task sends each row to the same range.
    Range bounds are sampled, so the sorted rows are materialized before anything depends on them.
    """
    sort_key = [*groups.keys, *order]
    n_ranges = _n_tasks(df.sparkSession, groups.n_oversized_rows)
    partitioned = materialize(
        df.sortWithinPartitions(xxhash64(*map(quoted, get_scalar_columns(df))))
        .withColumn("_row_id", monotonically_increasing_id())
        .repartitionByRange(n_ranges, *sort_key, "_row_id")
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_range": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
        .drop("_row_id")
    ).withColumn("_group", struct(*groups.keys))

    range_keys = ["_group", "_range"]
    stats = partitioned.groupBy(*range_keys).agg(
        weighted_count(weight).alias("_total"), F.min("_index").alias("_first")
    )
    offsets = _rank_in_window(stats, ["_group"], ["_range"], "_total").select(
        *range_keys, "_first", (col(RANK) - col("_total")).alias("_offset"), SIZE
    )
    if weight is None:
        local_rank = col("_index") - col("_first") + 1
    else:
        local_rank = F.sum(weight).over(cumulative_window(range_keys, ["_index"]))
    return (
        partitioned.join(
            broadcast_if_small(offsets, groups.n_oversized + n_ranges), range_keys
        )
        .withColumn(RANK, col("_offset") + local_rank)
        .drop(*range_keys, "_index", "_first", "_offset")
    )


def _n_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / (n_cores * _ROWS_PER_TASK)))
