"""Partition rows into size-balanced shards without splitting groups, using only DataFrame functions.

Groups are ordered by key, and each group's end offset is the cumulative size up to and including it.
Binary search finds the minimum capacity at which a greedy pass fits all groups into the requested
number of shards. Splitting at that capacity minimises the largest shard over all contiguous partitions.

The search does not collect every group. It runs on an index that aggregates end offsets into buckets
and optimistically assumes that a bucket can be split anywhere. Spark then refines the buckets that
contain split points, and the search repeats until every split is on an actual group boundary. The
index grows with the number of shards, and only logarithmically with the data size.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    lit,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stockrisk.llm.documents import pack_row, text_bytes
from stockrisk.operators.groups import RANK, Groups, rank_rows, cumulative_window
from stockrisk.sources.layers import write_layer
from stockrisk.sources.scratch import materialize_as_parquet

# Running totals are computed within 2^14 key ranges, whose base offsets are broadcast.
_RANGE_BITS = 14

# Refining a bucket splits it into at most 2^8 sub-buckets.
DETAIL_BITS = 8


def add_size_and_group_key(docs: DataFrame, record_overhead: int = 0) -> DataFrame:
    """Add ``size`` (text bytes plus ``record_overhead``) and a ``group_key`` shared by identical texts.

    The key is a hash, so sharding in key order also randomises the corpus order. Null and empty texts
    are treated as equal.
    """
    size = octet_length(text_bytes()).cast("long") + record_overhead
    return docs.withColumns({"size": size, "group_key": xxhash64(text_bytes())})


def assign_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the 0-based row number within the shard, ordered by key and ``doc_id``.

    ``df`` must have a ``size`` and a ``group_key`` distributed over all 64 bits, as produced by
    :func:`add_size_and_group_key`. Null or negative sizes and null keys are treated as 0. Duplicate
    rows each get their own slot. Shards may be empty when there are few groups. ``df`` is evaluated
    several times, so materialise it first if it is expensive to compute.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = df.select(
        coalesce(col("group_key").cast("long"), lit(0)).alias("key"),
        greatest(col("size").cast("long"), lit(0)).alias("size"),
        "doc_id",
        pack_row(df.drop("shard", "slot")),
    )
    boundary_keys = _find_shard_boundary_keys(
        _GroupBoundaryIndex(_cumulative_group_sizes(keyed)), n_shards
    )
    sharded = keyed.withColumn("shard", _count_below(boundary_keys, col("key")))
    ranked = rank_rows(sharded, Groups.measure(sharded, ["shard"]), ["key", "doc_id"])
    return ranked.select("_row.*", "shard", (col(RANK) - 1).alias("slot"))


def write_shards(docs: DataFrame, n_shards: int, uri: str) -> DataFrame:
    """Write documents partitioned by shard, with a contiguous, sorted range of slots in each file."""
    sharded = assign_shards(add_size_and_group_key(docs), n_shards).drop("group_key")
    return write_layer(
        sharded.orderBy("shard", "slot"), uri, partition_by=["shard"], rebalance=False
    )


def _cumulative_group_sizes(keyed: DataFrame) -> DataFrame:
    """Return each group's ``key`` and ``end`` offset, the inclusive running total of sizes in key order."""
    groups = keyed.groupBy("key").agg(F.sum("size").alias("size"))
    groups = groups.withColumn("range", shiftright("key", 64 - _RANGE_BITS))
    range_totals = groups.groupBy("range").agg(F.sum("size").alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("range")) - col("total")
    with_offsets = groups.join(
        broadcast(range_totals.select("range", base_offset.alias("before"))), "range"
    )
    end_offset = col("before") + F.sum("size").over(
        cumulative_window(["range"], ["key"])
    )
    return materialize_as_parquet(with_offsets.select("key", end_offset.alias("end")))


class _OffsetBucket(NamedTuple):
    """Summary of ``n_ends`` group end offsets that differ only in their lowest ``shift`` bits."""

    first: int
    last: int
    first_key: int | None
    last_key: int | None
    n_ends: int
    shift: int


class _GroupBoundaryIndex:
    """Index of group end offsets that tracks which buckets returned approximate results."""

    def __init__(self, end_offsets: DataFrame):
        self._ends = end_offsets
        self.total = end_offsets.agg(F.max("end")).first()[0] or 0
        self.presumed: set[int] = set()
        sentinel = _OffsetBucket(0, 0, None, None, 1, 0)
        shift = max(self.total.bit_length() - DETAIL_BITS, 0)
        self._stretches = [sentinel, *self._summarise(when(col("end") > 0, shift))]

    def at_or_before(self, offset: int) -> int:
        index = bisect_right(self._stretches, offset, key=attrgetter("first")) - 1
        bucket = self._stretches[index]
        if self._presume(index, offset):
            return offset
        return bucket.last if bucket.last <= offset else bucket.first

    def at_or_after(self, offset: int) -> int:
        index = bisect_left(self._stretches, offset, key=attrgetter("last"))
        bucket = self._stretches[index]
        if self._presume(index, offset):
            return offset
        return bucket.first if bucket.first >= offset else bucket.last

    def key_ending_at(self, offset: int) -> int:
        bucket = self._stretches[
            bisect_left(self._stretches, offset, key=attrgetter("last"))
        ]
        return bucket.last_key if bucket.last == offset else bucket.first_key

    def groups_larger_than(self, size: int) -> list[tuple[int, int]]:
        """Return the start offset and size of each known group larger than ``size``."""
        spans = [(left.last, right.first) for left, right in pairwise(self._stretches)]
        spans += [
            (bucket.first, bucket.last)
            for bucket in self._stretches
            if bucket.n_ends == 2
        ]
        return [(start, end - start) for start, end in spans if end - start > size]

    def detail_presumed(self) -> None:
        """Refine the buckets that returned approximate results, and neighbours a split could move into."""
        to_refine = {
            neighbour for index in self.presumed for neighbour in self._around(index)
        }
        to_refine = {index for index in to_refine if self._stretches[index].n_ends > 2}
        prefixes_by_shift = defaultdict(list)
        for bucket in (self._stretches[index] for index in to_refine):
            prefixes_by_shift[bucket.shift].append(bucket.first >> bucket.shift)
        refined_shifts = [
            when(shiftright("end", shift).isin(prefixes), max(shift - DETAIL_BITS, 0))
            for shift, prefixes in prefixes_by_shift.items()
        ]
        refined_buckets = self._summarise(
            when(col("end") > 0, coalesce(*refined_shifts))
        )
        unchanged_buckets = [
            bucket
            for index, bucket in enumerate(self._stretches)
            if index not in to_refine
        ]
        self._stretches = sorted(unchanged_buckets + refined_buckets)

    def _presume(self, index: int, offset: int) -> bool:
        bucket = self._stretches[index]
        is_approximate = bucket.n_ends > 2 and bucket.first < offset < bucket.last
        if is_approximate:
            self.presumed.add(index)
        return is_approximate

    def _around(self, index: int) -> range:
        low = high = index
        budget = (1 << DETAIL_BITS) - self._stretches[index].n_ends
        while budget > 0:
            low = max(low - 1, 0)
            high = min(high + 1, len(self._stretches) - 1)
            budget -= self._stretches[low].n_ends + self._stretches[high].n_ends
        return range(low, high + 1)

    def _summarise(self, shift: Column) -> list[_OffsetBucket]:
        """Aggregate the end offsets with a non-null ``shift`` into sorted buckets."""
        selected = self._ends.withColumn("shift", shift).filter(
            col("shift").isNotNull()
        )
        buckets = selected.groupBy("shift", expr("shiftright(`end`, shift)")).agg(
            struct(
                F.min("end"),
                F.max("end"),
                F.min("key"),
                F.max("key"),
                count("*"),
                "shift",
            )
        )
        return sorted(_OffsetBucket(*row[-1]) for row in buckets.collect())


def _find_shard_boundary_keys(
    boundaries: _GroupBoundaryIndex, n_shards: int
) -> list[int]:
    """Return the last group key of every shard except the final one."""
    if boundaries.total == 0:
        return []
    while True:
        capacity = _find_min_capacity(boundaries, n_shards)
        # Approximation can only underestimate the capacity, so it is optimal if exact splits fit within it.
        boundaries.presumed.clear()
        splits = _find_balanced_splits(boundaries, n_shards, capacity)
        if not boundaries.presumed:
            return [boundaries.key_ending_at(split) for split in splits]
        boundaries.detail_presumed()


def _find_min_capacity(boundaries: _GroupBoundaryIndex, n_shards: int) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(n_shards):
            offset = boundaries.at_or_before(offset + capacity)
        return offset == boundaries.total

    return bisect_left(range(boundaries.total + 1), True, key=is_feasible)


def _find_balanced_splits(
    boundaries: _GroupBoundaryIndex, n_shards: int, capacity: int
) -> list[int]:
    """Return balanced split offsets within ``capacity``. Greedy splitting would underfill the last shards."""
    total = boundaries.total
    # A backward greedy pass gives min_starts[n], the lowest offset from which n shards cover the rest.
    min_starts = [total]
    for _ in range(n_shards - 1):
        min_starts.append(boundaries.at_or_after(min_starts[-1] - capacity))
    large_groups = boundaries.groups_larger_than(total // n_shards)

    splits, start = [], 0
    for n_remaining in range(n_shards - 1, 0, -1):
        large_sizes = [size for offset, size in large_groups if offset >= start]
        target_size = (total - start - sum(large_sizes)) // max(
            n_remaining + 1 - len(large_sizes), 1
        )
        min_end, max_end = max(min_starts[n_remaining], min(start + 1, total)), min(
            start + capacity, total
        )
        target_end = min(max(start + target_size, min_end), max_end)
        candidates = (
            boundaries.at_or_before(target_end),
            boundaries.at_or_after(target_end),
        )
        _, start = min(
            (abs(end - target_end), end)
            for end in candidates
            if min_end <= end <= max_end
        )
        splits.append(start)
    return splits


def _count_below(sorted_values: list[int], value: Column) -> Column:
    """Build a binary search expression that counts the ``sorted_values`` less than ``value``."""
    if not sorted_values:
        return lit(0)
    numbers = array(*(lit(number).cast("long") for number in sorted_values))
    steps = array(
        *(lit(1 << bit) for bit in reversed(range(len(sorted_values).bit_length())))
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(numbers, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )
