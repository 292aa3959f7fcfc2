"""Pack document pieces into training sequences with little padding.

Documents are hash-partitioned into groups of a few thousand pieces. Each group is bin-packed
independently with first-fit decreasing, so groups run in parallel and no step grows with the corpus.
The trade-off is one partially filled sequence per group.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockrisk.llm.arrays import Batches, columns_to_numpy
from stockrisk.llm.documents import pack_row
from stockrisk.llm.tokens import ID_TYPE
from stockrisk.sources.scratch import materialize_as_parquet

# Number of low bits in a sequence id for the index within its group. The high bits hold the group id.
_SEQUENCE_BITS = 32


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._n_leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._n_leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(
                f"A piece of {size} tokens does not fit a sequence of {self._capacity}"
            )
        while node < self._n_leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._n_leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items first-fit in the given order and return each item's bin index and offset."""
    bins = TournamentTree(len(sizes), capacity)
    placements = np.array([bins.place(size) for size in sizes], dtype=np.int64).reshape(
        -1, 2
    )
    return placements[:, 0], placements[:, 1]


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = 4096, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    ``pieces`` come from :func:`stockrisk.llm.tokens.tokenize_into_pieces`. Columns other than
    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` are only passed through, so packing can be planned
    without shuffling the token ids. Every row is placed once, including duplicates; a null length counts
    as 0, and a length above ``capacity`` is an error. Sequence ids are not consecutive. The result is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    materialized = materialize_as_parquet(pieces.drop("sequence_id", "offset"))
    n_groups = max(math.ceil(materialized.count() / pieces_per_group), 1)
    grouped_pieces = materialized.select(
        pmod(xxhash64(lit(seed), "doc_id", "doc_tokens"), lit(n_groups)).alias("group"),
        greatest("length", lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id", "start").alias("tie_break"),
        pack_row(materialized),
    )

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        next_id = key[0].as_py() << _SEQUENCE_BITS
        # Only duplicate rows can skew a group to several times its expected size.
        for group in _rebatch_by_row_count(batches, 4 * pieces_per_group):
            bins, offsets = _first_fit_decreasing(group, capacity)
            packed = pa.table(
                {
                    "_row": group["_row"],
                    "sequence_id": next_id + bins,
                    "offset": offsets,
                }
            )
            yield from packed.to_batches()
            next_id += int(bins.max()) + 1

    schema = (
        StructType([grouped_pieces.schema["_row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        grouped_pieces.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("_row.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` (excluding padding) and ``pieces``.

    Sequences are padded to ``capacity``, except those whose length is a power of two, which can be
    batched as they are.
    """
    piece = struct("offset", "doc_id", "start", "length")
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece)).alias("pieces"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad("ids", capacity * ID_TYPE.itemsize, padding)
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _first_fit_decreasing(
    group: pa.Table, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's bin index and offset. Only the sizes are sorted, so token ids are never copied."""
    sizes, tie_breaks = columns_to_numpy(group, "size", "tie_break")
    order = np.lexsort((tie_breaks, -sizes))
    bins, offsets = first_fit(sizes[order].tolist(), capacity)
    inverse_order = order.argsort()
    return bins[inverse_order], offsets[inverse_order]


def _rebatch_by_row_count(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    """Rebatch the input into tables of ``n_rows`` rows. The last table may be shorter."""
    pending = []
    for batch in batches:
        remaining = pa.Table.from_batches([*pending, batch])
        while len(remaining) > n_rows:
            yield remaining[:n_rows]
            remaining = remaining[n_rows:]
        pending = remaining.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
