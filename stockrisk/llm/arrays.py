"""NumPy and Arrow building blocks for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The odd number nearest to 2^64 over the golden ratio, a common multiplier in hash functions.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Tasks work on this much text at a time, which bounds their memory.
SLICE_BYTES = 4 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of consecutive stretches of these lengths, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes of the first row and of every row that differs from the one before it."""
    opens = np.zeros(len(columns[0]), dtype=bool)
    opens[:1] = True
    for values in columns:
        opens[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(opens)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """The length of each run that :func:`run_starts` finds."""
    return np.diff(run_starts(*columns), append=len(columns[0]))


def iter_sorted_blocks(
    chunks: Iterable[np.ndarray], limit: int
) -> Iterator[np.ndarray]:
    """Every ``limit`` unsigned 64-bit values of a stream, sorted. Each block overwrites the one before."""
    block = np.empty(limit, dtype=np.uint64)
    n_held = 0
    for chunk in chunks:
        while len(chunk):
            n_taken = min(len(chunk), limit - n_held)
            block[n_held : n_held + n_taken] = chunk[:n_taken]
            chunk = chunk[n_taken:]
            n_held = (n_held + n_taken) % limit
            if n_held == 0:
                block.sort()
                yield block
    if n_held:
        block[:n_held].sort()
        yield block[:n_held]


def count_values_per_block(
    chunks: Iterable[np.ndarray], limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct values of each of the :func:`sorted_blocks`, with their counts."""
    for values in iter_sorted_blocks(chunks, limit):
        starts = run_starts(values)
        yield values[starts], np.diff(starts, append=len(values))


def find_in_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` occur in the sorted array ``known``, and the indexes there of those that do."""
    places = np.searchsorted(known, values)
    found = places < len(known)
    found[found] = known[places[found]] == values[found]
    return found, places[found]


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive slices that each weigh less than ``limit`` without their last item."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    ]


def columns_to_numpy(
    batch: pa.RecordBatch | pa.Table, *columns: str
) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Slices of whole texts with about ``limit`` bytes each."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), limit)


def split_batches_by_text_size(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the ``text`` column of each holds about ``limit`` bytes."""
    for batch in batches:
        for part in slice_texts(batch["text"], limit):
            yield batch[part]


def rebatch_by_key(batches: Batches, *columns: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that no run of rows with equal numbers in ``columns`` is cut."""
    pending = []
    for batch in batches:
        last_run = int(run_starts(*columns_to_numpy(batch, *columns)).max(initial=0))
        if last_run > 0:
            yield pa.concat_batches([*pending, batch[:last_run]])
            pending = []
        pending.append(batch[last_run:])
    if pending:
        yield pa.concat_batches(pending)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers that :func:`to_binary` packed into the values of a column, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """For every position of ``data``, the eight bytes from there on as a number; zeros follow the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))
