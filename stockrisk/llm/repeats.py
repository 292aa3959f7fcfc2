"""Exact substring deduplication: remove fixed-length byte strings that occur more than once in a corpus.

Identical *windows* (substrings of that length) are adjacent in a suffix array. A single suffix array
over the whole corpus would be too large, so matching windows are co-located in smaller ones:

1. A window's *anchor* (minimizer) is the minimum hash of its short substrings. Identical windows have
   the same anchor, and consecutive windows usually share one, so anchors are sparse. A window with a
   unique anchor cannot be a duplicate.
2. All windows with a duplicate anchor go to one bucket, keyed by one location of that anchor.
   Adjacent anchors usually pick the same location, so text is shuffled in long passages.
3. Buckets are range-partitioned, sorted and split into chunks of bounded size. In each chunk's suffix
   array, adjacent suffixes whose common prefix covers a full window are duplicates.
4. A bucket can span chunks, so its size is unrestricted. Each such chunk emits one 128-bit digest per
   distinct window of the bucket, and a digest emitted by multiple chunks also marks a duplicate.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    floor,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    split_batches_by_text_size,
    sliding_uint64,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_lengths,
    run_starts,
)
from stockrisk.llm.documents import DOC_KEY, key_columns, text_bytes
from stockrisk.llm.suffix_array import SuffixArray

ANCHOR_BYTES = 48
CHUNK_BYTES = 256 << 10
PASSAGE_BYTES = 4096

# An anchor that occurs at least this often in one batch is a hot key. Its rows are salted to avoid
# skew, and it gets a dedicated bucket whose id every task can compute independently.
HOT_ANCHOR_THRESHOLD = 8

# Compute anchors for 2^15 windows at a time so that the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15

# A run is ``n_windows`` consecutive windows of one document, beginning at byte offset ``start``.
_RUN_SCHEMA = "_id long, _check long, start long, n_windows long"


def remove_repeats(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including the first, overlapping ones and those within one document.
    Substrings never cross document boundaries and are matched against the original input. Duplicate
    rows count as copies of each other. Texts shorter than ``window`` are left unchanged.

    Returns one row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as (start,
    length) and the ``kept`` bytes. ``kept`` is binary because a span may split a multi-byte character.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    # Both joins use the same projection so that Spark shuffles the texts only once.
    texts = docs.select(
        *key_columns(), col("doc_id").cast("long"), text_bytes().alias("text")
    )

    passages = texts.join(
        _collect_runs_per_document(_bucket_candidate_runs(texts, window)), DOC_KEY
    ).mapInArrow(
        partial(_extract_passages, window=window),
        "_id long, _check long, start long, bucket long, text binary",
    )
    candidates = (
        passages.repartitionByRange("bucket", "_check", "start")
        .sortWithinPartitions("bucket", *DOC_KEY, "start")
        .mapInArrow(
            partial(_search_chunks, window=window, chunk_bytes=CHUNK_BYTES),
            f"{_RUN_SCHEMA}, digest binary",
        )
    )
    is_confirmed = col("digest").isNull()
    digest_count = count("*").over(
        Window.partitionBy("digest", when(is_confirmed, xxhash64(*DOC_KEY, "start")))
    )
    duplicates = candidates.withColumn("reports", digest_count).filter(
        is_confirmed | (col("reports") > 1)
    )

    return texts.join(
        _collect_runs_per_document(duplicates.select(*DOC_KEY, "start", "n_windows")),
        DOC_KEY,
        "left",
    ).mapInArrow(
        partial(_remove_runs, window=window),
        "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary",
    )


def _bucket_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once, each assigned to a bucket."""
    # Salts depend on which texts share a batch, so sort to keep task retries deterministic.
    runs = texts.sortWithinPartitions(*DOC_KEY).mapInArrow(
        partial(_extract_anchors, window=window),
        f"{_RUN_SCHEMA}, anchor long, n_seen long, salt long",
    )
    by_anchor = Window.partitionBy("anchor", "salt")
    location_hash = xxhash64(*DOC_KEY, floor(col("start") / PASSAGE_BYTES))
    is_hot = F.max("n_seen").over(by_anchor) >= HOT_ANCHOR_THRESHOLD
    bucket = when(is_hot, col("anchor")).otherwise(F.min(location_hash).over(by_anchor))
    return (
        runs.withColumns(
            {"bucket": bucket, "repeats": F.sum("n_seen").over(by_anchor) > 1}
        )
        .filter("repeats")
        .select(*DOC_KEY, "start", "n_windows", "bucket")
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    """Collect each document's distinct ``runs`` into a sorted array, bounded in size by the text length."""
    run = struct(*runs.drop(*DOC_KEY).columns)
    return runs.groupBy(*DOC_KEY).agg(sort_array(collect_set(run)).alias("runs"))


def _extract_anchors(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, with the anchor's count in the batch and a salt."""
    for batch in split_batches_by_text_size(batches):
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
        if not n_windows.any():
            continue
        change_points, anchors = _find_anchor_changes(
            b"".join(batch["text"].to_pylist()), window
        )

        splits = np.sort(
            np.concatenate([change_points, offsets, offsets[:-1] + n_windows])
        )
        splits, lengths = (
            splits[:-1][np.diff(splits) > 0],
            np.diff(splits)[np.diff(splits) > 0],
        )
        doc = offsets.searchsorted(splits, "right") - 1
        start, anchor = (
            splits - offsets[doc],
            anchors[change_points.searchsorted(splits, "right") - 1],
        )
        in_bounds = start < n_windows[doc]
        doc, start, anchor, lengths = (
            column[in_bounds] for column in (doc, start, anchor, lengths)
        )

        # Merge consecutive runs with the same anchor, which are common in periodic text.
        group_starts = run_starts(doc, anchor, start // PASSAGE_BYTES)
        anchor_counts, salt = _count_and_salt(
            anchor[group_starts], np.diff(group_starts, append=len(doc))
        )
        runs = _build_run_columns(
            batch,
            doc[group_starts],
            start[group_starts],
            np.add.reduceat(lengths, group_starts),
        )
        yield pa.record_batch(
            runs
            | {
                "anchor": anchor[group_starts].view(np.int64),
                "n_seen": anchor_counts,
                "salt": salt,
            }
        )


def _find_anchor_changes(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor at each."""
    width = min(ANCHOR_BYTES, window)
    values = (
        sliding_uint64(data)
        if width >= 8
        else np.frombuffer(data, np.uint8).astype(np.uint64)
    )
    n_values = width - 7 if width >= 8 else width
    n_candidates = window - width + 1
    n_windows = len(data) - window + 1
    index_mask = np.uint64((1 << (_WINDOW_BATCH_SIZE + n_candidates).bit_length()) - 1)

    changes = []
    for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        n_hashes = min(_WINDOW_BATCH_SIZE, n_windows - start) + n_candidates - 1
        hashes = _rolling_reduce(
            mix64(values[start : start + n_hashes + n_values - 1].copy()),
            n_values,
            _hash_pair,
        )
        # Pack the index into the low bits of each hash so that the minimum also gives the argmin.
        indexed_hashes = (hashes & ~index_mask) | np.arange(n_hashes, dtype=np.uint64)
        min_hashes = _rolling_reduce(indexed_hashes, n_candidates, np.minimum)
        change_points = run_starts(min_hashes)
        positions = (min_hashes[change_points] & index_mask).astype(np.int64)
        changes.append((start + change_points, start + positions, hashes[positions]))
    change_points, positions, anchors = map(np.concatenate, zip(*changes))
    distinct_indices = run_starts(positions)
    return change_points[distinct_indices], anchors[distinct_indices]


def _rolling_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 32)) * GOLDEN_RATIO_64 + right


def _count_and_salt(
    anchors: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total anchor count and salt: its 0-based rank within a hot anchor, otherwise 0."""
    order = anchors.argsort(kind="stable")
    sizes = run_lengths(anchors[order])
    anchor_counts = np.empty_like(order)
    rank = np.empty_like(order)
    anchor_counts[order] = np.repeat(
        np.add.reduceat(occurrences[order], lengths_to_offsets(sizes)[:-1]), sizes
    )
    rank[order] = expand_ranges(np.zeros_like(sizes), sizes)
    return anchor_counts, np.where(anchor_counts >= HOT_ANCHOR_THRESHOLD, rank, 0)


def _extract_passages(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Merge contiguous runs in the same bucket into passages and yield their text."""
    for batch in split_batches_by_text_size(batches):
        doc = lengths_to_segment_ids(pc.list_value_length(batch["runs"]).to_numpy())
        start, n_windows, bucket = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        cumulative_gap = start - lengths_to_offsets(n_windows)[:-1]
        group_starts = run_starts(doc, bucket, cumulative_gap, start // PASSAGE_BYTES)
        doc, start, bucket = (
            doc[group_starts],
            start[group_starts],
            bucket[group_starts],
        )
        end = start + np.add.reduceat(n_windows, group_starts) + window - 1
        texts = batch["text"].to_pylist()
        passages = [
            texts[row][lo:hi]
            for row, lo, hi in zip(doc.tolist(), start.tolist(), end.tolist())
        ]
        keys = {name: batch[name].take(doc) for name in DOC_KEY}
        yield pa.record_batch(
            keys | {"start": start, "bucket": bucket, "text": passages}
        )


def _search_chunks(
    batches: Batches, window: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition chunk by chunk. Its first and last buckets may extend into adjacent partitions."""
    chunks = split_batches_by_text_size(batches, chunk_bytes)
    chunk, spans_previous = next(chunks, None), True
    while chunk is not None:
        next_chunk = next(chunks, None)
        buckets = chunk["bucket"].to_numpy()
        spans_next = (
            next_chunk is None or next_chunk["bucket"][0].as_py() == buckets[-1]
        )
        is_split = ((buckets == buckets[0]) & spans_previous) | (
            (buckets == buckets[-1]) & spans_next
        )
        yield from _search_chunk(chunk, is_split, window)
        chunk, spans_previous = next_chunk, spans_next


def _search_chunk(
    chunk: pa.RecordBatch, is_split: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's duplicate runs, then a digest for each distinct window in buckets that may span chunks."""
    passages = chunk["text"].to_pylist()
    starts = chunk["start"].to_numpy()
    suffixes = SuffixArray(passages, window)
    matches_previous = suffixes.common_prefixes() == window

    def locate_in_passages(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = suffixes.offsets.searchsorted(positions, "right") - 1
        return rows, positions - suffixes.offsets[rows]

    is_duplicate = np.zeros(suffixes.offsets[-1], dtype=bool)
    is_duplicate[
        suffixes.positions[matches_previous | np.roll(matches_previous, -1)]
    ] = True
    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    rows, offsets = locate_in_passages(edges[::2])
    runs = _build_run_columns(
        chunk, rows, starts[rows] + offsets, edges[1::2] - edges[::2]
    )
    yield pa.record_batch(runs | {"digest": pa.nulls(len(rows), pa.binary())})

    distinct = suffixes.positions[~matches_previous]
    rows, offsets = locate_in_passages(
        distinct[np.repeat(is_split, np.diff(suffixes.offsets))[distinct]]
    )
    windows = (
        passages[row][offset : offset + window]
        for row, offset in zip(rows.tolist(), offsets.tolist())
    )
    digests = pa.array(map(xxhash.xxh3_128_digest, windows), pa.binary())
    yield pa.record_batch(
        _build_run_columns(chunk, rows, starts[rows] + offsets, np.ones_like(rows))
        | {"digest": digests}
    )


def _build_run_columns(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, n_windows: np.ndarray
) -> dict:
    return {name: batch[name].take(rows) for name in DOC_KEY} | {
        "start": start,
        "n_windows": n_windows,
    }


def _remove_runs(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
    for batch in split_batches_by_text_size(batches):
        spans = [
            _covered_spans(runs or [], window) for runs in batch["runs"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": pa.array(spans, spans_type),
                "kept": pa.array(
                    map(_remove_spans, batch["text"].to_pylist(), spans), pa.binary()
                ),
            }
        )


def _covered_spans(runs: list[dict], window: int) -> list[tuple[int, int]]:
    """Merge the overlapping or adjacent byte ranges of sorted runs into (start, length) spans."""
    starts, ends = [], []
    for run in runs:
        end = run["start"] + run["n_windows"] + window - 1
        if ends and run["start"] <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(run["start"])
            ends.append(end)
    return [(start, end - start) for start, end in zip(starts, ends)]


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    keep_starts = [0, *(start + length for start, length in spans)]
    keep_ends = [*(start for start, _ in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(keep_starts, keep_ends))
