"""Convert documents to sets of word shingles, globally ordered by ascending document frequency."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrisk.llm.arrays import (
    Batches,
    split_batches_by_text_size,
    columns_to_numpy,
    run_starts,
    iter_sorted_blocks,
)
from stockrisk.llm.words import WORD_SLICE_BYTES, hash_pattern, split_words

# Frequencies are aggregated into 2^22 hash slots, regardless of corpus size.
_SLOT_BITS = 22
_LEVEL_BITS = 6
_SHINGLE_BATCH_SIZE = 4_000_000

# Tokens at or above this value represent shingles whose slot has a non-zero frequency level.
FIRST_FREQUENT_TOKEN = 1 << (63 - _LEVEL_BITS)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``n_words`` words produces one shingle of all its words. A text with no
    words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    shingles = hash_pattern(words.hashes, range(n_words))
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= n_words:
            sorted_shingles = np.sort(shingles[start : end - n_words + 1])
            sets.append(sorted_shingles[run_starts(sorted_shingles)])
        else:
            sets.append(
                hash_pattern(words.hashes[start:end], range(max(end - start, 1)))
            )
    return sets


def frequency_levels(texts: DataFrame, n_words: int) -> np.ndarray:
    """Estimate the log2 document frequency of the shingles in each hash slot, from the ``text`` column.

    Tasks emit only shingles that occur in multiple documents locally, which is cheap and catches all
    frequent ones. The join is exact for any levels; they only keep common phrases out of its index.
    """

    def count_repeated_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_text_size(batches, WORD_SLICE_BYTES)
        shingle_arrays = (
            np.concatenate(shingle_sets(chunk["text"], n_words)) for chunk in chunks
        )
        for block in iter_sorted_blocks(shingle_arrays, _SHINGLE_BATCH_SIZE):
            shingles, n_repeats = np.unique(
                block[1:][block[1:] == block[:-1]], return_counts=True
            )
            yield pa.record_batch(
                {"slot": _slot_indices(shingles), "n_docs": n_repeats + 1}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "slot long, n_docs long"
    )
    totals = (
        partial_counts.groupBy("slot").agg(F.sum("n_docs").alias("n_docs")).toArrow()
    )
    slots, n_docs = columns_to_numpy(totals, "slot", "n_docs")
    levels = np.zeros(1 << _SLOT_BITS, dtype=np.uint8)
    levels[slots] = np.log2(n_docs)
    return levels


def ordered_tokens(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Encode shingles as sorted non-negative tokens: frequency level in the high bits, hash in the low bits."""
    hashes = (shingles >> (_LEVEL_BITS + 1)).view(np.int64)
    return np.sort(
        levels[_slot_indices(shingles)].astype(np.int64) * FIRST_FREQUENT_TOKEN + hashes
    )


def _slot_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SLOT_BITS)).view(np.int64)
