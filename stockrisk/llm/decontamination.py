"""Detect benchmark contamination in training documents, allowing for word substitutions.

A *spaced seed* hashes the words at the 1s of a mask and ignores those at its 0s, so it tolerates
substitutions there (Ma, Tromp and Li, 2002). Documents and benchmark items are joined on their seeds,
and each candidate match is verified by comparing the surrounding words. Masks are validated as
lossless: every overlap within the tolerance produces a candidate.

Texts are not shuffled. A bounded-size Bloom filter drops nearly all seeds of clean text during the scan.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stockrisk.llm.arrays import Batches, split_batches_by_text_size, columns_to_numpy
from stockrisk.llm.documents import (
    DOC_KEY,
    join_annotations,
    key_columns,
    prepare_lookup,
    text_or_empty,
    exclude_by_key,
)
from stockrisk.llm.words import LETTERS_AND_DIGITS, hash_pattern, split_normalised_words
from stockrisk.operators.groups import broadcast_if_small
from stockrisk.sources.scratch import materialize_as_parquet

# The Bloom filter has a 64-bit block per benchmark seed, up to 32 MB. Beyond that, false positives increase.
MAX_BITMAP_BITS = 22

# Each seed sets three bits in its block, each selected by the six hash bits starting at one of these shifts.
_FILTER_BIT_SHIFTS = (0, 6, 12)
_SEED_BATCH_SIZE = 50_000
_SLICE_BYTES = 512 << 10

# Padding sentinels for positions outside a text. They never match a word hash or each other.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = -1, -2


@dataclass(frozen=True)
class OverlapTolerance:
    """Defines an overlap as ``n_words`` aligned words, of which at most ``n_substitutions`` differ or are missing.

    The defaults cover every exact 13-word match. Items shorter than ``n_words`` must appear in full, with
    proportionally fewer substitutions. Items shorter than every mask are inconclusive and never match.
    """

    n_words: int = 16
    n_substitutions: int = 3
    masks: tuple[str, ...] = ("111111", "11010111", "1010011011")

    def __post_init__(self) -> None:
        if not self._is_lossless(self.n_words, self.n_substitutions):
            raise ValueError(
                "These masks would miss some overlaps with so many substitutions"
            )

    @property
    def patterns(self) -> list[list[int]]:
        """Offsets of the hashed words in each mask, relative to the first one."""
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def context(self) -> range:
        """Word offsets, relative to the start of a seed, that an overlap containing the seed can cover."""
        return range(min(map(max, self.patterns)) + 1 - self.n_words, self.n_words)

    def n_equal_words(self, item_length: int) -> int:
        """Return the minimum number of aligned words that must match for an item of this length."""
        length = min(item_length, self.n_words)
        max_substitutions = length * self.n_substitutions // self.n_words
        while max_substitutions and not self._is_lossless(length, max_substitutions):
            max_substitutions -= 1
        return length - max_substitutions

    def _is_lossless(self, length: int, n_substitutions: int) -> bool:
        seeds = [
            {start + offset for offset in pattern}
            for pattern in self.patterns
            for start in range(length - max(pattern))
        ]
        substitution_sets = combinations(range(length), min(n_substitutions, length))
        return all(
            any(seed.isdisjoint(positions) for seed in seeds)
            for positions in substitution_sets
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Add ``contaminated`` and ``overlaps`` columns by matching against ``benchmark`` (``item_id``, ``text``).

    Words are lowercased runs of letters and digits, so whitespace and punctuation are ignored. Each
    overlap has an item id and the zero-based positions of the document's first and last matching words.
    If items share the same context around a match, the smallest id is reported. Null and empty texts never match.
    """
    overlaps = _find_verified_matches(docs, benchmark, tolerance).groupBy(
        *DOC_KEY, "item_id"
    )
    overlaps = materialize_as_parquet(
        overlaps.agg(
            F.min("first").alias("first_word"), F.max("last").alias("last_word")
        )
    )
    overlap_list = sort_array(
        collect_list(struct("item_id", "first_word", "last_word"))
    )
    doc_overlaps = broadcast_if_small(
        overlaps.groupBy(*DOC_KEY).agg(overlap_list.alias("found")), overlaps.count()
    )
    columns = {
        "contaminated": col("found").isNotNull(),
        "overlaps": coalesce("found", array()),
    }
    return join_annotations(docs, doc_overlaps, columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: OverlapTolerance = OverlapTolerance(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving the input schema."""
    return exclude_by_key(
        docs,
        prepare_lookup(
            _find_verified_matches(docs, benchmark, tolerance)
            .select(*DOC_KEY)
            .distinct()
        ),
    )


def _find_verified_matches(
    docs: DataFrame, benchmark: DataFrame, tolerance: OverlapTolerance
) -> DataFrame:
    """Return the document key, item id and ``first`` and ``last`` matching word positions per verified seed match."""
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    min_matches_by_length = lit(
        [tolerance.n_equal_words(length) for length in range(tolerance.n_words + 1)]
    )
    item_seeds = materialize_as_parquet(
        _extract_seeds(items, tolerance, _OUTSIDE_ITEM)
        .withColumn(
            "n_needed", min_matches_by_length[least("n_words", lit(tolerance.n_words))]
        )
        .groupBy("seed", col("context").alias("item_context"), "n_needed")
        .agg(F.min("item_id").alias("item_id"))
    )
    n_seeds = item_seeds.count()
    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    doc_seeds = _extract_seeds(
        texts, tolerance, _OUTSIDE_DOCUMENT, _build_seed_filter(item_seeds, n_seeds)
    )
    candidates = doc_seeds.join(broadcast_if_small(item_seeds, n_seeds), "seed")

    # Collect matching word positions in order. At least n_needed must fall within a window of n_words.
    match_mask = zip_with(
        "context", "item_context", lambda word, item_word: word == item_word
    )
    candidates = candidates.withColumn(
        "equal",
        array_compact(transform(match_mask, lambda is_match, i: when(is_match, i))),
    )
    match_positions = col("equal")
    context_start = col("position") + tolerance.context.start
    span_lengths = transform(
        match_positions,
        lambda pos, i: get(match_positions, i + col("n_needed") - 1) - pos + 1,
    )
    first = context_start + array_min(match_positions)
    last = context_start + array_max(match_positions)
    verified_df = candidates.filter(array_min(span_lengths) <= tolerance.n_words)
    return verified_df.select(
        *DOC_KEY, "item_id", first.alias("first"), last.alias("last")
    )


def _extract_seeds(
    texts: DataFrame,
    tolerance: OverlapTolerance,
    pad_value: int,
    seed_filter: Callable[..., np.ndarray] | None = None,
) -> DataFrame:
    """Explode ``text`` into one row per seed with its context words, applying ``seed_filter`` if given."""
    passthrough_schema = texts.drop("text").schema
    passthrough_cols = passthrough_schema.names[:]
    patterns = tolerance.patterns
    context_offsets = np.array(tolerance.context)

    def generate_seed_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
            words = split_normalised_words(batch["text"], LETTERS_AND_DIGITS)
            for pattern_id, pattern in enumerate(patterns):
                seeds = hash_pattern(words.hashes, pattern) + np.uint64(pattern_id)
                starts = (
                    np.arange(len(seeds)) if seed_filter is None else seed_filter(seeds)
                )
                row_indices = words.offsets.searchsorted(starts, "right") - 1
                valid_indices = np.flatnonzero(
                    starts + pattern[-1] < words.offsets[row_indices + 1]
                )
                for batch_start in range(0, len(valid_indices), _SEED_BATCH_SIZE):
                    batch_indices = valid_indices[
                        batch_start : batch_start + _SEED_BATCH_SIZE
                    ]
                    seed_starts, seed_rows = (
                        starts[batch_indices],
                        row_indices[batch_indices],
                    )
                    text_starts = words.offsets[seed_rows]
                    text_ends = words.offsets[seed_rows + 1]
                    word_indices = seed_starts[:, None] + context_offsets
                    context = (
                        words.hashes.take(word_indices, mode="clip") >> 33
                    ).astype(np.int32)
                    context[
                        (word_indices < text_starts[:, None])
                        | (word_indices >= text_ends[:, None])
                    ] = pad_value
                    list_offsets = np.arange(len(seed_starts) + 1) * len(
                        context_offsets
                    )
                    seed_cols = {
                        "seed": seeds[seed_starts].view(np.int64),
                        "position": seed_starts - text_starts,
                        "n_words": text_ends - text_starts,
                        "context": pa.ListArray.from_arrays(
                            list_offsets, context.ravel()
                        ),
                    }
                    yield pa.record_batch(
                        {name: batch[name].take(seed_rows) for name in passthrough_cols}
                        | seed_cols
                    )

    schema = f"{passthrough_schema.toDDL()}, seed long, position long, n_words long, context array<int>"
    return texts.mapInArrow(generate_seed_batches, schema)


def _build_seed_filter(
    item_seeds: DataFrame, n_seeds: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter function that returns the indices of all benchmark seeds, with few false positives."""
    index_bits = min(n_seeds.bit_length() + 1, MAX_BITMAP_BITS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_BIT_SHIFTS
    )
    seeds_by_block = item_seeds.groupBy(
        shiftrightunsigned("seed", 64 - index_bits).alias("index")
    )
    indices, values = columns_to_numpy(
        seeds_by_block.agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow(),
        "index",
        "bits",
    )
    bitmap = np.zeros(1 << index_bits, dtype=np.uint64)
    bitmap[indices] = values.view(np.uint64)
    bitmap_broadcast = item_seeds.sparkSession.sparkContext.broadcast(bitmap)

    def filter_seeds(seeds: np.ndarray) -> np.ndarray:
        blocks = bitmap_broadcast.value[(seeds >> (64 - index_bits)).view(np.int64)]
        candidates = np.flatnonzero(blocks)
        for shift in _FILTER_BIT_SHIFTS:
            candidates = candidates[
                (blocks[candidates] >> ((seeds[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates

    return filter_seeds
