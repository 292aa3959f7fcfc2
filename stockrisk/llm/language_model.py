"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the training texts is counted without pruning, so the model grows with the corpus.
It is built and stored in shards of bounded size, range-partitioned by n-gram hash. Each shard also
stores exact unigram counts for an add-one smoothed unigram baseline.

Scoring broadcasts the shards if they are small enough. Otherwise each document batch's n-grams are
shuffled by shard for lookup, and the results are shuffled back. Both paths produce the same scores.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from stockrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    split_batches_by_text_size,
    expand_ranges,
    from_binary,
    find_in_sorted,
    mix64,
    lengths_to_offsets,
    run_starts,
    count_values_per_block,
    to_binary,
)
from stockrisk.llm.bloom import LogFrequencyFilter, dequantise
from stockrisk.llm.documents import text_or_empty
from stockrisk.llm.words import split_words
from stockrisk.operators.groups import repartition_by_keys
from stockrisk.sources.scratch import materialize_as_parquet

MAX_BROADCAST_BYTES = 192 << 20

# Bytes of training text per shard, before dividing by the model's order.
TEXT_BYTES_PER_SHARD = 16 << 20
TEXT_BYTES_PER_BATCH = 4 << 20
_NGRAM_BATCH_SIZE = 5_000_000

# Key of the end token. Unigram keys are even and higher-order n-gram keys are odd.
_END_TOKEN = np.uint64(0)

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A model's materialized ``shards``, with its training token count and vocabulary size."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    order: int
    n_tokens: int
    n_words: int


def fit_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Count the n-grams of up to ``order`` tokens in all documents, including duplicate rows.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with one end token.
    The end token also serves as the context of a text's first word.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(text_or_empty().alias("text"))
    n_shards = _estimate_partition_count(texts, TEXT_BYTES_PER_SHARD // order)

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        ngrams = (
            _Ngrams(batch["text"], order).keys
            for batch in split_batches_by_text_size(batches)
        )
        for keys, counts in count_values_per_block(ngrams, _NGRAM_BATCH_SIZE):
            shard_ids, offsets = _shard_ranges(keys, n_shards)
            serialized = {
                "keys": to_binary(keys, offsets),
                "counts": to_binary(counts.astype(np.uint32), offsets),
            }
            yield pa.record_batch({"shard": shard_ids} | serialized)

    partial_counts = _repartition_by_shard(
        texts.mapInArrow(count_ngrams, "shard long, keys binary, counts binary"),
        n_shards,
    )
    schema = "shard long, bits binary, words binary, word_counts binary, n_tokens long, n_words long"
    shards = materialize_as_parquet(
        partial_counts.groupBy("shard").applyInArrow(_build_shard, schema)
    )
    shard_bytes = sum(octet_length(name).cast("long") for name in _Shard._fields)
    totals = shards.agg(F.sum(shard_bytes), F.sum("n_tokens"), F.sum("n_words")).first()
    n_bytes, n_tokens, n_words = (total or 0 for total in totals)
    return LanguageModel(
        shards.select("shard", *_Shard._fields),
        n_shards,
        n_bytes,
        order,
        n_tokens,
        n_words,
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 30.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each document.

    Both scores are base-10 log probabilities of the whole text. ``base_score`` uses
    (c + 1) / (N + V + 1) with exact counts. ``score`` starts from that formula with the filter's counts,
    and each longer context h updates the probability P to (c(hw) + a P) / (c(h) + a). This is Witten-Bell
    smoothing, with the number of distinct successors estimated as a = ``smoothing`` * sqrt(c(h)).

    A null or empty text contains only the end token. A model with no training text scores everything 0.
    """
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    scorer = _Scorer(
        model.order, model.n_shards, model.n_tokens + model.n_words + 1, smoothing
    )
    if model.n_bytes <= max_broadcast_bytes:
        return _score_by_broadcast(texts, model.shards, scorer)
    return _score_by_shuffle(texts, model.shards, scorer)


class _Ngrams:
    """Hashed ``keys`` of all n-grams in a batch of texts: unigrams first, then bigrams, and so on."""

    def __init__(self, texts: pa.Array, order: int):
        words = split_words(pc.ascii_lower(texts))
        tokens = np.insert(words.hashes << 1, words.offsets[1:], _END_TOKEN)
        self.lengths = words.counts + 1
        token_positions = expand_ranges(np.zeros_like(self.lengths), self.lengths)
        # For each n, a mask of the tokens that end an n-gram. An n-gram may start at the preceding end token.
        self.ends = [token_positions >= n - 2 for n in range(1, order + 1)]
        ngrams = [tokens]
        for _ in range(1, order):
            ngrams.append(mix64(np.roll(ngrams[-1], 1) * GOLDEN_RATIO_64 + tokens) | 1)
        self.keys = np.concatenate(
            [keys[end_mask] for keys, end_mask in zip(ngrams, self.ends)]
        )


class _Shard(NamedTuple):
    """The Bloom filter for one key range, with its sorted unigram keys and their fixed-width counts."""

    bits: bytes = bytes(8)
    words: bytes = b""
    word_counts: bytes = b""

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the quantised frequency level of every key and the exact counts of the unigram keys."""
        words = np.frombuffer(self.words, np.uint64)
        is_known, indices = find_in_sorted(words, keys[_is_token(keys)])
        counts = np.zeros(len(is_known), dtype=np.int64)
        if len(words):
            counts[is_known] = np.frombuffer(
                self.word_counts, f"u{len(self.word_counts) // len(words)}"
            )[indices]
        return LogFrequencyFilter(self.bits).levels(keys), counts


def _build_shard(parts: pa.Table) -> pa.Table:
    keys = from_binary(parts["keys"], np.uint64)
    order = keys.argsort(kind="stable")
    starts = run_starts(keys[order])
    counts = np.add.reduceat(
        from_binary(parts["counts"], np.uint32)[order], starts, dtype=np.int64
    )
    keys = keys[order[starts]]
    word_counts = counts[_is_token(keys)]
    shard = _Shard(
        LogFrequencyFilter.build(keys, counts).bits,
        keys[_is_token(keys)].tobytes(),
        word_counts.astype(np.min_scalar_type(word_counts.max(initial=0))).tobytes(),
    )
    totals = {"n_tokens": int(word_counts.sum()), "n_words": len(word_counts)}
    return pa.Table.from_pylist(
        [{"shard": parts["shard"][0].as_py()} | shard._asdict() | totals]
    )


@dataclass(frozen=True)
class _Scorer:
    order: int
    n_shards: int
    unigram_total: int
    smoothing: float

    def score(
        self, batch: pa.RecordBatch, look_up: Callable[..., tuple]
    ) -> pa.RecordBatch:
        """Score a batch; ``look_up`` takes its sorted distinct keys and behaves like :meth:`_Shard.look_up`."""
        ngrams = _Ngrams(batch["text"], self.order)
        keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        levels, word_counts = look_up(keys)
        indices_by_order = np.split(
            inverse,
            np.cumsum(
                [end_mask.sum() for end_mask in ngrams.ends[:-1]], dtype=np.int64
            ),
        )
        exact_counts = word_counts[
            (np.cumsum(_is_token(keys)) - 1)[indices_by_order[0]]
        ]

        counts = dequantise(levels[indices_by_order[0]])
        probability = (counts + 1) / self.unigram_total
        for end_mask, key_indices in zip(ngrams.ends[1:], indices_by_order[1:]):
            context_counts = np.roll(counts, 1) * end_mask
            # An n-gram is no more frequent than its prefix or suffix, so capping removes many filter errors.
            counts = np.minimum(counts, context_counts)
            counts[end_mask] = np.minimum(
                counts[end_mask], dequantise(levels[key_indices])
            )
            backoff_weight = self.smoothing * np.sqrt(np.maximum(context_counts, 1))
            probability = (counts + backoff_weight * probability) / (
                context_counts + backoff_weight
            )

        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(ngrams.lengths)[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ngrams.lengths,
                "n_known": sum_per_text(exact_counts > 0, dtype=np.int64),
                "base_score": sum_per_text(
                    np.log10((exact_counts + 1) / self.unigram_total)
                ),
                "score": sum_per_text(np.log10(np.minimum(probability, 1))),
            }
        )


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        {row[0]: row[1:] for row in shards.toLocalIterator()}
    )

    def look_up(keys: np.ndarray) -> tuple[np.ndarray, ...]:
        shard_ids, offsets = _shard_ranges(keys, scorer.n_shards)
        lookup_results = (
            _Shard(*broadcast_shards.value.get(shard_id, ())).look_up(keys[start:end])
            for shard_id, (start, end) in zip(shard_ids.tolist(), pairwise(offsets))
        )
        return tuple(map(np.concatenate, zip(*lookup_results)))

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, TEXT_BYTES_PER_BATCH):
            yield scorer.score(batch, look_up)

    return texts.mapInArrow(score_batches, _SCORES_SCHEMA)


def _score_by_shuffle(
    texts: DataFrame, shards: DataFrame, scorer: _Scorer
) -> DataFrame:
    batch_id = pmod(
        xxhash64("doc_id", "text"),
        lit(_estimate_partition_count(texts, TEXT_BYTES_PER_BATCH)),
    )
    # Score duplicate rows once so that they cannot skew batch sizes.
    batches = (
        repartition_by_keys(texts.withColumn("batch", batch_id), ["batch"])
        .groupBy("batch", "doc_id", "text")
        .count()
    )

    def build_lookup_requests(rows: pa.Table) -> pa.Table:
        keys = np.sort(_Ngrams(rows["text"].combine_chunks(), scorer.order).keys)
        keys = keys[run_starts(keys)]
        shard_ids, offsets = _shard_ranges(keys, scorer.n_shards)
        batch_ids = np.full(len(shard_ids), rows["batch"][0].as_py())
        return pa.table(
            {"shard": shard_ids, "batch": batch_ids, "keys": to_binary(keys, offsets)}
        )

    def run_lookups(record_batches: Batches) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for rows in record_batches:
            responses = []
            for row in rows.to_pylist():
                if row["keys"] is None:
                    shard_cache = {
                        row["shard"]: _Shard(*(row[name] for name in _Shard._fields))
                    }
                    continue
                shard = shard_cache.get(row["shard"], _Shard())
                levels, counts = shard.look_up(np.frombuffer(row["keys"], np.uint64))
                responses.append(
                    (row["batch"], row["shard"], levels.tobytes(), counts.tobytes())
                )
            if responses:
                yield pa.record_batch(
                    list(zip(*responses)), names=["batch", "shard", "levels", "counts"]
                )

    def score_batch(rows: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        lookup_result = from_binary(responses["levels"], np.uint8), from_binary(
            responses["counts"], np.int64
        )
        scores = scorer.score(
            pa.concat_batches(rows.to_batches()), lambda keys: lookup_result
        )
        return pa.table(scores).append_column("count", rows["count"])

    requests = batches.groupBy("batch").applyInArrow(
        build_lookup_requests, "shard long, batch long, keys binary"
    )
    # Shard rows have a null batch, so each one sorts ahead of its lookup requests.
    shards_and_requests = _repartition_by_shard(
        shards.unionByName(requests, allowMissingColumns=True), scorer.n_shards
    )
    responses = shards_and_requests.sortWithinPartitions(
        "shard", asc_nulls_first("batch")
    ).mapInArrow(run_lookups, "batch long, shard long, levels binary, counts binary")
    scores = batches.groupBy("batch").cogroup(responses.groupBy("batch"))
    scores = scores.applyInArrow(score_batch, f"{_SCORES_SCHEMA}, count long")
    return scores.withColumn("count", explode(sequence(lit(1), "count"))).drop("count")


def _repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Give each shard its own partition. Shards are few and equal in size, so hashing would only add skew."""
    return df.withColumn("shard", col("shard").cast("int")).repartitionById(
        n_shards, "shard"
    )


def _estimate_partition_count(texts: DataFrame, bytes_per_partition: int) -> int:
    """Return how many partitions of the given size the texts need, allowing for per-row overhead."""
    n_bytes = texts.agg(F.sum(octet_length("text").cast("long") + 8)).first()[0]
    return math.ceil((n_bytes or 1) / bytes_per_partition)


def _shard_ranges(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids that the keys map to, and the offsets that delimit each shard's keys."""
    shard_ids = ((sorted_keys >> 32) * n_shards >> 32).view(np.int64)
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(shard_ids))


def _is_token(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 0
