"""A quality classifier over learned subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

A word's vector is the mean of the embeddings of the word itself and its character n-grams. A document's
vector is the mean over its words and word bigrams. All repeated-word bigrams share one embedding,
so repetition is also detected for unseen words. A softmax layer maps the document's vector to
the probability of good quality. Feature hashing keeps the model size fixed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockrisk.llm.documents import map_texts, text_or_empty
from stockrisk.llm.examples import add_sampling_key, fetch_examples
from stockrisk.llm.words import (
    WORD_SLICE_BYTES,
    Vocabulary,
    Words,
    hash_pattern,
    split_words,
)

_BUCKET_BITS = 19
_NGRAM_SIZES = (3, 4, 5)
_REPEATED_WORD_BUCKET = 1 << _BUCKET_BITS


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Settings for :func:`fit_quality_model`. ``max_examples`` and ``max_bytes`` cap the training sample.

    Training processes ``n_steps`` examples in total, so a small sample gets more epochs than a large one.
    """

    max_examples: int = 6_000
    max_bytes: int = 16 << 20
    n_steps: int = 12_000
    dimensions: int = 8
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One embedding per feature bucket, and the softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a row's ``text`` has label 1. Empty text is scored by the bias alone."""
        # Averaging and the output layer are both linear, so executors need only one scalar per bucket.
        broadcast_margins = spark.sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )
        bias = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                0.5
                + 0.5
                * np.tanh((_mean_per_text(texts, broadcast_margins.value) + bias) / 2)
            )

        return map_texts(text_or_empty(), predict_proba, "double", WORD_SLICE_BYTES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on a bounded random sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other labels are ignored, and conflicting labels resolve to 0. With no examples, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").alias("label")
    )
    ranked = (
        add_sampling_key(docs, "doc_id")
        .join(valid_labels, "doc_id")
        .orderBy("lot", "label")
    )
    examples = fetch_examples(docs, ranked, config.max_examples, config.max_bytes)
    model = train_sgd(
        examples["text"].combine_chunks(), examples["label"].to_pylist(), config
    )
    del examples
    pa.default_memory_pool().release_unused()
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column computed solely from each row's full text. Requires no shuffle."""
    return docs.withColumn("score", model.score(docs.sparkSession))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, leaving the schema unchanged."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def train_sgd(
    texts: pa.Array, labels: list[int], config: QualityTrainingConfig
) -> QualityModel:
    """Minimize cross-entropy with single-example SGD and a linearly decaying learning rate."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros(
        (_REPEATED_WORD_BUCKET + 1, config.dimensions), dtype=np.float32
    )
    output = rng.normal(
        0, (2 * config.dimensions) ** -0.5, (2, config.dimensions)
    ).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    bags = _bags_of_features(texts)

    for step in range(config.n_steps if bags else 0):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        example_idx = order[step % len(bags)]
        buckets, weights = bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        logits = output @ hidden + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[int(labels[example_idx])] -= 1
        error *= config.learning_rate * (1 - step / config.n_steps)
        # Scale the update so that the mean embedding's step size is independent of the feature count.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), error @ output
        )
        output -= np.outer(error, hidden) / (1 + hidden @ hidden)
        bias -= error / len(bags) ** 0.5
    return QualityModel(embeddings, output, bias)


def _bags_of_features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's bag of features as views into one shared buffer.

    A single large buffer is returned to the OS when freed, whereas the process would retain the memory
    of thousands of small arrays for the rest of the job.
    """
    buffer, offsets = bytearray(), [0]
    for row in range(len(texts)):
        for array in _bag_of_features(texts[row : row + 1]):
            buffer += array.data
            offsets.append(len(buffer))
    buffer_view = np.frombuffer(buffer, np.uint8)
    slices = [buffer_view[start:end] for start, end in pairwise(offsets)]
    bags = zip(slices[::2], slices[1::2])
    return [
        (buckets.view(np.int32), weights.view(np.float32)) for buckets, weights in bags
    ]


def _bag_of_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their normalized weights."""
    words = split_words(text)
    vocabulary = words.vocabulary()
    vocab_indices, subwords = map(np.concatenate, zip(*_subword_buckets(vocabulary)))
    _, bigrams = _pair_buckets(words)
    subword_weights = (np.bincount(vocabulary.codes) / np.bincount(vocab_indices))[
        vocab_indices
    ]
    buckets, inverse = np.unique(
        np.concatenate([subwords, bigrams]), return_inverse=True
    )
    weights = np.bincount(
        inverse, np.concatenate([subword_weights, np.ones(len(bigrams))])
    )
    return buckets.astype(np.int32), (weights / max(weights.sum(), 1)).astype(
        np.float32
    )


def _mean_per_text(texts: pa.Array, values: np.ndarray) -> np.ndarray:
    """Average the per-bucket ``values`` over each text, weighted as in :func:`_bag_of_features`."""
    words = split_words(texts)
    vocabulary = words.vocabulary()
    sums = np.zeros(len(vocabulary))
    counts = np.zeros(len(vocabulary))
    for vocab_indices, buckets in _subword_buckets(vocabulary):
        sums += np.bincount(vocab_indices, values[buckets], len(vocabulary))
        counts += np.bincount(vocab_indices, minlength=len(vocabulary))
    bigram_text_indices, bigrams = _pair_buckets(words)
    word_sums = np.bincount(words.owners, (sums / counts)[vocabulary.codes], len(texts))
    bigram_sums = np.bincount(bigram_text_indices, values[bigrams], len(texts))
    n_vectors = words.counts + np.bincount(bigram_text_indices, minlength=len(texts))
    return (word_sums + bigram_sums) / np.maximum(n_vectors, 1)


def _subword_buckets(vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary indices, buckets) for whole words, then for character n-grams of each size."""
    yield np.arange(len(vocabulary)), _buckets(vocabulary.hashes)
    for vocab_indices, hashes in vocabulary.character_ngrams(_NGRAM_SIZES):
        yield vocab_indices, _buckets(hashes)


def _pair_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and feature bucket of every word bigram."""
    text_indices = words.owners
    is_repeat = words.hashes[:-1] == words.hashes[1:]
    buckets = np.where(
        is_repeat, _REPEATED_WORD_BUCKET, _buckets(hash_pattern(words.hashes, range(2)))
    )
    within_text = text_indices[:-1] == text_indices[1:]
    return text_indices[1:][within_text], buckets[within_text]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
