"""Word-level language identification for mixed-language text, using a linear-chain conditional random field.

A word's features are its prefixes and suffixes of up to three characters, its character n-grams of up to
four, and the languages whose lexicon contains it. Learned transition scores discourage language switches.
Labels are only available per document, so training concatenates runs of words from documents in different
languages into synthetic code-switched sequences with word-level labels.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, lit, pmod, row_number

from stockrisk.llm.arrays import (
    Batches,
    split_batches_by_text_size,
    expand_ranges,
    columns_to_numpy,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_lengths,
    run_starts,
)
from stockrisk.llm.crf import forward_backward
from stockrisk.llm.documents import map_texts, text_or_empty
from stockrisk.llm.examples import add_sampling_key, fetch_examples
from stockrisk.llm.words import LETTERS, Vocabulary, Words, split_normalised_words
from stockrisk.operators.selection import deduplicate_by_precedence
from stockrisk.sources.scratch import materialize_as_parquet

UNDETERMINED = "und"

_FEATURE_BITS = 17
_NGRAM_SIZES = (1, 2, 3, 4)
_SLICE_BYTES = 6 << 20

# Mini-batch shape: sequences per training step, runs per sequence and maximum words per run.
_SEQUENCES_PER_STEP = 48
_RUNS_PER_SEQUENCE = 3
_LONGEST_RUN = 24

_SEGMENT = pa.struct(
    {"lang": pa.string(), "first_word": pa.int64(), "n_words": pa.int64()}
)
_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "segments": "array<struct<lang: string, first_word: long, n_words: long>>",
}


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Settings for :func:`fit_language_tagger`.

    Weights are trained on a round-robin sample of the languages, limited by ``max_examples``,
    ``max_per_language`` and ``max_bytes``. Lexicons are built from all documents. Each holds the words with
    a relative frequency of at least ``1 / lexicon_size`` in its language, so at most ``lexicon_size`` words.
    """

    max_examples: int = 5_000
    max_per_language: int = 500
    max_bytes: int = 6 << 20
    lexicon_size: int = 20_000
    n_steps: int = 200
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True, eq=False)
class LanguageTagger:
    """A fitted CRF model. Lexicons are stored as parallel arrays of sorted word hashes and language indices."""

    languages: list[str]
    lexicon_words: np.ndarray
    lexicon_languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(
        self, vocabulary: Vocabulary
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word ids, feature ids) array pairs. N-grams that include a word boundary act as affixes."""
        for word_ids, hashes in vocabulary.character_ngrams(_NGRAM_SIZES):
            yield word_ids, (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
        word_hashes = vocabulary.hashes.view(np.int64)
        starts = self.lexicon_words.searchsorted(word_hashes)
        n_lexicons = self.lexicon_words.searchsorted(word_hashes, "right") - starts
        language_ids = self.lexicon_languages[expand_ranges(starts, n_lexicons)]
        yield lengths_to_segment_ids(n_lexicons), (1 << _FEATURE_BITS) + language_ids

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Compute each word's marginal language probabilities, conditioned on its whole text."""
        vocabulary = words.vocabulary()
        scores = np.zeros((len(self.languages), len(vocabulary)), dtype=np.float32)
        for word_ids, features in self.features(vocabulary):
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    word_ids, weights[features], len(vocabulary)
                )
        emissions = scores.take(vocabulary.codes, axis=1).T
        return forward_backward(emissions, self.transitions, words.counts).labels()


def fit_language_tagger(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageTagger:
    """Train a tagger on the ``text`` and ``lang`` columns, ignoring documents with no language or no letters."""
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Hash each language's documents into a fixed number of buckets and rank only one document per bucket.
    candidates = add_sampling_key(labelled, col("lang").alias("label"))
    candidates = candidates.withColumn(
        "seat", pmod("lot", lit(config.max_per_language))
    )
    rank_in_language = row_number().over(Window.partitionBy("label").orderBy("seat"))
    ranked = (
        deduplicate_by_precedence(candidates, ["label", "seat"], ["lot"])
        .withColumn("turn", rank_in_language)
        .orderBy("turn", "label")
    )
    examples = fetch_examples(
        labelled, ranked, config.max_examples, config.max_bytes
    ).sort_by("label")

    languages = sorted(set(examples["label"].to_pylist())) or [UNDETERMINED]
    n_features = (1 << _FEATURE_BITS) + len(languages)
    tagger = LanguageTagger(
        languages,
        *_build_lexicons(labelled, languages, config.lexicon_size),
        weights=np.zeros((len(languages), n_features), dtype=np.float32),
        transitions=np.zeros((len(languages), len(languages))),
    )
    words = split_normalised_words(examples["text"].combine_chunks(), LETTERS)
    if len(words.hashes):
        labels = pc.index_in(examples["label"], pa.array(languages)).to_numpy()
        _maximise_likelihood(
            tagger, words.vocabulary(), np.repeat(labels, words.counts), config
        )
    return tagger


def identify_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns predicted from the text alone, without a shuffle.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken
    alphabetically, and ``score`` is that fraction. ``segments`` lists the runs of consecutive words in the
    same language; words are sequences of letters, indexed from 0. Texts that are null or contain no letters
    get ``und`` with score 0, as do all texts if the tagger had no training data.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(astuple(tagger))

    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(texts, LanguageTagger(*broadcast_tagger.value))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
    )
    prediction = map_texts(text_or_empty(), predict, schema, _SLICE_BYTES)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def _predict_languages(texts: pa.Array, tagger: LanguageTagger) -> pa.StructArray:
    words = split_normalised_words(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, ""), LETTERS
    )
    doc_indices = words.owners
    probabilities = tagger.word_probabilities(words)
    expected_counts = np.stack(
        [np.bincount(doc_indices, column, len(texts)) for column in probabilities.T]
    )
    languages = pa.array([*tagger.languages, UNDETERMINED])
    predicted = languages.take(
        np.where(words.counts > 0, expected_counts.argmax(axis=0), len(languages) - 1)
    )
    word_fraction = np.minimum(
        expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1
    )
    score = pc.if_else(pc.equal(predicted, UNDETERMINED), 0.0, word_fraction)

    labels = probabilities.argmax(axis=1)
    starts = run_starts(doc_indices, labels)
    runs = [
        languages.take(labels[starts]),
        starts - words.offsets[doc_indices[starts]],
        run_lengths(doc_indices, labels),
    ]
    runs = pa.StructArray.from_arrays(runs, type=_SEGMENT)
    segments = pa.ListArray.from_arrays(starts.searchsorted(words.offsets), runs)
    return pa.StructArray.from_arrays(
        [predicted, score, segments], list(_PREDICTION_FIELDS)
    )


def _build_lexicons(
    labelled: DataFrame, languages: list[str], lexicon_size: int
) -> list[np.ndarray]:
    """Return each language's frequent words across all documents, as sorted hashes and language indices."""

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches, _SLICE_BYTES):
            words = split_normalised_words(batch["text"], LETTERS)
            labels = batch["language"].to_numpy()
            for language in np.unique(labels):
                hashes = words.hashes[np.repeat(labels == language, words.counts)]
                unique_hashes, counts = np.unique(
                    hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "language": np.full(len(counts), language),
                        "word": unique_hashes,
                        "n": counts,
                    }
                )

    language = array_position(lit(languages), col("lang")) - 1
    texts = labelled.select(
        language.alias("language"), text_or_empty().alias("text")
    ).filter("language >= 0")
    counts = texts.mapInArrow(count_words, "language long, word long, n long")
    counts = materialize_as_parquet(
        counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )
    totals = broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    # Exclude words seen only once: their lexicon entry would leak the label of the example they came from.
    frequent_words = counts.join(totals, "language").filter(
        (col("n") > 1) & (col("n") * lexicon_size >= col("total"))
    )
    lexicons = frequent_words.select("word", "language").toArrow()
    return columns_to_numpy(
        lexicons.sort_by([("word", "ascending"), ("language", "ascending")]),
        "word",
        "language",
    )


def _maximise_likelihood(
    tagger: LanguageTagger,
    vocabulary: Vocabulary,
    labels: np.ndarray,
    config: LanguageTrainingConfig,
) -> None:
    """Fit the tagger's weights and transitions in place, using AdaGrad on synthetic code-switched sequences."""
    word_ids, features = map(np.concatenate, zip(*tagger.features(vocabulary)))
    features = features[word_ids.argsort(kind="stable")]
    n_features = np.bincount(word_ids)
    feature_offsets = lengths_to_offsets(n_features)
    rng = np.random.default_rng(config.seed)
    weight_grad_sq_sum = np.ones_like(tagger.weights)
    transition_grad_sq_sum = np.ones_like(tagger.transitions)

    for _ in range(config.n_steps):
        positions, lengths = _sample_code_switched_sequences(labels, rng)
        codes = vocabulary.codes[positions]
        targets = np.eye(len(tagger.languages))[labels[positions]]
        active_features = features[
            expand_ranges(feature_offsets[codes], n_features[codes])
        ]
        scores = np.add.reduceat(
            tagger.weights.take(active_features, axis=1),
            lengths_to_offsets(n_features[codes])[:-1],
            axis=1,
        )
        posterior = forward_backward(scores.T, tagger.transitions, lengths)

        unique_features, inverse_indices = np.unique(
            active_features, return_inverse=True
        )
        errors = np.repeat((targets - posterior.labels()).T, n_features[codes], axis=1)
        gradient = np.stack([np.bincount(inverse_indices, error) for error in errors])
        weight_grad_sq_sum[:, unique_features] += gradient**2
        tagger.weights[:, unique_features] += (
            config.learning_rate
            * gradient
            / np.sqrt(weight_grad_sq_sum[:, unique_features])
        )

        non_start_indices = np.delete(
            np.arange(len(positions)), lengths_to_offsets(lengths)[:-1]
        )
        gradient = (
            targets[non_start_indices - 1].T @ targets[non_start_indices]
            - posterior.transitions()
        )
        transition_grad_sq_sum += gradient**2
        tagger.transitions[:] += gradient / np.sqrt(transition_grad_sq_sum)


def _sample_code_switched_sequences(
    labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word positions and lengths of random code-switched sequences. ``labels`` must be sorted."""
    language_starts = run_starts(labels)
    language_sizes = run_lengths(labels)
    language_ids = rng.integers(
        len(language_starts), size=_SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE
    )
    lengths = np.minimum(
        rng.integers(1, _LONGEST_RUN + 1, len(language_ids)),
        language_sizes[language_ids],
    )
    starts = language_starts[language_ids] + rng.integers(
        language_sizes[language_ids] - lengths + 1
    )
    return expand_ranges(starts, lengths), lengths.reshape(-1, _RUNS_PER_SEQUENCE).sum(
        axis=1
    )
