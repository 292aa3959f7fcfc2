import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from stockrisk.llm import queries
from stockrisk.llm.crf import forward_backward
from stockrisk.llm.language_id import (
    LanguageTagger,
    LanguageTrainingConfig,
    fit_language_tagger,
    identify_languages,
)
from stockrisk.sources.layers import read_table
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def tagger(spark) -> LanguageTagger:
    languages = ["aa"] * 150 + ["bb"] * 20 + ["cc"] * 3
    rows = [
        (n, f"{generate_text(n, 60, language)} ok", language)
        for n, language in enumerate(languages)
    ]
    edge_case_rows = [
        (None, generate_text(0, 9), "aa"),
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, generate_text(3, 60, "bb"), None),
        rows[0],
    ]
    return fit_language_tagger(
        spark.createDataFrame(rows + edge_case_rows, DOCUMENT_SCHEMA),
        LanguageTrainingConfig(max_examples=60),
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 1, (3, 3))
    label_marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, end in pairwise(np.cumsum([0, *lengths[lengths > 0]])):
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = scores[range(start, end), paths].sum(axis=1)
        path_scores += transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            label_marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(scores, transitions, lengths)
    np.testing.assert_allclose(posterior.labels(), label_marginals, atol=1e-5)
    np.testing.assert_allclose(posterior.transitions(), transition_counts, atol=1e-5)


def test_learns_rare_languages_and_prefers_self_transitions(tagger):
    assert tagger.languages == ["aa", "bb", "cc"]
    assert tagger.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_segments_mixed_language_text_using_context(spark, tagger):
    lengths = dict(zip(SYLLABLES, (4, 10, 5)))
    segments = [
        f"{generate_text(500, n, language)} ok {generate_text(501, n, language)}"
        for language, n in lengths.items()
    ]
    row = identify_languages(
        make_documents_df(spark, [(1, ", ".join(segments))]), tagger
    ).first()
    assert row.segments == [("aa", 0, 9), ("bb", 9, 21), ("cc", 30, 11)]
    assert row.lang_pred == "bb" and row.score == pytest.approx(21 / 41, abs=0.02)


def test_handles_edge_case_rows(spark, tagger):
    rows = make_edge_case_rows() + [(30, "12 + 3 € ́")]
    predictions = identify_languages(
        make_documents_df(spark, rows, clashing=True), tagger
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        rows
    )
    for row in predictions:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (tagger.languages if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert {row.lang_pred for row in predictions if row.doc_id in (1, 4, 17)} == {"aa"}
    assert to_multiset(
        identify_languages(make_documents_df(spark, [(1, None)]), tagger), "lang_pred"
    ) == to_multiset([("und",)])


def test_handles_empty_input_and_empty_training_set(spark, tagger):
    assert identify_languages(make_documents_df(spark, []), tagger).count() == 0
    untrained_tagger = fit_language_tagger(spark.createDataFrame([], DOCUMENT_SCHEMA))
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "some words")]), untrained_tagger
    )
    assert to_multiset(predictions_df, "lang_pred", "score") == to_multiset(
        [("und", 0.0)]
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    rows = (
        queries.document_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
