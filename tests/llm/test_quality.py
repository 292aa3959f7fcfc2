import zlib

import pyarrow as pa
import pytest

from stockrisk.llm import quality, queries
from stockrisk.llm.examples import add_sampling_key, fetch_examples
from stockrisk.sources.layers import read_table
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic corruptions used to generate low-quality test examples.
TEXT_CORRUPTIONS = [
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word for word in words[::12] for _ in range(12)],
    lambda words: [word[::-1] for word in words],
]


def make_labeled_example(seed: int) -> tuple[str, int]:
    words = generate_text(seed, 40 + seed % 90).split()
    return (
        (" ".join(TEXT_CORRUPTIONS[seed // 4 % 3](words)), 0)
        if seed % 4 == 0
        else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def model(spark) -> quality.QualityModel:
    docs_df = make_documents_df(
        spark,
        [(n, make_labeled_example(n)[0]) for n in range(100, 400)]
        + make_edge_case_rows(),
        clashing=True,
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (18, 1),
        (18, 1),
        (9_999, 0),
    ]
    rows = [(n, make_labeled_example(n)[1]) for n in range(100, 400)] + edge_case_labels
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int")
    return quality.fit_quality_model(
        docs_df, labels_df, quality.QualityTrainingConfig(n_steps=3_000)
    )


def test_classifies_unseen_documents(spark, model):
    unseen_df = make_documents_df(
        spark, [(n, make_labeled_example(n)[0]) for n in range(1_000, 1_200)]
    )
    retained_ids = {
        row.doc_id for row in quality.drop_low_quality(unseen_df, model, 0.3).collect()
    }
    assert retained_ids == {
        n for n in range(1_000, 1_200) if make_labeled_example(n)[1]
    }


def test_score_depends_only_on_text(spark, model):
    scored_rows = quality.score_quality(
        make_documents_df(spark, make_edge_case_rows(), clashing=True), model
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in scored_rows) == to_multiset(
        make_edge_case_rows()
    )
    reordered_df = quality.score_quality(
        make_documents_df(
            spark, [(0, text) for _, text in make_edge_case_rows()[::-1]]
        ),
        model,
    )
    scores = {row.text or "": row.score for row in reordered_df.collect()}
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(scores[row.text or ""])
        for row in scored_rows
    )


def test_scoring_does_not_truncate_long_text(spark, model):
    rows = [
        (1, generate_text(1, 5_000)),
        (2, generate_text(1, 5_000) + " again" * 40_000),
    ]
    filtered_df = quality.drop_low_quality(make_documents_df(spark, rows), model, 0.3)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_untrained_model_always_scores_one_half(spark):
    untrained_model = quality.fit_quality_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, quality int"),
    )
    assert set(
        to_multiset(
            quality.score_quality(
                make_documents_df(spark, make_edge_case_rows()), untrained_model
            ),
            "score",
        )
    ) == {(0.5,)}
    assert (
        quality.score_quality(make_documents_df(spark, []), untrained_model).count()
        == 0
    )


@pytest.mark.parametrize(
    ("max_examples", "max_bytes", "n_taken"), [(5, 10_000, 5), (50, 35, 3)]
)
def test_sampling_respects_example_and_byte_limits(
    spark, max_examples, max_bytes, n_taken
):
    docs_df = make_documents_df(
        spark, [(n, "ten bytes.") for n in range(20)] + [(20, "x" * 40)], clashing=True
    )
    ranked_df = add_sampling_key(docs_df, "label").orderBy("lot")
    assert len(fetch_examples(docs_df, ranked_df, max_examples, max_bytes)) == n_taken


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    rows = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_batched_features_share_one_buffer():
    texts = pa.array([make_labeled_example(0)[0], "", make_labeled_example(1)[0]])
    bags = quality._bags_of_features(texts)
    assert len({id(array.base) for bag in bags for array in bag}) == 1
    for i, bag in enumerate(bags):
        expected_bag = quality._bag_of_features(texts[i : i + 1])
        assert [array.tolist() for array in bag] == [
            array.tolist() for array in expected_bag
        ]
