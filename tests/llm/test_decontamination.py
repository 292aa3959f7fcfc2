import random
import re
from collections import defaultdict

import pytest

from stockrisk.llm import decontamination, queries
from stockrisk.llm.decontamination import OverlapTolerance, flag_contaminated
from stockrisk.operators import groups
from stockrisk.sources.layers import read_table
from tests.llm.corpus import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
)

QUESTION = generate_text(50, 40)
BRIEF = generate_text(51, 12)
TINY = "two words"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, QUESTION),
    (3, BRIEF),
    (4, TINY),
    (5, None),
    (6, ""),
    (None, generate_text(2, 60)),
]


def make_benchmark_df(spark, items: Rows = BENCHMARK_ITEMS):
    return make_documents_df(spark, items, clashing=True).withColumnRenamed(
        "doc_id", "item_id"
    )


def brute_force_contamination(rows: Rows, items: Rows) -> list[tuple]:
    """Compute the expected flags by checking every alignment of each benchmark item with each document."""
    min_matches_by_length = [
        OverlapTolerance().n_equal_words(length) for length in range(17)
    ]
    inverted_index = defaultdict(list)
    for item_index, (_, text) in enumerate(items):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_pos, word in enumerate(words if len(words) >= 6 else []):
            inverted_index[word].append(
                (item_index, min_matches_by_length[min(len(words), 16)], item_pos)
            )
    results = []
    for doc_id, text in rows:
        alignments = defaultdict(list)
        for doc_pos, word in enumerate(re.findall(r"[^\W_]+", (text or "").lower())):
            for item_index, min_matches, item_pos in inverted_index.get(word, ()):
                alignments[item_index, min_matches, doc_pos - item_pos].append(doc_pos)
        spans = (
            end - start
            for (_, min_matches, _), positions in alignments.items()
            for start, end in zip(positions, positions[min_matches - 1 :])
        )
        results.append((doc_id, any(span < 16 for span in spans)))
    return results


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_flags_exactly_the_overlaps_within_tolerance(
    spark, monkeypatch, configure, huge_benchmark
):
    if huge_benchmark:
        monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 2)
        monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    rows = make_edge_case_rows()
    for doc_id in range(100, 500):
        words = rng.choice(
            [
                QUESTION.split()[rng.randrange(20) :][: rng.randint(10, 20)],
                BRIEF.split(),
            ]
        )
        passage = replace_words(
            " ".join(words), *rng.sample(range(len(words)), rng.randint(0, 5))
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 7)} {passage} {generate_text(-doc_id, doc_id % 5)}",
            )
        )
    expected = brute_force_contamination(rows, BENCHMARK_ITEMS)
    assert 100 < sum(is_contaminated for _, is_contaminated in expected) < 300
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows, clashing=True), make_benchmark_df(spark)
    )
    assert to_multiset(flagged_df, "doc_id", "contaminated") == to_multiset(expected)


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    perturbed_text = replace_words(QUESTION, 6, 13, 20, 27).upper().replace(" ", ",\n“")
    fragments = [
        (2, " ".join(QUESTION.split()[:10])),
        (3, " ".join(QUESTION.split()[10:20])),
    ]
    docs_df = make_documents_df(
        spark, [(1, f"one two three {perturbed_text} four"), *fragments, (4, TINY)]
    ).coalesce(1)
    overlaps = dict(
        flag_contaminated(docs_df, make_benchmark_df(spark))
        .select("doc_id", "overlaps")
        .collect()
    )
    assert overlaps == {1: [(1, 3, 42)], 2: [], 3: [], 4: []}


def test_tolerance_is_stricter_for_short_items_and_rejects_lossy_masks():
    assert [
        OverlapTolerance().n_equal_words(length) for length in (6, 8, 9, 12, 16, 50)
    ] == [6, 8, 8, 10, 13, 13]
    with pytest.raises(ValueError, match="miss"):
        OverlapTolerance(masks=("111111",))


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    flagged_df = flag_contaminated(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert flagged_df.collect() == [(1, QUESTION, False, [])]


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = brute_force_contamination(
        rows, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert to_multiset(
        queries.benchmark_overlaps(spark, sample_dir), "doc_id", "contaminated"
    ) == to_multiset(expected)
