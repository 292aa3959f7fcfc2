import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from stockrisk.llm import near_dedup, queries
from stockrisk.llm.components import connected_components
from stockrisk.llm.set_relations import JaccardBounds, OverlapIndex, probe_lists
from stockrisk.sources.layers import read_table
from tests.llm.corpus import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_words,
    words_of,
)


def brute_force_near_duplicates(
    rows: Rows, threshold: Fraction = Fraction(4, 5), n_words: int = 5
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + n_words])
            for start in range(max(len(words) - n_words + 1, 1))
            if words
        }
        for words in (words_of(text) for _, text in rows)
    ]
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_doc_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows), map(len, shingle_sets), min_doc_ids, n_links
        )
    )


def test_handles_edge_cases_threshold_boundary_chains_and_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_TEAM", 3_000)
    words = [f"w{n}" for n in range(600)]
    base_text = generate_text(20, 130)
    rng = random.Random(1)
    boundary_texts = [
        " ".join(words[400:504]),
        " ".join(words[400:484]),
        " ".join(words[421:504]),
    ]
    chain_texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    cluster_texts = [
        replace_words(base_text, *rng.sample(range(130), rng.randint(0, 3)))
        for _ in range(150)
    ]
    superset_texts = [
        f"{base_text} {generate_text(100 + n, rng.randint(10, 60))}" for n in range(40)
    ]
    texts = boundary_texts + chain_texts + cluster_texts + superset_texts
    rows = make_edge_case_rows() + list(
        zip(rng.sample(range(100, 1_000), len(texts)), texts)
    )
    linked_df = near_dedup.link_near_duplicates(
        make_documents_df(spark, rows, clashing=True)
    )
    assert to_multiset(linked_df, "*") == to_multiset(brute_force_near_duplicates(rows))


def test_custom_threshold_on_heavily_overlapping_sets(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.choices("abcdefghijklmnopqrstuv", k=rng.randint(1, 14))))
        for n in range(200)
    ]
    linked_df = near_dedup.link_near_duplicates(
        make_documents_df(spark, rows), threshold=0.65, n_words=1
    )
    assert to_multiset(linked_df, "*") == to_multiset(
        brute_force_near_duplicates(rows, Fraction(13, 20), 1)
    )


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(queries.near_copies(spark, sample_dir), "*") == to_multiset(
        brute_force_near_duplicates(rows)
    )


def test_connected_components_on_path_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(200, n) for n in range(100, 110)]
        + [(300, 300)]
    )
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {frozenset(range(13)), frozenset([200, *range(100, 110)])}


def test_block_skipping_matches_all_pairs_comparison():
    rng = random.Random(3)
    bounds = JaccardBounds(Fraction(4, 5))
    entries = sorted(
        (rng.randrange(3), rng.randint(40, 70), rng.randrange(16)) for _ in range(120)
    )

    def is_candidate(left: tuple, right: tuple) -> bool:
        min_overlap = bounds.overlap(left[1], right[1])
        return (
            left[0] == right[0]
            and min_overlap <= left[1]
            and left[2] < bounds.reach(left[1], min_overlap)
        )

    actual = [
        pair
        for pairs in probe_lists(*np.array(entries).T, bounds)
        for pair in zip(*pairs)
    ]
    pairs = product(enumerate(entries), repeat=2)
    assert actual == [
        (i, j) for (i, a), (j, b) in pairs if is_candidate(a, b) and is_candidate(b, a)
    ]


def test_overlaps_of_similar_sets_are_computed_incrementally(monkeypatch):
    token_sets = [np.arange(start, start + 100) for start in (0, 2, 5, 500, 501)]
    index, probe_sizes = OverlapIndex(token_sets), []
    original_count = index.count
    monkeypatch.setattr(
        index,
        "count",
        lambda tokens: probe_sizes.append(len(tokens)) or original_count(tokens),
    )
    overlaps = [counts.tolist() for counts in index.overlaps(token_sets)]
    assert overlaps == [
        [len(np.intersect1d(left, right)) for right in token_sets]
        for left in token_sets
    ]
    assert probe_sizes == [100, 2, 2, 5, 5, 100, 1, 1]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_dedup.link_near_duplicates(make_documents_df(spark, []), threshold=0)
