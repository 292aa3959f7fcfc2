from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from stockrisk.llm import exact_dedup, queries
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows


@pytest.mark.parametrize("colliding", [False, True])
def test_groups_edge_case_rows_by_exact_content_despite_hash_collisions(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(exact_dedup, "content_hash", lambda content: lit(b"same"))
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        ids_by_text[text or ""].append(doc_id)
    expected = [
        (member_id, ids[0], len(ids), rank == 0, "own")
        for ids in ids_by_text.values()
        for rank, member_id in enumerate(ids)
    ]
    duplicates_df = exact_dedup.find_duplicates(
        make_documents_df(spark, make_edge_case_rows(), clashing=True)
    )
    assert to_multiset(
        duplicates_df, "doc_id", "keep_id", "group_size", "kept", "hash"
    ) == to_multiset(expected)


def test_keeps_longest_text_and_breaks_ties_by_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "a b"), (5, None), (6, " ")]
    dedup_args = (
        exact_dedup.text_without_whitespace(),
        exact_dedup.prefer_longest_text(),
    )
    duplicates_df = exact_dedup.find_duplicates(
        make_documents_df(spark, rows), *dedup_args
    )
    assert to_multiset(duplicates_df, "doc_id", "keep_id") == to_multiset(
        [(1, 2), (2, 2), (3, 2), (4, 4), (5, 6), (6, 6)]
    )


def test_handles_empty_input(spark):
    assert exact_dedup.find_duplicates(make_documents_df(spark, [])).count() == 0


def test_matches_reference_sql_on_sample_documents(spark, sample_dir):
    assert_same_rows(
        queries.exact_copies(spark, sample_dir),
        run_sql(queries.EXACT_COPIES_SQL, sample_dir),
    )
