import hashlib
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockrisk.llm import queries, repeats
from stockrisk.llm.suffix_array import SuffixArray
from stockrisk.sources.layers import read_table
from tests.llm.corpus import (
    Rows,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

PASSAGES = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=40).map(bytes)


def brute_force_repeats(rows: Rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        spans = tuple(
            (match.start(), len(match[0])) for match in re.finditer(b"\1+", repeat_mask)
        )
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows: Rows, window: int) -> None:
    deduplicated_rows = repeats.remove_repeats(
        make_documents_df(spark, rows, clashing=True), window
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in deduplicated_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_repeats(rows, window))


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(PASSAGES, min_size=1), st.integers(1, 12))
def test_suffix_array_order_and_common_prefix_lengths(passages, depth):
    suffix_array = SuffixArray(passages, depth)
    prefix_by_position = {
        offset + start: passage[start : start + depth]
        for offset, passage in zip(suffix_array.offsets, passages)
        for start in range(len(passage) - depth + 1)
    }
    assert sorted(suffix_array.positions) == sorted(prefix_by_position)
    prefixes = [prefix_by_position[position] for position in suffix_array.positions]
    assert prefixes == sorted(prefixes)
    assert suffix_array.common_prefixes()[1:].tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@pytest.mark.parametrize("window", [200, 5])
def test_handles_edge_case_rows(spark, window):
    assert_matches_brute_force(spark, make_edge_case_rows(), window)


def test_repeat_requires_full_window_within_one_document(spark):
    full_window = generate_text(1, 100)[:200]
    partial_window = generate_text(2, 100)[:199]
    split_passage_rows = [
        (5, generate_text(3, 100)[:150]),
        (6, generate_text(3, 100)[150:300]),
        (7, generate_text(3, 100)[:300]),
    ]
    rows = [
        (1, f"1{full_window}2"),
        (2, f"3{full_window}4"),
        (3, f"5{partial_window}6"),
        (4, f"7{partial_window}8"),
        *split_passage_rows,
    ]
    retained_bytes = dict(
        repeats.remove_repeats(make_documents_df(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert retained_bytes == {1: b"12", 2: b"34"} | {
        doc_id: text.encode() for doc_id, text in rows[2:]
    }


def test_finds_all_repeats_when_buckets_span_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 300)
    line = generate_text(1, 28)
    passage = generate_text(2, 70)
    rows = [
        (
            n,
            f"{generate_text(n // 2, 12)} {line} {generate_text(n, 40)} {passage * (n % 3)}",
        )
        for n in range(10, 130)
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_merges_repeats_within_and_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 5_000)
    pages = [generate_text(n, 300) for n in range(12)]
    texts = [text for page in pages for text in (page, page, page[:700], page[:900])]
    assert_matches_brute_force(spark, list(enumerate(texts)), 200)


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).count() == 0


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 200)
    ]
    assert to_multiset(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == to_multiset(expected)
