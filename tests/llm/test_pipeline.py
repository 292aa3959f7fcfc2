from pathlib import Path

import pytest

import corpus_pipeline
from stockrisk.sources.layers import read_table
from tests.llm.corpus import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    replace_words,
)

STAGES = dict(corpus_pipeline.STAGES)


def collect_doc_ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_drops_injected_bad_documents_and_packs_clean_originals(
    spark, sample_dir, tmp_path
):
    # The smallest dataset has too few low-quality labels to learn every type of defect.
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_df = (
        tables["documents"]
        .join(tables["labels"].filter("quality = 1"), "doc_id")
        .orderBy("doc_id")
    )
    # Build synthetic texts from every seventh word of the high-quality documents, then derive bad variants.
    words = " ".join(row.text for row in high_quality_df.collect()).split()
    clean_texts = [" ".join(words[start::7][:400]) for start in range(6)]
    contaminated = f"{clean_texts[4]} {tables['benchmark'].first().text}"
    low_quality = clean_texts[5].upper().replace(" ", "!! ")
    bad_texts = [
        clean_texts[0],
        replace_words(clean_texts[1], 100, 300),
        contaminated,
        low_quality,
    ]
    injected_df = make_documents_df(
        spark, list(enumerate(clean_texts[:4] + bad_texts, start=10_000))
    )
    tables["documents"] = tables["documents"].unionByName(
        injected_df, allowMissingColumns=True
    )
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    packed_ids = collect_doc_ids(corpus_pipeline.run(spark, str(tmp_path)))
    assert packed_ids & collect_doc_ids(injected_df) == {10_000, 10_001, 10_002, 10_003}
    assert not packed_ids & collect_doc_ids(tables["labels"].filter("quality = 0"))
    assert len(packed_ids) > 0.6 * tables["documents"].count()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("exact_dedup", [0, 1, 7, 8, 9, 18, 23, 25]),
        ("ngram_jaccard_join", [1, 2, 3, 4, 12, 18, 22, 23]),
        ("benchmark_decontamination", []),
    ],
)
def test_filters_keep_expected_edge_case_rows_and_preserve_columns(
    spark, sample_dir, name, dropped
):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    filtered_df = STAGES[name](spark, docs_df, sample_dir)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "*") == to_multiset(
        row for i, row in enumerate(docs_df.collect()) if i not in dropped
    )


def test_quality_and_packing_stages_handle_edge_case_rows(spark, sample_dir):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clashing=True)
    filtered_df = STAGES["quality_classifier"](spark, docs_df, sample_dir)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df, "*") <= to_multiset(
        docs_df.filter("doc_id IS DISTINCT FROM 15"), "*"
    )
    first_chunks_df = STAGES["packing"](spark, docs_df, sample_dir).filter("start = 0")
    assert to_multiset(first_chunks_df, "doc_id") == to_multiset(docs_df, "doc_id")


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_produces_empty_output(spark, sample_dir, name):
    assert STAGES[name](spark, make_documents_df(spark, []), sample_dir).count() == 0
