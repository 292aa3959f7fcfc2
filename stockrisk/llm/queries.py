"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each ``*_SQL`` constant is the DuckDB equivalent of the preceding query; the tests compare their results.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, sha2, size

from stockrisk.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    language_model,
    near_dedup,
    packing,
    quality,
    repeats,
    sharding,
    tokens,
)
from stockrisk.llm.documents import limit_arrow_batch_size, text_bytes
from stockrisk.sources.layers import read_table
from stockrisk.sources.scratch import materialize_as_parquet

N_SHARDS = 40
RECORD_OVERHEAD = 16

QUALITY_THRESHOLD = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT_ID = 2
SEQUENCE_LENGTH = 4096


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing boilerplate such as menus, adverts and comments."""
    pages = html_text.extract_main_text(_read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and report removal statistics per document."""
    return repeats.remove_repeats(_read_texts(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards of near-equal byte size, keeping identical texts adjacent."""
    docs = sharding.add_size_and_group_key(
        _read_texts(spark, data_dir), RECORD_OVERHEAD
    )
    doc_metadata = materialize_as_parquet(
        docs.select(
            "doc_id", "size", "group_key", crc32(text_bytes()).alias("text_crc32")
        )
    )
    return sharding.assign_shards(doc_metadata, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity of at least 0.8 on five-word shingles, and assign component ids."""
    return near_dedup.link_near_duplicates(
        _read_texts(spark, data_dir), threshold=0.8, n_words=5
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier, holding out the labels of one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return quality.fit_quality_model(_read_texts(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with a classifier trained on labelled documents."""
    scored = quality.score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    )
    prediction = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        prediction.alias("predicted"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and select the one to keep from each group."""
    content = exact_dedup.text_without_whitespace()
    docs = _read_texts(spark, data_dir)
    docs = docs.select("doc_id", "text", sha2(content, 256).alias("text_sha256"))
    duplicates = exact_dedup.find_duplicates(
        docs, content, prefer=exact_dedup.prefer_longest_text()
    )
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_points,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW ranked AS (PARTITION BY content ORDER BY n_points DESC, doc_id)
"""


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a bigram model and a unigram baseline trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = language_model.fit_language_model(docs.filter(~held_out), order=2)
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, even with a few words replaced."""
    docs, benchmark = (
        _read_texts(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", size("overlaps").alias("n_items"), "overlaps"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main language of every document with a word tagger trained on two of three folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(1, of=3)
    tagged = language_id.identify_languages(
        docs, language_id.fit_language_tagger(docs.filter(~held_out))
    )
    return tagged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split their token ids into pieces no longer than one sequence.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokens.tokenize_into_pieces(
        docs, path, SEQUENCE_LENGTH, END_OF_TEXT_ID, by_word=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a 4,096-token training sequence and an offset within it."""
    pieces = token_pieces(_read_texts(spark, data_dir))
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(piece_metadata, SEQUENCE_LENGTH)


def _read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, data_dir, table_name)


def _in_fold(fold_index: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold_index`` among ``of`` folds. A null id belongs to no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold_index)
