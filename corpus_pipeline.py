"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Filtering stages return a subset of ``docs`` and preserve all input
columns, regardless of name. Null text is treated as empty, null ids are valid but rank last when
breaking ties, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from stockrisk.llm import decontamination, exact_dedup, near_dedup, packing, quality
from stockrisk.llm.documents import limit_arrow_batch_size
from stockrisk.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_LENGTH,
    quality_model,
    token_pieces,
)
from stockrisk.sources.layers import read_table
from stockrisk.sources.scratch import materialize_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return quality.drop_low_quality(
        docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_duplicates(
        docs, exact_dedup.text_without_whitespace(), exact_dedup.prefer_longest_text()
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at a shingle similarity threshold of 0.8 and keep the smallest id per cluster."""
    limit_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs, threshold=0.8, n_words=5)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, checksum and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    packed_df = packing.pack_pieces(token_pieces(docs), SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack the documents, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
