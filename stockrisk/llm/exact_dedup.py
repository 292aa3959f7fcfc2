"""Exact deduplication of documents.

Documents are grouped by a 128-bit content hash, which avoids shuffling text. Only documents that
share a hash are read again for a byte comparison, so a hash collision never merges different
documents. Groups are aggregated and joined back, never collected, because one may hold most rows.
Aggregates are materialized first, since Spark only splits skewed keys in joins with their own shuffles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    unhex,
    xxhash64,
)

from stockrisk.llm.documents import (
    DOC_KEY,
    keep_representatives,
    key_columns,
    prepare_lookup,
    pack_row,
    text_bytes,
)
from stockrisk.sources.scratch import materialize_as_parquet


def text_without_whitespace() -> Column:
    """Return a ``content`` expression that ignores ASCII whitespace when comparing texts."""
    return regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]+", "")


def prefer_longest_text() -> Column:
    """Return a ``prefer`` expression that favours the text with the most code points."""
    return coalesce(length("text"), lit(0))


def find_duplicates(
    docs: DataFrame, content: Column | None = None, prefer: Column | None = None
) -> DataFrame:
    """Annotate each row with the representative of its duplicate group.

    Rows are duplicates if ``content``, an expression over ``text`` (the text itself by default), is
    byte-identical. The row with the highest numeric ``prefer`` value is kept, with ties broken by the
    smallest ``doc_id``; nulls sort last for both. Null and empty texts count as duplicates, and exactly
    one of several identical rows is kept.

    Returns all columns except ``text``, plus ``keep_id``, ``group_size`` and ``kept``.
    """
    metadata = docs.drop("text", "keep_id", "group_size", "kept")
    return _group_duplicates(docs, pack_row(metadata), content, prefer).select(
        "_row.*",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        col("chosen").alias("kept"),
    )


def drop_duplicates(
    docs: DataFrame, content: Column | None = None, prefer: Column | None = None
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` marks as kept, with all their original columns."""
    groups = _group_duplicates(docs, col("doc_id"), content, prefer)
    return keep_representatives(docs, groups.filter(col("group_size") > 1))


def content_hash(content: Column) -> Column:
    """Return the 128-bit hash used to find candidate duplicates."""
    return unhex(md5(content))


def _group_duplicates(
    docs: DataFrame, carried: Column, content: Column | None, prefer: Column | None
) -> DataFrame:
    """Return each row's key and ``carried`` column, with its group's representative (``keeper``) and size."""
    content = (
        text_bytes() if content is None else coalesce(content.cast("binary"), lit(b""))
    )
    doc_hashes = materialize_as_parquet(
        docs.select(
            *key_columns(), carried, content_hash(content).alias("hash"), _rank(prefer)
        )
    )

    duplicate_hashes = prepare_lookup(
        doc_hashes.groupBy("hash").count().filter(col("count") > 1)
    )
    candidates = doc_hashes.join(duplicate_hashes, "hash", "left_semi").groupBy(
        *DOC_KEY
    )
    candidates = prepare_lookup(
        candidates.agg(F.min("hash").alias("hash"), F.min("rank").alias("rank"))
    )
    members = docs.select(*key_columns(), "text").join(candidates, DOC_KEY)
    members = materialize_as_parquet(
        members.select(*DOC_KEY, "hash", "rank", content.alias("bytes"))
    )

    groups = members.groupBy("hash", "bytes").agg(
        F.min("rank").alias("keeper"), count("*").alias("n_rows")
    )
    assignments = (
        members.join(materialize_as_parquet(groups), ["hash", "bytes"])
        .select(*DOC_KEY, "keeper", "n_rows")
        .distinct()
    )
    representative = coalesce("keeper", "rank")
    return doc_hashes.join(assignments, DOC_KEY, "left").withColumns(
        {
            "keeper": representative,
            "group_size": coalesce("n_rows", lit(1)),
            "chosen": representative["serial"] == col("rank.serial"),
        }
    )


def _rank(prefer: Column | None) -> Column:
    """Build the sort key whose minimum identifies the row to keep in each group.

    ``serial`` breaks ties between identical rows. It is nondeterministic, so it must be materialized.
    """
    preference = lit(0) if prefer is None else prefer
    return struct(
        preference.isNull().alias("no_preference"),
        (-preference).alias("dislike"),
        col("doc_id").isNull().alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        monotonically_increasing_id().alias("serial"),
    ).alias("rank")
