"""Size-limited sampling of labelled texts for training small models."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length, xxhash64

from stockrisk.llm.documents import text_or_empty


def add_sampling_key(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns``, the sampling key ``lot`` (a hash of id and text) and the text size ``n_bytes``."""
    return docs.select(
        *columns, _sampling_key(), octet_length(text_or_empty()).alias("n_bytes")
    )


def fetch_examples(
    docs: DataFrame, ranked: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Collect ``text`` and ``label`` for the top rows of ``ranked``, a sorted result of :func:`add_sampling_key`.

    Texts are never truncated: any text that would push the total over ``max_bytes`` is skipped.
    Duplicate rows count once. Only the selected texts are sent to the driver.
    """
    labels, remaining_bytes = {}, max_bytes
    for row in ranked.limit(max_examples).collect():
        if row.lot not in labels and row.n_bytes <= remaining_bytes:
            labels[row.lot] = row.label
            remaining_bytes -= row.n_bytes
    sampled_keys = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(labels.keys(), pa.int64())})
    )
    texts = docs.select(_sampling_key(), text_or_empty().alias("text")).join(
        broadcast(sampled_keys), "lot"
    )
    examples = texts.distinct().toArrow().sort_by("lot")
    return pa.table(
        {
            "text": examples["text"],
            "label": [labels[key] for key in examples["lot"].to_pylist()],
        }
    )


def _sampling_key() -> Column:
    return xxhash64("doc_id", "text").alias("lot")
