"""Tables maintained incrementally by streaming queries.

Sales may be corrected months later, so no watermark can safely evict state. State is therefore
persisted in tables rather than on the executors, and each micro-batch writes only its own rows
and results. Batches are pre-aggregated first, so that a large volume of duplicate rows cannot
overload a single task.

Every ``reduce`` function here must be commutative, associative and idempotent. This makes batches
safe to replay and gives exactly-once results across restarts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stockrisk.sources import files
from stockrisk.sources.versioned import DerivedTable, VersionedTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and the table that it maintains."""

    query: StreamingQuery
    table: VersionedTable | DerivedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_location``.

    The query triggers every ``interval`` or, if none is given, processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def reduce_stream(
    stream_df: DataFrame,
    root: str,
    keys: Sequence[str],
    partition: Column,
    reduce: Transform,
    interval: str | None = None,
) -> LiveTable:
    """Maintain a table under ``root`` with the per-key result of ``reduce`` over all rows received."""
    table = VersionedTable(
        stream_df.sparkSession, files.join(root, "current"), keys, partition, reduce
    )
    return LiveTable(
        _start_foreach_batch(stream_df, root, reduce, table.merge, interval), table
    )


def derive_from_stream(
    stream_df: DataFrame,
    root: str,
    keys: Sequence[str],
    partition: Column,
    reduce: Transform,
    derive: Transform,
    admit: Transform | None = None,
    interval: str | None = None,
) -> LiveTable:
    """Maintain a state table with ``reduce``, and compute the live table from it with ``derive``.

    Both operate per key, and only the keys in a batch are recomputed. If given, ``admit`` replaces
    ``reduce`` for incoming batches, to filter out rows that can never affect the result.
    """
    state_table = VersionedTable(
        stream_df.sparkSession, files.join(root, "ledger"), keys, partition, reduce
    )
    result_table = DerivedTable(
        stream_df.sparkSession, files.join(root, "current"), keys, partition
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        state_table.merge(batch_df)
        if result_table.version:
            result_table.replace(derive(state_table.lookup(batch_df)), revised=batch_df)
        else:
            result_table.replace(derive(state_table.read()))

    return LiveTable(
        _start_foreach_batch(stream_df, root, admit or reduce, upsert_batch, interval),
        result_table,
    )


def _start_foreach_batch(
    stream_df: DataFrame,
    root: str,
    prepare_batch: Transform,
    write_batch: Callable[[DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    def process_batch(raw_df: DataFrame, _batch_id: int) -> None:
        batch_df = prepare_batch(raw_df).persist()
        try:
            write_batch(batch_df)
        finally:
            batch_df.unpersist()

    return start(
        stream_df.writeStream.foreachBatch(process_batch),
        files.join(root, "progress"),
        interval,
    )
