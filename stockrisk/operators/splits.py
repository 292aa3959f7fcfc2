"""Temporal train/test splits of labelled rows, so that training dates never leak into the test set."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stockrisk.columns import DATE
from stockrisk.operators.cleaning import all_present
from stockrisk.operators.groups import RANK, SIZE, Groups, rank_rows, weighted_count
from stockrisk.sources.scratch import materialize_as_parquet

TRAIN_FRACTION = 0.8


def compute_daily_split(
    rows: DataFrame, fraction: float, *measures: Column, weight: str | None = None
) -> DataFrame:
    """Return one row per date with ``n_rows``, the training flag ``trains`` and the aggregated ``measures``.

    The training set ends on the first date whose cumulative count reaches ``fraction`` of the dated
    rows. Only the small daily aggregate is sorted. ``weight`` names an optional frequency weight column.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The training fraction must be above 0 and at most 1")
    daily_counts = (
        rows.filter(all_present(DATE))
        .groupBy(DATE)
        .agg(weighted_count(weight).alias("n_rows"), *measures)
    )
    is_train = col(RANK) - col("n_rows") < col(SIZE) * lit(Decimal(str(fraction)))
    return (
        rank_rows(daily_counts, Groups(()), [DATE], weight="n_rows")
        .withColumn("trains", is_train)
        .drop(RANK, SIZE)
    )


def date_cutoff(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Return one row with the first date whose cumulative count reaches ``fraction`` of the dated rows.

    ``n_train`` and ``n_test`` are the row counts of the two splits. For empty input, the date is null
    and the counts are 0.
    """

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n_rows"))), lit(0))

    return compute_daily_split(rows, fraction).agg(
        F.max(when(col("trains"), col(DATE))).alias("cutoff_date"),
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(col("trains")).alias("n_train"),
        count_rows_where(~col("trains")).alias("n_test"),
    )


def temporal_split(rows: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``cutoff_date`` and ``split``: ``train`` on or before that date, ``test`` after it.

    Finding the cutoff requires a full scan, so the input is materialized to avoid computing it twice.
    """
    materialized = materialize_as_parquet(rows)
    cutoff = lit(date_cutoff(materialized, fraction).first().cutoff_date).cast("date")
    split_label = when(col(DATE) <= cutoff, "train").otherwise("test")
    return materialized.withColumns({"cutoff_date": cutoff, "split": split_label})
