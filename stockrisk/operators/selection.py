"""Row selection: deduplication by key and top-N previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, struct

from stockrisk.columns import quoted


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values per key; nulls sort lowest and NaN highest.

    The remaining columns break ties, so the result is independent of input order. Partial
    aggregation reduces the data before the shuffle, even for heavily skewed keys.
    """
    tiebreak_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    row_struct = struct(*map(quoted, (*precedence, *tiebreak_columns)))
    deduplicated = df.groupBy(*keys).agg(F.max(row_struct).alias("_winner"))
    return deduplicated.select(*keys, "_winner.*").select(*map(quoted, df.columns))


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a one-based ``position`` column.

    Each task keeps only its own top ``n`` rows, which avoids a global sort.
    """
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
