"""Time-series features and labels (gold).

Offsets count rows, not days: date gaps widen the time span and duplicate dates each count as a row.
Use :func:`calendar_day_features` for offsets in calendar days.

The window operators add ``series_row``, a row's position in its series, or order by it if the
input already has that column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    dayofweek,
    desc,
    expr,
    lag,
    lead,
    month,
    posexplode,
    row_number,
    sequence,
    when,
)

from stockrisk.columns import (
    DATE,
    SERIES_KEYS,
    SERIES_DAY_KEYS,
    SERIES_ROW,
    get_scalar_columns,
    quoted,
)
from stockrisk.functions.dates import is_weekend
from stockrisk.operators.cleaning import (
    all_present,
    corrected_units,
    drop_incomplete,
    partition_by_series,
)
from stockrisk.operators.groups import (
    RANK,
    Groups,
    WindowColumns,
    add_window_columns,
    add_window_columns_by_position,
)
from stockrisk.operators.selection import deduplicate_by_precedence

LAGS = (1, 7)
AVERAGE_ROWS = 7
MOVING_AVERAGE = f"moving_avg_{AVERAGE_ROWS}"

# Label column stored alongside the features; null for the last row of a series.
NEXT_UNITS = "next_units"

# Series key columns, or precomputed Groups to avoid another counting pass.
Series = Sequence[str] | Groups


def add_lags(
    sales: DataFrame, offsets: Sequence[int] = LAGS, series: Series = SERIES_KEYS
) -> DataFrame:
    """Add ``lag_<k>``, the units ``k`` rows earlier; null at the start of a series."""
    if not offsets or min(offsets) < 1:
        raise ValueError("Lags must look at least one row back")
    return _apply_series_window(
        sales, series, lambda window: _lag_columns(window, offsets), before=max(offsets)
    )


def add_moving_average(
    sales: DataFrame, size: int = AVERAGE_ROWS, series: Series = SERIES_KEYS
) -> DataFrame:
    """Add ``moving_avg_<size>``, the mean units over the current row and up to ``size - 1`` preceding rows."""
    if size < 1:
        raise ValueError("A moving average needs at least one row")
    return _apply_series_window(
        sales,
        series,
        lambda window: _moving_average_columns(window, size),
        before=size - 1,
    )


def add_calendar(df: DataFrame) -> DataFrame:
    """Add ``day_of_week`` (1 is Sunday) and ``month``."""
    return df.withColumns(calendar_columns(col(DATE)))


def add_weekend_flag(df: DataFrame) -> DataFrame:
    """Add ``is_weekend``: 1 on Saturday and Sunday, otherwise 0."""
    return df.withColumn("is_weekend", is_weekend(col(DATE)))


def build_features(
    sales: DataFrame,
    series: Series = SERIES_KEYS,
    lags: Sequence[int] = LAGS,
    subset: list[str] | None = None,
) -> DataFrame:
    """Add lags, the moving average and calendar fields to cleaned sales, in one shuffle.

    Rows with a null or NaN in any column (or any of ``subset``) are dropped afterwards, so they
    still feed later lags. With the default lags, this also drops the first seven rows of every series.
    """
    if subset is None:
        # Filter null keys early: they form their own series and would all be dropped after the shuffle.
        sales = sales.filter(all_present(*_get_series_keys(series)))
    features = _apply_series_window(
        sales,
        series,
        lambda window: history_columns(window, lags),
        before=max(*lags, AVERAGE_ROWS - 1),
    )
    return drop_incomplete(add_calendar(features), subset)


def add_label(
    features: DataFrame, horizon: int = 1, series: Series = SERIES_KEYS
) -> DataFrame:
    """Add ``label``, the units ``horizon`` rows later, and drop rows where it is null."""
    if horizon < 1:
        raise ValueError(
            "The label must lie ahead: the moving average includes the current row"
        )
    return _add_lead_units(features, "label", horizon, series).filter(
        all_present("label")
    )


def build_gold_features(
    sales: DataFrame, lags: Sequence[int] = LAGS, nullable_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`build_features` plus ``NEXT_UNITS`` in one shuffle, allowing nulls in ``nullable_cols``.

    If no units are missing, every row after one with complete lags also has complete lags, so it is
    kept whenever its input columns are complete. The lags and ``NEXT_UNITS`` can then share one sort.
    An oversized series needs a second pass, since its next complete row may be any number of chunks ahead.
    """
    keyed_sales = sales.filter(all_present(*SERIES_KEYS))
    series = Groups.measure(keyed_sales, SERIES_KEYS)
    required_inputs = keyed_sales.drop(*nullable_cols)
    required_cols = [*required_inputs.columns, *(f"lag_{offset}" for offset in lags)]
    if (
        series.oversized is not None
        or keyed_sales.filter(_any_missing_sql(keyed_sales.select("units"))).count()
    ):
        return _add_lead_units(
            build_features(keyed_sales, series, lags, required_cols),
            NEXT_UNITS,
            1,
            series,
        )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        next_units = expr(
            f"lead(if({_any_missing_sql(required_inputs)}, NULL, units)) IGNORE NULLS"
        ).over(window)
        calendar = calendar_columns(col(DATE))
        return {
            **history_columns(window, lags),
            **calendar,
            NEXT_UNITS: next_units.cast("double"),
        }

    return drop_incomplete(
        _apply_series_window(keyed_sales, series, build_columns), required_cols
    )


def get_labelled_rows(gold: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_gold_features` with a non-null ``NEXT_UNITS``, renamed to ``label``."""
    return (
        gold.filter(all_present(NEXT_UNITS))
        .withColumn("label", col(NEXT_UNITS))
        .drop(NEXT_UNITS)
    )


def get_series_end_rows(gold: DataFrame) -> DataFrame:
    """Return the last row of each series from :func:`build_gold_features`.

    Filters on ``NEXT_UNITS`` when the column exists, avoiding the sort in :func:`get_last_rows`.
    """
    return (
        gold.filter(col(NEXT_UNITS).isNull())
        if NEXT_UNITS in gold.columns
        else get_last_rows(gold)
    )


def labelled_features(sales: DataFrame) -> DataFrame:
    """Build features and next-row labels from cleaned sales."""
    return get_labelled_rows(build_gold_features(sales))


def get_last_rows(features: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the feature row with the highest ``series_row`` for each value of ``keys``."""
    return deduplicate_by_precedence(features, keys, [SERIES_ROW])


def calendar_day_features(sales: DataFrame) -> DataFrame:
    """Compute lags and the moving average over calendar days, with corrections applied.

    Missing days between a series' first and last dates are filled with 0 units and flagged ``is_filled``.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy(DATE)
    fill_end_date = coalesce(date_sub(lead(DATE).over(window), 1), col(DATE))
    calendar_days = (
        corrected_units(partition_by_series(sales))
        .select(*SERIES_KEYS, "units", sequence(DATE, fill_end_date).alias("_days"))
        .select(*SERIES_KEYS, "units", posexplode("_days").alias("_offset", DATE))
    )
    is_filled = col("_offset") > 0
    filled_sales = calendar_days.select(
        *SERIES_DAY_KEYS,
        when(is_filled, 0).otherwise(col("units")).alias("units"),
        is_filled.alias("is_filled"),
    )
    history_cols = history_columns(window)
    has_full_week = row_number().over(window) >= AVERAGE_ROWS
    return filled_sales.withColumns(
        {
            **history_cols,
            MOVING_AVERAGE: when(has_full_week, history_cols[MOVING_AVERAGE]),
        }
    )


def recent_days(sales: DataFrame) -> DataFrame:
    """Return corrected units for the most recent dates needed to compute each series' latest features."""
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(desc(DATE))
    )
    recent_sales = (
        corrected_units(sales)
        .withColumn("_age", recency_rank)
        .filter(col("_age") <= max(LAGS) + 1)
    )
    return recent_sales.drop("_age")


def newest_features(days: DataFrame) -> DataFrame:
    """Compute features for each series' latest date. Expects one row per series and date."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy(DATE)
    features = days.select(*SERIES_KEYS, DATE, "units").withColumns(
        {**history_columns(window), "_next": lead(DATE).over(window)}
    )
    return add_calendar(
        drop_incomplete(features.filter(col("_next").isNull()).drop("_next"))
    )


def calendar_columns(date_col: Column) -> dict[str, Column]:
    """Return the calendar feature expressions for a date column, keyed by name."""
    return {"day_of_week": dayofweek(date_col), "month": month(date_col)}


def history_columns(
    window: WindowSpec, lags: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Return the lag and moving-average expressions over an ordered series window."""
    return {
        **_lag_columns(window, lags),
        **_moving_average_columns(window, AVERAGE_ROWS),
    }


def _lag_columns(window: WindowSpec, offsets: Sequence[int]) -> dict[str, Column]:
    return {f"lag_{offset}": lag("units", offset).over(window) for offset in offsets}


def _moving_average_columns(window: WindowSpec, size: int) -> dict[str, Column]:
    return {f"moving_avg_{size}": avg("units").over(window.rowsBetween(1 - size, 0))}


def _add_lead_units(
    df: DataFrame, output_col: str, horizon: int, series: Series
) -> DataFrame:
    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {output_col: lead("units", horizon).over(window).cast("double")}

    return _apply_series_window(df, series, build_columns, after=horizon)


def _any_missing_sql(df: DataFrame) -> str:
    """Build a SQL predicate matching rows with a null or NaN; ``lead`` supports IGNORE NULLS only in SQL."""
    null_checks = [f"{quoted(name)} IS NULL" for name in df.columns]
    nan_checks = [
        f"isnan({quoted(name)})"
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    ]
    return " OR ".join([*null_checks, *nan_checks]) or "false"


def _get_series_keys(series: Series) -> Sequence[str]:
    return series.keys if isinstance(series, Groups) else series


def _apply_series_window(
    df: DataFrame,
    series: Series,
    build_columns: WindowColumns,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    groups = series if isinstance(series, Groups) else Groups.measure(df, series)
    if SERIES_ROW in df.columns:
        return add_window_columns_by_position(
            df, groups, SERIES_ROW, build_columns, before, after
        )
    ranked = add_window_columns(
        df, groups, _series_order(df, groups.keys), build_columns, before, after
    )
    return ranked.withColumnRenamed(RANK, SERIES_ROW)


def _series_order(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return a deterministic sort order: date, ingestion time, then the remaining non-key scalar columns."""
    time_cols = [name for name in (DATE, "ingested_at") if name in df.columns]
    tiebreaker_cols = [
        name for name in get_scalar_columns(df) if name not in (*keys, *time_cols)
    ]
    return [quoted(name) for name in (*time_cols, *tiebreaker_cols)]
