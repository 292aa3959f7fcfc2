"""Tests for lags, moving averages, calendar features, labels and the date-based train/test split."""

from math import nan

import pytest
from pyspark.sql.functions import lit

from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.features import (
    add_label,
    add_lags,
    add_moving_average,
    build_features,
    build_gold_features,
    labelled_features,
)
from stockrisk.operators.splits import date_cutoff
from stockrisk.sources.layers import read_table
from tests.comparison import assert_same_rows, values
from tests.made_up import day, make_df, make_sale, table

# Ten days of sales with units 2, 4, ... 20. The eighth day is a Friday.
INCREASING_SALES = [make_sale(offset, 2 * offset + 2) for offset in range(10)]


def silver(spark, rows):
    return clean_sales(table(spark, "daily_sales", rows))


def test_features_start_on_eighth_row(spark, any_group_size):
    features = build_features(silver(spark, INCREASING_SALES))
    assert values(
        features, "sale_date", "lag_1", "lag_7", "moving_avg_7", "day_of_week", "month"
    ) == [
        (day(7), 14, 2, 10.0, 6, 11),
        (day(8), 16, 4, 12.0, 7, 11),
        (day(9), 18, 6, 14.0, 1, 11),
    ]


def test_features_are_computed_per_series_and_short_series_are_dropped(spark):
    other_series = [make_sale(offset, 900, "s1") for offset in range(9)]
    short_series = [make_sale(offset, 5, product="P2") for offset in range(7)]
    labelled = add_label(
        build_features(
            silver(spark, [*other_series, *reversed(INCREASING_SALES), *short_series])
        )
    )
    assert values(labelled, "store_id", "lag_7", "label") == [
        ("S1", 2, 18.0),
        ("S1", 4, 20.0),
        ("s1", 900, 900.0),
    ]


def test_lag_offsets_count_rows_not_calendar_days(spark):
    features = build_features(
        silver(spark, INCREASING_SALES[:4] + INCREASING_SALES[5:])
    )
    assert values(features, "sale_date", "lag_7") == [(day(8), 2), (day(9), 4)]


def test_incomplete_rows_are_used_for_lags_but_not_labels(spark, any_group_size):
    sales = silver(
        spark,
        [*INCREASING_SALES[:8], make_sale(8, 18, revenue=None), INCREASING_SALES[9]],
    )
    features = build_features(sales)
    assert values(features, "sale_date", "lag_1") == [(day(7), 14), (day(9), 18)]
    assert values(add_label(features), "label") == [20.0]


def test_lags_and_next_units_share_single_sort(spark, odd_dir, capsys):
    sales = clean_sales(read_table(spark, odd_dir, "daily_sales"))
    gold = build_gold_features(sales)
    features = build_features(sales)
    assert gold.columns == [*features.columns, "next_units"]
    assert_same_rows(gold.drop("next_units"), features)
    assert_same_rows(labelled_features(sales), add_label(features))
    gold.explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_next_units_skips_incomplete_rows(spark, any_group_size):
    incomplete = [
        make_sale(8, 18, revenue=None),
        make_sale(9, 20, unit_price=nan),
        make_sale(11, 24, on_promo=None),
    ]
    gold = build_gold_features(
        silver(spark, [*INCREASING_SALES[:8], *incomplete, make_sale(10, 22)])
    )
    assert values(gold, "units", "next_units") == [(16, 22.0), (22, None)]


def test_next_units_skips_rows_with_null_lag(spark):
    sales = silver(spark, INCREASING_SALES[:5]).replace(6, None, subset=["units"])
    assert values(build_gold_features(sales, lags=[1]), "units", "next_units") == [
        (4, 10.0),
        (10, None),
    ]


def test_null_check_applies_only_to_subset_columns(spark):
    sales = silver(spark, INCREASING_SALES).withColumn(
        "tags", lit(None).cast("map<string, string>")
    )
    assert build_features(sales).count() == 0
    assert values(build_features(sales, subset=["lag_7"]), "units") == [16, 18, 20]


def test_labels_span_gaps_in_row_numbers(spark, any_group_size):
    rows = [
        ("S1", "P1", row_number, row_number) for row_number in (1, 2, 20, 21, 22, 50)
    ]
    features = make_df(
        spark, "store_id string, product_id string, series_row bigint, units int", rows
    )
    labelled = add_label(features, horizon=2)
    assert values(labelled, "units", "label") == [(1, 20), (2, 21), (20, 22), (21, 50)]


def test_features_are_independent_of_input_order(spark, odd_dir):
    sales = clean_sales(read_table(spark, odd_dir, "daily_sales"))
    assert_same_rows(build_features(sales.repartition(5)), build_features(sales))


@pytest.mark.parametrize(
    ("operator", "argument"),
    [(add_lags, [0]), (add_moving_average, 0), (add_label, 0), (date_cutoff, 0)],
)
def test_rejects_invalid_arguments(spark, operator, argument):
    with pytest.raises(ValueError):
        operator(silver(spark, INCREASING_SALES), argument)


@pytest.mark.parametrize(
    ("fraction", "n_train"), [(0.3, 3), (0.7, 7), (0.71, 8), (1, 10)]
)
def test_cutoff_is_first_date_reaching_train_fraction(spark, fraction, n_train):
    cutoff = date_cutoff(silver(spark, INCREASING_SALES), fraction).first()
    assert tuple(cutoff) == (day(n_train - 1), 10, n_train, 10 - n_train)
