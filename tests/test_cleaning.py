"""Tests for silver cleaning rules and for parsing dates, numbers and CSV fields from partly malformed text."""

import csv
import random
from datetime import date
from itertools import combinations, product
from math import nan

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, ltrim, substring, when

from stockrisk.functions import dates
from stockrisk.functions.numbers import parse_number
from stockrisk.operators.cleaning import (
    clean_sales,
    corrected_units,
    drop_incomplete,
    filter_keyed_sales,
    union_batches,
)
from tests.comparison import assert_same_rows, values
from tests.made_up import INVALID_DATES, day, make_df, day_timestamp, make_sale, table


def run_clean_sales(spark, *rows, strict=False):
    return clean_sales(table(spark, "daily_sales", list(rows)), strict)


def test_keeps_zero_units_and_drops_negative_or_null_units(spark):
    silver = run_clean_sales(
        spark,
        make_sale(0, 5),
        make_sale(1, 0),
        make_sale(2, -3),
        make_sale(3, None),
        make_sale(0, 5),
    )
    assert values(silver, "sale_date", "units") == [
        (day(0), 5),
        (day(0), 5),
        (day(1), 0),
    ]


def test_fills_only_null_categories(spark):
    silver = run_clean_sales(
        spark, *(make_sale(0, 1, category=text) for text in (None, "", " ", "Toys"))
    )
    assert values(silver, "category") == ["", " ", "Sin Categoria", "Toys"]


def test_date_parsing_ignores_surrounding_spaces_and_time(spark):
    date_strings = [
        "2024-02-29",
        " 2024-02-29 ",
        "2024-02-29 23:59:59",
        "2024-02-29T00:30+13:00",
    ]
    silver = run_clean_sales(
        spark, *(make_sale(0, 1, sale_date=text) for text in date_strings), strict=True
    )
    assert values(silver, "sale_date") == [date(2024, 2, 29)] * len(date_strings)


def test_invalid_dates_become_null_without_dropping_rows(spark):
    silver = run_clean_sales(
        spark, *(make_sale(0, 1, sale_date=text) for text in INVALID_DATES)
    )
    assert values(silver, "sale_date") == [None] * len(INVALID_DATES)


def test_iso_dates_are_parsed_without_regex(spark, monkeypatch):
    monkeypatch.setattr(dates, "_READABLE_DATE", "matches no date")
    assert values(run_clean_sales(spark, make_sale(0, 1)), "sale_date") == [day(0)]


def test_fast_path_matches_regex_on_mutated_iso_dates(spark):
    mutated_dates = {
        iso_date[:i] + first + iso_date[i + 1 : j] + second + iso_date[j + 1 :]
        for iso_date in ("2024-02-19", "0001-01-01", "9999-12-31")
        for i, j in combinations(range(10), 2)
        for first, second in product(["", *"019-+ T\t\0:/é"], repeat=2)
    }
    text = col("text")
    regex_parsed = when(
        text.rlike(dates._READABLE_DATE), substring(ltrim(text), 1, 10).try_cast("date")
    )
    df = make_df(
        spark, "text string", [(date_string,) for date_string in mutated_dates]
    )
    assert (
        values(df.filter(~dates.try_parse_date(text).eqNullSafe(regex_parsed)), "text")
        == []
    )


def test_date_filters_do_not_repeat_parsing(spark, odd_dir, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 5)
    sales = filter_keyed_sales(spark.read.parquet(f"{odd_dir}/daily_sales.parquet"))
    sales.filter(col("sale_date").between(day(0), day(9))).explain()
    assert capsys.readouterr().out.count("RLIKE") == 1


def test_strict_mode_reports_malformed_date_but_accepts_null(spark):
    assert values(
        run_clean_sales(spark, make_sale(0, 1, sale_date=None), strict=True),
        "sale_date",
    ) == [None]
    with pytest.raises(SparkRuntimeException, match="2024-02-30"):
        run_clean_sales(
            spark, make_sale(0, 1, sale_date="2024-02-30"), strict=True
        ).collect()


def test_cleaning_is_idempotent_and_preserves_extra_columns(spark):
    cleaned = run_clean_sales(
        spark,
        make_sale(0, 1, category=None),
        make_sale(1, 2, sale_date="?", revenue=nan),
    )
    with_extra_column = cleaned.withColumn("till.note", lit(["checked"]))
    assert clean_sales(with_extra_column).columns == with_extra_column.columns
    assert_same_rows(clean_sales(cleaned), cleaned)


def test_drop_incomplete_removes_rows_with_null_or_nan_in_subset(spark):
    df = make_df(
        spark,
        "id int, `a.b` double, c string",
        [(1, 1.0, ""), (2, nan, "x"), (3, 1.0, None)],
    )
    assert values(drop_incomplete(df), "id") == [1]
    assert values(drop_incomplete(df, ["a.b"]), "id") == [1, 3]


def test_corrected_units_uses_latest_ingestion_and_breaks_ties_by_max_units(spark):
    corrections = [
        make_sale(0, units, ingested_at=day_timestamp(5)) for units in (3, 4, -1)
    ]
    sales = table(
        spark,
        "daily_sales",
        [make_sale(0, 90), *corrections, make_sale(0, 7, store=None)],
    )
    assert values(corrected_units(sales), "units") == [4]


def test_union_requires_at_least_one_batch():
    with pytest.raises(ValueError, match="At least one batch"):
        union_batches()


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "3.5", "+3", " 3", "", "3\n"],
        ),
        (
            "double",
            {"-3": -3.0, "12.50": 12.5},
            ["8,73", "$9.50", "1e3", "NaN", ".5", "5.", "1d"],
        ),
    ],
)
def test_parses_only_plain_numbers(spark, kind, readable, unreadable):
    df = make_df(spark, "text string", [(text,) for text in (*readable, *unreadable)])
    parsed = dict(df.select("text", parse_number(col("text"), kind)).collect())
    assert parsed == readable | dict.fromkeys(unreadable)
