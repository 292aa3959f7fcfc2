"""Tests for skew handling: oversized groups are split across tasks and match plain window results."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import array, col, spark_partition_id

from stockrisk.operators import groups
from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.features import build_features, labelled_features
from stockrisk.operators.groups import (
    GROUP_LIMIT_CONF,
    RANK,
    SIZE,
    Groups,
    percentile_of_ranked,
    rank_rows,
)
from tests.comparison import values
from tests.made_up import make_df, make_sale, table

RNG = random.Random(5)
VALUES_BY_GROUP = {
    key: sorted(RNG.randrange(30) for _ in range(size))
    for key, size in {None: 25, "hot": 200, "pair": 2, "single": 1}.items()
}


@pytest.fixture
def rows(spark):
    pairs = [
        (key, value)
        for key, group_values in VALUES_BY_GROUP.items()
        for value in group_values
    ]
    return make_df(spark, "key string, value int", RNG.sample(pairs, len(pairs)))


def expected_ranks():
    return [
        (key, rank, value, len(group_values))
        for key, group_values in VALUES_BY_GROUP.items()
        for rank, value in enumerate(group_values, start=1)
    ]


def test_measure_detects_oversized_groups(rows, configure):
    assert Groups.measure(rows, ["key"]).oversized is None
    configure(GROUP_LIMIT_CONF, 24)
    stats = Groups.measure(rows, ["key"])
    assert (stats.n_rows, stats.n_oversized, stats.n_oversized_rows) == (228, 2, 225)


def test_ranks_are_consecutive_within_each_group(rows, any_group_size):
    ranked = rank_rows(rows, Groups.measure(rows, ["key"]), ["value"])
    assert values(ranked, "key", RANK, "value", SIZE) == expected_ranks()


def test_ranks_are_correct_with_broadcast_disabled(rows, configure, monkeypatch):
    configure(GROUP_LIMIT_CONF, 3)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    ranked = rank_rows(rows, Groups.measure(rows, ["key"]), ["value"])
    assert values(ranked, "key", RANK, "value", SIZE) == expected_ranks()


def test_weighted_rank_equals_cumulative_weight(rows, any_group_size):
    counts = rows.filter("key = 'hot'").groupBy("key", "value").count()
    ranked = rank_rows(
        counts, Groups.measure(counts, ["key"]), ["value"], weight="count"
    )
    distinct_values, weights = np.unique(VALUES_BY_GROUP["hot"], return_counts=True)
    assert values(ranked, "value", RANK) == list(
        zip(distinct_values, accumulate(weights))
    )


@pytest.mark.parametrize(
    ("interpolate", "method"), [(False, "inverted_cdf"), (True, "linear")]
)
def test_percentiles_are_exact(rows, interpolate, method):
    percents = [1, 50, 95, 100]
    percentiles = array(
        *(
            percentile_of_ranked(col("value"), percent, interpolate)
            for percent in percents
        )
    )
    for key, result in (
        rank_rows(rows, Groups(["key"]), ["value"])
        .groupBy("key")
        .agg(percentiles)
        .collect()
    ):
        assert result == pytest.approx(
            np.percentile(VALUES_BY_GROUP[key], percents, method=method)
        )


@pytest.mark.parametrize(
    ("operator", "n_lost"), [(build_features, 7), (labelled_features, 8)]
)
def test_duplicate_rows_are_distributed_across_partitions(
    spark, configure, operator, n_lost
):
    configure(GROUP_LIMIT_CONF, 50)
    sales = clean_sales(table(spark, "daily_sales", [make_sale(0, 4)] * 4000))
    partition_sizes = values(
        operator(sales).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 4000 - n_lost
    assert max(partition_sizes) < 0.4 * 4000


@pytest.mark.parametrize("n_rows", [5_000_000, 50_000_000, 300_000_000])
def test_partition_count_scales_with_row_count(spark, capsys, n_rows):
    Groups(["id"], n_rows).gather(spark.range(10)).explain()
    n_partitions = int(
        re.search(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)[1]
    )
    assert n_rows / n_partitions <= 500_000
