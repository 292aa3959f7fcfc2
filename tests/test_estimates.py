"""Tests that sketch-based queries match the exact results within their stated error bounds."""

import numpy as np

from stockrisk.queries import shared_sql as sql
from stockrisk.queries.models import approx_split_cutoff
from stockrisk.queries.sales import approx_active_assortment, approx_demand_quantiles
from tests.comparison import run_sql
from tests.made_up import make_sale, write_tables


def query_exact_rows(query: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def assert_quantile(
    estimate, values: list, quantile: float, relative_error: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert (values <= estimate).sum() + 1 >= (quantile - relative_error) * len(values)
    assert (values < estimate).sum() - 1 <= (quantile + relative_error) * len(values)


def test_demand_quantiles(spark, data_dir):
    query = """SELECT product_id, list(units) FROM daily_sales
        WHERE units >= 0 AND product_id IS NOT NULL GROUP BY ALL"""
    units = dict(query_exact_rows(query, data_dir))
    estimates = approx_demand_quantiles(spark, data_dir).collect()
    assert {row.product_id: row.n_rows for row in estimates} == {
        key: len(units[key]) for key in units
    }
    for row in estimates:
        assert_quantile(row.units_p50, units[row.product_id], 0.5, 0.001)
        assert_quantile(row.units_p95, units[row.product_id], 0.95, 0.001)


def test_split_cutoff(spark, data_dir):
    dates = [
        row[0]
        for row in query_exact_rows(
            f"WITH {sql.SPLIT_CTE} SELECT sale_date FROM labelled", data_dir
        )
    ]
    cutoff, *row_counts = approx_split_cutoff(spark, data_dir).first()
    n_train = sum(date <= cutoff for date in dates)
    assert_quantile(cutoff, dates, 0.8, 0.0001)
    assert row_counts == [len(dates), n_train, len(dates) - n_train]


def assert_assortment(spark, data_dir: str) -> None:
    query = f"""WITH {sql.KEYED_SALES_CTE}
        SELECT date_trunc('month', sale_date)::DATE AS month, store_id, count(*), count(DISTINCT product_id)
        FROM keyed WHERE units > 0 GROUP BY month, ROLLUP (store_id)"""
    exact_counts = {row[:2]: row[2:] for row in query_exact_rows(query, data_dir)}
    estimates = approx_active_assortment(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        n_rows, n_products = exact_counts[row[:2]]
        assert row.n_rows == n_rows
        assert abs(row.n_products - n_products) <= max(1, 0.05 * n_products)


def test_assortment(spark, data_dir):
    assert_assortment(spark, data_dir)


def test_high_cardinality_assortment_with_duplicates(spark, tmp_path):
    sales = [make_sale(0, 1, f"S{i % 3}", f"P{i}") for i in range(30_000)]
    assert_assortment(spark, write_tables(tmp_path, daily_sales=sales * 2))
