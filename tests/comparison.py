"""Helpers for comparing Spark results with DuckDB results and with each other."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = [
        tuple(row)
        for row in df.select(*columns).coalesce(1).orderBy(*columns).collect()
    ]
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def count_rows_on_disk(directory: str) -> int:
    """Count the rows in all Parquet part files under ``directory``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a 1e-9 tolerance for floats."""
    actual = _canonicalize(actual)
    expected = _canonicalize(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if pa.types.is_floating(actual_column.type):
            assert actual_column.is_null().equals(expected_column.is_null()), name
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_column.equals(expected_column):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(pair for pair in row_pairs if pair[0][name] != pair[1][name])
            )


def _canonicalize(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: table[name] for name in sorted(table.column_names)}
    assert len(columns) == table.num_columns
    for name, column in columns.items():
        if pa.types.is_timestamp(column.type):
            columns[name] = column.cast(pa.timestamp("us", "UTC"))
    exact_keys = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    # Sort doubles at float32 precision so that rounding errors do not affect row order.
    float_keys = {
        name: column.cast("float32")
        for name, column in columns.items()
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)
