"""Tests that file and table storage round-trips data without loss, duplication or accidental overwrites."""

import csv
import os
from dataclasses import replace
from decimal import Decimal
from math import nan
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, collect_list, raise_error, sort_array

from stockrisk.columns import DATE, PRODUCT, SERIES_DAY_KEYS
from stockrisk.operators.selection import deduplicate_by_precedence
from stockrisk.operators.serving import FORECAST_REPORT_SCHEMA, to_forecast_report
from stockrisk.plans.layers import CHECKED_LINES, load_bronze, quarantine_lines
from stockrisk.plans.publishing import serve
from stockrisk.queries import shared_sql as sql
from stockrisk.sources import serving_tables, versioned
from stockrisk.sources.layers import read_layer, read_table, write_layer
from stockrisk.sources.scratch import CHECKPOINT_DIR_CONF, materialize, new_scratch_dir
from stockrisk.sources.serving_tables import CatalogTable, JdbcTable, write_jdbc
from stockrisk.sources.versioned import (
    DerivedTable,
    VersionedTable,
    partition_by_period,
)
from tests.comparison import count_rows_on_disk, run_sql, values
from tests.made_up import FORECAST_SCHEMA, day, make_df, day_timestamp, table, write_csv


def test_load_bronze_is_idempotent(workspace, tmp_path):
    landing_dir = write_csv(
        tmp_path / "landing", "día 1+2%.csv", "2024-11-01,007,P1,3,2.5,0,Toys,7.5"
    )
    load_bronze(workspace, landing_dir)
    assert values(load_bronze(workspace, landing_dir), "store_id", "source_file") == [
        ("007", "día 1+2%.csv")
    ]


def test_missing_landing_dir_error_includes_path(workspace, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_bronze(workspace, str(tmp_path / "nowhere"))


def test_accepted_and_quarantined_counts_sum_to_input_count(spark, odd_dir, workspace):
    quarantined_df = quarantine_lines(
        workspace, read_table(spark, odd_dir, "landing_lines")
    )
    accepted_df = workspace.read(f"{CHECKED_LINES}/verdict=accepted")
    n_lines = run_sql(f"WITH {sql.LANDED_CTE} FROM landed", odd_dir).num_rows
    assert (
        accepted_df.filter(col("units") >= 0).count() + quarantined_df.count()
        == n_lines
    )
    assert dict(accepted_df.dtypes)[DATE] == "date"


def test_write_layer_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("only copy")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_layer(spark.range(1), str(tmp_path))
    assert os.listdir(tmp_path) == ["thesis.txt"]


def test_read_layer_rejects_partial_write(spark, tmp_path):
    write_layer(spark.range(1), str(tmp_path))
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="half written"):
        read_layer(spark, str(tmp_path))


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(new_scratch_dir(spark, "anything")).is_relative_to(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_dir(cluster_session, "anything")


@pytest.fixture
def database_table(spark, tmp_path) -> JdbcTable:
    """Return a JDBC table backed by an in-memory Derby database embedded in the Spark JVM."""
    return JdbcTable(
        spark,
        f"jdbc:derby:memory:{tmp_path.name};create=true",
        "forecasts",
        FORECAST_REPORT_SCHEMA,
    )


@pytest.fixture
def catalog_table(spark, tmp_path) -> CatalogTable:
    return CatalogTable(
        spark, tmp_path.name, FORECAST_REPORT_SCHEMA, str(tmp_path / "served")
    )


@pytest.mark.parametrize("kind", ["database_table", "catalog_table"])
def test_serve_appends_runs_with_fixed_schema_and_quarantines_invalid_rows(
    spark, workspace, request, kind
):
    serving_table = request.getfixturevalue(kind)
    demand_by_product = {
        "half": -2.00005,
        "most": 999999.99994,
        "over": 999999.99995,
        "nan": nan,
        "x" * 51: 1.0,
    }
    forecast_df = make_df(
        spark,
        FORECAST_SCHEMA,
        [(day(0), "S1", *pair) for pair in demand_by_product.items()],
    )
    for run in range(2):
        serve(workspace, serving_table, forecast_df, day_timestamp(run), "forecasts")
    assert serving_table.read().count() == 4
    first_run_df = serving_table.read().filter(col("processed_at") == day_timestamp(0))
    assert values(first_run_df, "expected_demand") == [
        Decimal("-2.0001"),
        Decimal("999999.9999"),
    ]
    rejected_by_run = workspace.read("set_aside/unserved_forecasts").groupBy("run")
    reasons = values(
        rejected_by_run.agg(sort_array(collect_list("reason")).alias("reasons")),
        "reasons",
    )
    assert reasons == [["expected_demand", "expected_demand", PRODUCT]] * 2


def test_jdbc_table_loads_configured_driver_class(database_table):
    with pytest.raises(Exception, match="ClassNotFoundException: no.such.Driver"):
        replace(database_table, options={"driver": "no.such.Driver"}).read()


def test_jdbc_append_writes_rows_exactly_once_on_task_retry(
    spark, database_table, monkeypatch
):
    def write_twice(rows, url, name, options, mode):
        write_jdbc(rows, url, name, options, mode)
        write_jdbc(rows, url, name, options)

    monkeypatch.setattr(serving_tables, "write_jdbc", write_twice)
    database_table.create_if_missing()
    database_table.append(
        to_forecast_report(
            make_df(spark, FORECAST_SCHEMA, [(day(0), "S1", "P1", 1.0)] * 3)
        )
    )
    assert database_table.read().count() == 3


def test_catalog_append_ignores_uncommitted_files_from_aborted_write(
    spark, catalog_table, configure
):
    configure("mapreduce.job.application.attempt.id", 0)
    report_df = to_forecast_report(
        make_df(spark, FORECAST_SCHEMA, [(day(0), "S1", "P1", 1.0)])
    )
    catalog_table.create_if_missing()
    report_df.write.parquet(
        f"{catalog_table.location}/_temporary/0/task_0_0001_m_000000"
    )
    catalog_table.append(report_df)
    assert catalog_table.read().count() == 1
    assert spark.conf.get("mapreduce.job.application.attempt.id") == "0"


def highest(rows):
    return deduplicate_by_precedence(rows, SERIES_DAY_KEYS, ["expected_demand"])


@pytest.fixture
def monthly(spark, tmp_path) -> VersionedTable:
    versioned_table = VersionedTable(
        spark, str(tmp_path), SERIES_DAY_KEYS, partition_by_period(), highest
    )
    versioned_table.merge(
        make_df(
            spark,
            FORECAST_SCHEMA,
            [(day(offset), "S1", "P1", 1.0) for offset in (0, 40, 41)],
        )
    )
    return versioned_table


def test_merge_writes_only_incoming_rows(spark, monthly):
    snapshot_df = monthly.read()
    monthly.merge(
        make_df(
            spark,
            FORECAST_SCHEMA,
            [(day(41), "S1", "P1", 2.0), (day(70), "S1", "P1", 3.0)],
        )
    )
    assert values(monthly.read(), "expected_demand") == [1, 1, 2, 3]
    assert values(snapshot_df, "expected_demand") == [1, 1, 1]
    assert count_rows_on_disk(monthly.uri) == 5 and monthly.superseded() == []


def test_lookup_prunes_partitions_by_key_month(spark, monthly):
    matched_df = monthly.lookup(
        make_df(spark, FORECAST_SCHEMA, [(day(41), "S1", "P1", None)] * 2)
    )
    assert values(matched_df, DATE) == [day(41)]
    assert all("2024-12-01" in path for path in matched_df.inputFiles())


def test_small_deltas_are_compacted_without_rewriting_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 2)
    versioned_table = VersionedTable(
        spark, str(tmp_path), SERIES_DAY_KEYS, partition_by_period(), highest
    )
    versioned_table.merge(
        make_df(
            spark, FORECAST_SCHEMA, [(day(0), "S1", f"P{i}", 1.0) for i in range(5_000)]
        )
    )
    for demand in (3.0, 4.0, 2.0):
        versioned_table.merge(
            make_df(spark, FORECAST_SCHEMA, [(day(0), "S1", "P1", demand)])
        )
    assert values(versioned_table.read(), "expected_demand") == [1] * 4_999 + [4]
    assert (
        count_rows_on_disk(versioned_table.uri) == 5_005
        and len(versioned_table.superseded()) == 4
    )


def test_replace_overwrites_or_deletes_all_rows_for_revised_keys(
    spark, tmp_path, monkeypatch
):
    def make_forecast(*rows):
        return make_df(spark, FORECAST_SCHEMA, [(day(0), "S1", *row) for row in rows])

    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 2)
    derived_table = DerivedTable(
        spark, str(tmp_path), SERIES_DAY_KEYS, partition_by_period()
    )
    derived_table.replace(make_forecast(("a", 1.0), ("a", 2.0), ("b", 3.0), ("c", 4.0)))
    derived_table.replace(
        make_forecast(("a", 5.0)), revised=make_forecast(("a", None), ("b", None))
    )
    assert values(derived_table.read(), PRODUCT, "expected_demand") == [
        ("a", 5),
        ("c", 4),
    ]
    derived_table.replace(make_forecast(), revised=derived_table.read())
    assert derived_table.read().count() == 0


def test_failed_merge_leaves_table_unchanged(spark, monthly):
    batch_df = make_df(spark, FORECAST_SCHEMA, [(day(0), "S1", "P1", 2.0)])
    with pytest.raises(Exception, match="disk full"):
        monthly.merge(batch_df.repartition(2).filter(raise_error("disk full").isNull()))
    assert values(monthly.read(), "expected_demand") == [1, 1, 1]
    monthly.merge(batch_df)
    assert values(monthly.read(), "expected_demand") == [1, 1, 2]
