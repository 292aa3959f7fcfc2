"""End-to-end tests for the five pipeline stages, stage retries and the CLI."""

import csv

import pytest
from pyspark.sql.functions import col

from stockrisk.cli import main
from stockrisk.columns import SERIES_DAY_KEYS
from stockrisk.operators.serving import RISK_REPORT_SCHEMA
from stockrisk.plans import flow
from stockrisk.plans.flow import STAGES, FlowSettings, run_flow
from stockrisk.plans.layers import build_silver, load_bronze
from stockrisk.plans.workspace import SILVER
from stockrisk.queries import publishing
from stockrisk.queries import shared_sql as sql
from stockrisk.queries.catalog import all_queries
from stockrisk.queries.sales import TOP_PRODUCTS_SQL
from stockrisk.sources.scratch import materialize_as_parquet
from stockrisk.sources.serving_tables import CatalogTable
from tests.comparison import assert_same_rows, run_sql, values
from tests.laws import assert_risk_invariants
from tests.made_up import (
    format_csv_line,
    day,
    generate_synthetic_sales,
    make_sale,
    table,
    write_csv,
)


@pytest.fixture
def landing(tmp_path) -> str:
    return write_csv(
        tmp_path / "landing",
        "sales.csv",
        *(format_csv_line(row[:8]) for row in generate_synthetic_sales(4, 30)),
    )


@pytest.fixture
def serving(spark, tmp_path) -> CatalogTable:
    return CatalogTable(
        spark, tmp_path.name, RISK_REPORT_SCHEMA, str(tmp_path / "served")
    )


@pytest.mark.parametrize(
    "query", [publishing.run_sales_to_risk, publishing.score_and_publish_risk]
)
def test_published_risk_covers_every_gold_date(spark, regular_dir, query):
    risk = query(spark, regular_dir)
    gold_keys_sql = (
        f"WITH {sql.GOLD_CTE} SELECT DISTINCT sale_date, store_id, product_id FROM gold"
    )
    assert_same_rows(risk.select(*SERIES_DAY_KEYS), run_sql(gold_keys_sql, regular_dir))
    assert_risk_invariants(risk)
    has_expected_spread = (col("demand_p95") / col("demand_p50")).between(1.1, 1.4)
    assert risk.filter(has_expected_spread).count() >= 0.99 * risk.count()


def test_resumed_run_reruns_only_interrupted_stage(spark, regular_dir):
    expected_sql = f"""WITH {sql.SPLIT_CTE}
        SELECT 'ingest' AS stage, 1 AS attempts, count(*) AS n_rows FROM (
            FROM landing_lines WHERE line_no > 1 AND line_text <> '')
        UNION ALL SELECT 'clean', 1, count(*) FROM silver
        UNION ALL SELECT 'features', 1, count(*) FROM gold
        UNION ALL SELECT 'train', 1, count(*) FROM split_rows WHERE split = 'train'
        UNION ALL SELECT 'risk', 2, count(DISTINCT (sale_date, store_id, product_id)) FROM gold"""
    assert_same_rows(
        publishing.resume_stopped_run(spark, regular_dir),
        run_sql(expected_sql, regular_dir),
    )


def test_failed_stage_is_retried_once(spark, workspace, landing, serving, monkeypatch):
    def fail_once(*_):
        monkeypatch.setattr(flow, "load_bronze", load_bronze)
        raise ConnectionError("storage is busy")

    monkeypatch.setattr(flow, "load_bronze", fail_once)
    run_flow(
        spark, landing, workspace.root, serving, "night", stages=["ingest", "clean"]
    )
    assert [workspace.journal("night").attempts(stage) for stage in STAGES] == [
        2,
        1,
        0,
        0,
        0,
    ]
    assert workspace.read(SILVER).count() == 120


def test_downstream_stages_do_not_run_after_retries_are_exhausted(
    spark, workspace, tmp_path, serving
):
    landing_dir = write_csv(tmp_path / "landing", "a.csv", "31/01/2024,S1,P1,3")
    with pytest.raises(Exception, match="Malformed sale_date '31/01/2024'"):
        run_flow(
            spark,
            landing_dir,
            workspace.root,
            serving,
            "night",
            settings=FlowSettings(strict_dates=True),
        )
    assert [workspace.journal("night").attempts(stage) for stage in STAGES] == [
        1,
        2,
        0,
        0,
        0,
    ]


def test_cleaning_logs_row_counts_and_strict_failure_preserves_silver(
    spark, workspace, caplog
):
    caplog.set_level("INFO", logger="stockrisk")
    build_silver(
        workspace,
        table(
            spark,
            "daily_sales",
            [make_sale(0, 0), make_sale(1, 4), make_sale(2, -1), make_sale(3, None)],
        ),
    )
    assert "Cleaning kept 2 of 4 rows" in caplog.messages
    with pytest.raises(Exception, match="Malformed sale_date"):
        build_silver(
            workspace,
            materialize_as_parquet(
                table(spark, "daily_sales", [make_sale(0, 1, sale_date="?")])
            ),
            strict=True,
        )
    assert values(workspace.read(SILVER), "units") == [0, 4]


def test_first_attempt_does_not_read_serving_table(
    spark, workspace, landing, serving, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(CatalogTable, "read")
        run_flow(
            spark, landing, workspace.root, serving, settings=FlowSettings(retries=0)
        )
    assert serving.read().count() == 4 * 23


def test_rejects_unknown_stages(spark, workspace, landing, serving):
    with pytest.raises(ValueError, match="Unknown stages"):
        run_flow(spark, landing, workspace.root, serving, stages=["deploy"])


def test_cli_check_and_follow_process_landing_directory(workspace, tmp_path, capsys):
    landing_dir = write_csv(
        tmp_path / "landing", "a.csv", f"{day(0)},S1,P1,3,2.5,0,Toys,7.5", "SUBTOTAL"
    )
    main(["check", landing_dir, workspace.root])
    assert "field_count" in capsys.readouterr().out
    main(["follow", landing_dir, workspace.root])
    assert values(workspace.read(SILVER), "units") == [3]


def test_cli_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "top_products", sample_dir, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_sql(TOP_PRODUCTS_SQL, sample_dir)
    )
