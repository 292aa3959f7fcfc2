"""Tests that incremental batch jobs are idempotent and match a full rebuild."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear

from stockrisk.operators import refresh
from stockrisk.operators.cleaning import clean_sales
from stockrisk.operators.features import build_features
from stockrisk.plans.merges import (
    LIVE_FEATURES,
    SALES_BATCHES,
    get_live_features_table,
    merge_bronze,
    merge_landing,
    merge_risk,
    refresh_features,
)
from stockrisk.queries import shared_sql as sql
from stockrisk.queries.publishing import LATEST_RISK_SQL
from stockrisk.sources.layers import read_table
from tests.comparison import assert_same_rows, count_rows_on_disk, run_sql, values
from tests.made_up import (
    day,
    day_timestamp,
    generate_synthetic_sales,
    make_sale,
    table,
    write_csv,
)


def test_merge_upserts_last_valid_line_of_latest_file(spark, workspace, tmp_path):
    merge_bronze(
        workspace, table(spark, "daily_sales", [make_sale(0, 1), make_sale(1, 1)])
    )
    landing_path = tmp_path / "landing"
    write_csv(landing_path, "z.csv", f"{day(1)},S1,P1,99", f"{day(2)},S1,P1,5")
    os.utime(landing_path / "z.csv", (1e9, 1e9))
    landing_dir = write_csv(
        landing_path,
        "a.csv",
        f"{day(1)},S1,P1,8",
        f"{day(1)},S1,P1,7",
        f"{day(1)},S1,P1,-1",
    )
    merged = merge_landing(workspace, landing_dir)
    assert values(
        merged, "sale_date", "units", "unit_price", "source_file", "action"
    ) == [
        (day(0), 1, 2.5, "a.csv", "kept"),
        (day(1), 7, None, "a.csv", "updated"),
        (day(2), 5, None, "z.csv", "inserted"),
    ]
    assert_same_rows(
        merge_landing(workspace, landing_dir).drop("action"), merged.drop("action")
    )


def test_stale_loads_are_ignored_and_future_timestamps_do_not_block_updates(
    spark, workspace, tmp_path
):
    newer_rows = [
        make_sale(0, 9, ingested_at=day_timestamp(9)),
        make_sale(1, 9, ingested_at=day_timestamp(90_000)),
    ]
    merge_bronze(workspace, table(spark, "daily_sales", newer_rows))
    merged = merge_bronze(
        workspace,
        table(spark, "daily_sales", [make_sale(0, 2, ingested_at=day_timestamp(2))]),
    )
    assert values(merged, "units", "action") == [(9, "kept"), (9, "kept")]
    corrected = merge_landing(
        workspace, write_csv(tmp_path / "landing", "a.csv", f"{day(1)},S1,P1,4")
    )
    assert values(corrected, "sale_date", "units") == [(day(0), 9), (day(1), 4)]


def test_risk_merge_handles_replayed_and_out_of_order_batches(
    spark, odd_dir, workspace
):
    history = read_table(spark, odd_dir, "risk_history")
    is_recent = col("processed_at") > day_timestamp(10)
    for batch_id, batch_filter in [
        ("recent", is_recent),
        ("old", ~is_recent),
        ("recent", is_recent),
    ]:
        latest = merge_risk(workspace, history.filter(batch_filter), batch_id)
    assert_same_rows(latest, run_sql(LATEST_RISK_SQL, odd_dir))
    quarantined = workspace.read("set_aside/risk_without_key").drop("batch_id")
    assert_same_rows(
        quarantined, run_sql(f"FROM risk_history WHERE NOT ({sql.HAS_KEY})", odd_dir)
    )


def test_refreshed_features_match_full_rebuild(spark, odd_dir, workspace):
    sales = read_table(spark, odd_dir, "daily_sales")
    batches = {
        f"day{i}": sales.filter(dayofyear("ingested_at") % 3 == i) for i in range(3)
    }
    for batch_id, batch in batches.items():
        refresh_features(workspace, batch, batch_id)
    assert refresh_features(workspace, batches["day1"], "day1").count() == 0
    assert_same_rows(
        get_live_features_table(workspace).read(), build_features(clean_sales(sales))
    )


def test_late_arriving_row_does_not_reprocess_other_series_or_earlier_months(
    spark, workspace
):
    history = generate_synthetic_sales(3, 120)
    late_rows = [make_sale(100, 77, "S1", "P1", ingested_at=day_timestamp(130))]
    refresh_features(workspace, table(spark, "daily_sales", history), "first")
    # Corrupt these monthly partitions so the refresh fails unless they are pruned.
    for month in (date(2024, 11, 1), date(2024, 12, 1)):
        batch_dir = Path(workspace.uri(SALES_BATCHES), "batch_id=first")
        for path in (
            batch_dir / f"{refresh.MONTH}={(month - date(1970, 1, 1)).days}"
        ).iterdir():
            path.write_text("damaged")
    n_rows_before = count_rows_on_disk(workspace.uri(LIVE_FEATURES))
    changes = refresh_features(
        workspace, table(spark, "daily_sales", late_rows), "late"
    )
    features_table = get_live_features_table(workspace)
    assert set(values(changes, "product_id")) == {"P1"}
    assert sum(values(changes, "n_change")) == 1
    assert count_rows_on_disk(workspace.uri(LIVE_FEATURES)) - n_rows_before == 21
    assert_same_rows(
        features_table.read(),
        build_features(clean_sales(table(spark, "daily_sales", history + late_rows))),
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 2, 100])
def test_refresh_reads_only_months_required_by_new_rows(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(refresh, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    old_rows = [
        make_sale(n, n, product=product_id)
        for product_id in ("daily", "late", "undated", "quiet")
        for n in range(150)
    ]
    old_rows += [make_sale(n, n, product="sparse") for n in range(0, 150, 10)]
    first_new_offsets = {"daily": 150, "late": 70, "sparse": 150, "new": 150}
    new_rows = [
        make_sale(offset, 1, product=product_id)
        for product_id, offset in first_new_offsets.items()
    ]
    new_rows += [make_sale(0, 1, product="undated", sale_date=None)]
    history, batch = (
        clean_sales(table(spark, "daily_sales", rows))
        for rows in (old_rows + new_rows, new_rows)
    )
    restart_points = refresh.find_restart_points(
        refresh.count_monthly_rows(history), refresh.count_monthly_rows(batch)
    )
    history_with_month = refresh.with_month(history)

    start_dates = (
        refresh.filter_sales_for_refresh(history_with_month, restart_points)
        .groupBy("product_id")
        .agg(F.min("sale_date"))
    )
    expected_offsets = {"daily": 92, "late": 30, "sparse": 30, "new": 150, "undated": 0}
    assert dict(start_dates.collect()) == {
        product_id: day(offset) for product_id, offset in expected_offsets.items()
    }
    is_affected = col("product_id") == "undated"
    for product_id, offset in first_new_offsets.items():
        is_affected |= (col("product_id") == product_id) & (
            col("sale_date") >= day(offset)
        )
    assert_same_rows(
        refresh.recompute_changed_features(history_with_month, restart_points),
        build_features(history).filter(is_affected),
    )


@pytest.mark.parametrize(("max_broadcast_rows", "first_kept"), [(0, 40), (100, 58)])
def test_scan_filters_out_features_dated_before_new_rows(
    spark, monkeypatch, max_broadcast_rows, first_kept
):
    monkeypatch.setattr(refresh, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    old_rows = [
        make_sale(n, n, product=product_id)
        for product_id in ("daily", "late")
        for n in range(60)
    ]
    new_rows = [make_sale(58, 1, product="daily"), make_sale(40, 1, product="late")]
    history, batch = (
        clean_sales(table(spark, "daily_sales", rows))
        for rows in (old_rows + new_rows, new_rows)
    )
    restart_points = refresh.find_restart_points(
        refresh.count_monthly_rows(history), refresh.count_monthly_rows(batch)
    )
    stale_candidates = refresh.find_stale_feature_candidates(
        build_features(history), restart_points
    )
    start_dates = stale_candidates.groupBy("product_id").agg(F.min("sale_date"))
    assert dict(start_dates.collect()) == {"daily": day(first_kept), "late": day(40)}
