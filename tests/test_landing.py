"""Tests for CSV ingestion by position and by header, using synthetic files with unusual quoting and layouts."""

import csv
import random

import pytest

from stockrisk.cli import main
from stockrisk.plans.layers import (
    FILE_LAYOUTS,
    load_bronze_by_header,
)
from stockrisk.plans.workspace import FEATURES
from stockrisk.queries import shared_sql as sql
from tests.comparison import values
from tests.made_up import day, table, write_csv


def test_each_file_is_parsed_using_its_own_header(workspace, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 16)
    landing_dir = write_csv(tmp_path / "landing", "usual.csv")
    edge_case_csv = 'note,units,Units,store_id,units,a.b\r\n"x\r\n\n""y"",\n",1,2,007,3,"\nz"\r\n\n"\n",4\n'
    (tmp_path / "landing" / "odd.csv").write_bytes(edge_case_csv.encode())
    bronze = load_bronze_by_header(workspace, landing_dir).select(
        "units", "Units_", "store_id", "note", "`a.b`"
    )
    assert sorted(bronze.collect()) == [
        (1, "2", "007", 'x\r\n\n"y",\n', "\nz"),
        (4, None, None, "\n", None),
    ]
    missing_columns = [
        "sale_date",
        "product_id",
        "unit_price",
        "on_promo",
        "category",
        "revenue",
    ]
    assert values(workspace.read(FILE_LAYOUTS), "file_name", "missing", "unknown") == [
        ("odd.csv", missing_columns, ["note", "Units", "a.b"]),
        ("usual.csv", [], []),
    ]


def test_quoted_multiline_fields_round_trip(workspace, tmp_path):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('a ,,""\n\r\\ñ', k=rng.randint(1, 8))) for _ in range(1_000)
    ]
    rows = [(units, *texts[2 * units : 2 * units + 2]) for units in range(500)]
    (tmp_path / "landing").mkdir()
    with open(
        tmp_path / "landing" / "a.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows([("units", "category", "note"), *rows])
    bronze = load_bronze_by_header(workspace, str(tmp_path / "landing"))
    assert values(bronze, "units", "category", "note") == rows


def test_by_header_flag_loads_reordered_and_extra_columns(workspace, tmp_path):
    landing_dir = write_csv(
        tmp_path / "landing",
        "a.csv",
        *(f"{day(n)},S1,P1,{n},2.5,0,Toys,1" for n in range(8)),
    )
    header = (
        "units,till,revenue,category,on_promo,unit_price,product_id,store_id,sale_date"
    )
    (tmp_path / "landing" / "b.csv").write_text(
        f"{header}\n8,left,1,Toys,0,2.5,P1,S1,{day(8)}\n"
    )
    main(
        [
            "run",
            landing_dir,
            workspace.root,
            "--by-header",
            "--stages",
            "ingest",
            "clean",
            "features",
        ]
    )
    assert values(workspace.read(FEATURES), "units", "lag_1", "till") == [
        (7, 6, None),
        (8, 7, "left"),
    ]
