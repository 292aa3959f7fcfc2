"""Small input tables for the tests. All IDs, sales and data quality issues are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SALES_CSV_HEADER = (
    "sale_date,store_id,product_id,units,unit_price,on_promo,category,revenue"
)
FORECAST_SCHEMA = (
    "sale_date date, store_id string, product_id string, expected_demand double"
)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_DAY = pa.date32()
_INSTANT = pa.timestamp("us", "UTC")
_MEASURE = pa.decimal128(10, 4)
_SERIES_KEY_FIELDS = {"store_id": _TEXT, "product_id": _TEXT}

SCHEMAS = {
    "daily_sales": {
        "sale_date": _TEXT,
        **_SERIES_KEY_FIELDS,
        "units": _INT,
        "unit_price": _DOUBLE,
        "on_promo": _INT,
        "category": _TEXT,
        "revenue": _DOUBLE,
        "ingested_at": _INSTANT,
        "source_file": _TEXT,
    },
    "landing_lines": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "line_text": _TEXT,
        "arrived_at": _INSTANT,
    },
    "archive_sales": {
        "product_id": _TEXT,
        "store_id": _TEXT,
        "category": _TEXT,
        "sale_date": _TEXT,
        "unit_price": _DOUBLE,
        "units": _INT,
        "clerk_note": _TEXT,
    },
    "demand_forecasts": {
        "sale_date": _DAY,
        **_SERIES_KEY_FIELDS,
        "expected_demand": _DOUBLE,
        "issued_at": _INSTANT,
    },
    "demand_scenarios": {
        "sale_date": _DAY,
        **_SERIES_KEY_FIELDS,
        "scenario_id": _LONG,
        "demand": _DOUBLE,
    },
    "risk_history": {
        "sale_date": _DAY,
        "product_id": _TEXT,
        "store_id": _TEXT,
        "stockout_prob": pa.decimal128(5, 4),
        "demand_p50": _MEASURE,
        "demand_p95": _MEASURE,
        "expected_stock": _MEASURE,
        "processed_at": _INSTANT,
    },
    "stock_counts": {**_SERIES_KEY_FIELDS, "counted_on": _DAY, "on_hand": _INT},
    "supply_terms": {"product_id": _TEXT, "supplier_id": _LONG, "lead_days": _INT},
    "restock_orders": {
        "order_id": _LONG,
        **_SERIES_KEY_FIELDS,
        "ordered_on": _DAY,
        "units": _INT,
    },
    "order_receipts": {
        "receipt_id": _LONG,
        "order_id": _LONG,
        "received_on": _DAY,
        "units": _INT,
    },
}

# IDs that would collide if accidentally trimmed, case-folded, normalized, cast or truncated.
EDGE_CASE_STORE_IDS = ["S1", "s1", "S1 ", "007", "7", ""]
EDGE_CASE_PRODUCT_IDS = [
    "P1",
    "Ñ",
    "Ñ",
    "\U0001f388",
    "Ａ",
    'a,"b"\\',
    "",
    "x" * 50,
    "x" * 51,
]
INVALID_DATES = [
    "",
    " ",
    "2024",
    "2024-11",
    "2024-2-3",
    "2024-02-30",
    "31/01/2024",
    "2024-11-05 soon",
]


def day(offset: int) -> date:
    return date(2024, 11, 1) + timedelta(offset)


def day_timestamp(offset: float) -> datetime:
    return datetime(2024, 11, 1, tzinfo=UTC) + timedelta(offset)


def make_sale(
    offset: int, units: int | None, store: str = "S1", product: str = "P1", **overrides
) -> tuple:
    """Build a ``daily_sales`` row, ingested by default at midnight after the sale date."""
    defaults = [
        str(day(offset)),
        store,
        product,
        units,
        2.5,
        0,
        "Pantry",
        10.0,
        day_timestamp(offset + 1),
        "a.csv",
    ]
    return tuple((dict(zip(SCHEMAS["daily_sales"], defaults)) | overrides).values())


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    return _to_arrow(rows, pa.schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow(rows, to_arrow_schema(StructType.fromDDL(schema)))
    )


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_csv(landing_dir: Path, file_name: str, *lines: str) -> str:
    """Write a sales CSV file to the landing directory and return the directory path."""
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / file_name).write_text("\n".join([SALES_CSV_HEADER, *lines]) + "\n")
    return str(landing_dir)


def format_csv_line(values: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def generate_synthetic_sales(n_series: int = 12, n_days: int = 60) -> list[tuple]:
    """Generate sales with a learnable signal: a per-series baseline, weekend and promotion uplift, and noise."""
    rng = random.Random(1)
    rows = []
    for series_index in range(n_series):
        for offset in range(n_days):
            promo = int(offset % 20 >= 15)
            mean_units = (
                5
                * (series_index + 1)
                * (1.2 if day(offset).weekday() >= 5 else 1)
                * (1.3 if promo else 1)
            )
            units = round(mean_units * rng.uniform(0.9, 1.1))
            rows.append(
                make_sale(
                    offset,
                    units,
                    f"S{series_index % 3}",
                    f"P{series_index}",
                    on_promo=promo,
                )
            )
    return rows


def write_synthetic_tables(output_dir: Path) -> str:
    """Write synthetic sales with a few bad records, the matching landing lines and the purchasing tables."""
    sales = generate_synthetic_sales()
    sales += [
        sales[20],
        sales[20],
        make_sale(30, -4, "S0", "P0"),
        make_sale(31, 6, "S0", "P0", unit_price=nan),
    ]
    sales += [
        make_sale(0, 3, None),
        make_sale(0, 9, "S0", "P0", sale_date="n/a"),
        make_sale(0, 1, "S9", "short"),
    ]
    lines = [
        SALES_CSV_HEADER,
        *(format_csv_line(row[:8]) for row in sales),
        "",
        "SUBTOTAL",
    ]
    return write_tables(
        output_dir,
        daily_sales=sales,
        landing_lines=[
            ("week.csv", line_no, text, day_timestamp(61))
            for line_no, text in enumerate(lines, 1)
        ],
        stock_counts=[(f"S{i % 3}", f"P{i}", day(55), 400) for i in range(1, 12)],
        supply_terms=[(f"P{i}", i % 2, 2 * i) for i in range(11)],
        restock_orders=[(1, "S2", "P2", day(58), 300), (2, "S2", "P11", day(58), 50)],
    )


def write_edge_case_tables(output_dir: Path) -> str:
    """Write tables with nulls, NaNs, ties, duplicates and edge-case strings, skewed by one heavily duplicated row."""
    rng = random.Random(7)
    choice = rng.choice
    series = [
        (store, product)
        for store in EDGE_CASE_STORE_IDS
        for product in EDGE_CASE_PRODUCT_IDS
        if rng.random() < 0.3
    ]

    def fuzz(value: object, *edge_values: object) -> object:
        return value if rng.random() < 0.9 else choice([None, *edge_values])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        complete_row = next(row for row in rows[len(rows) // 2 :] if None not in row)
        rows = (
            rows + rng.sample(rows, len(rows) // 10) + [complete_row] * (len(rows) // 4)
        )
        return rng.sample(rows, len(rows))

    def make_date_string(offset: int) -> str | None:
        text = choice(["{}", "{}", "{}", " {} ", "{} 23:59:59", "{}T00:30"]).format(
            day(offset)
        )
        return fuzz(text, *INVALID_DATES)

    def make_decimal(unscaled_value: int) -> Decimal | None:
        return fuzz(Decimal(unscaled_value).scaleb(-4))

    sales = add_duplicates(
        [
            (
                make_date_string(offset),
                fuzz(store, store, store),
                fuzz(product, product, product),
                fuzz(4 if product == "P1" else rng.randrange(40), -3, 0, 2**31 - 1),
                fuzz(choice([1.5, 2.25]), nan, 0.0),
                fuzz(choice([0, 0, 1]), 2),
                fuzz("Pantry", "", " ", "PANTRY", 'Frames, 8"'),
                fuzz(choice([3.5, 20.0]), nan),
                day_timestamp(offset + choice([1, 1, 1, 0.99, -1, 12])),
                choice(["a.csv", "b.csv", ""]),
            )
            for store, product in series
            for offset in rng.choices(range(35), k=choice([1, 7, 9, 40, 60]))
        ]
    )
    edge_case_numbers = [
        "3.5",
        "+3",
        " 3",
        "1e3",
        "NaN",
        "8,73",
        "$9.50",
        "007",
        "2147483648",
        ".5",
        "5.",
        "-",
    ]
    edge_case_lines = ["", "  ", "SUBTOTAL", "#,S1,P1,1", ",,,,,,,", '"","","",1,,,"",']
    edge_case_lines += [f"{day(1)},S1,P1,1,1,1,c,1,surplus"]
    lines = [
        ("only header.csv", 1, SALES_CSV_HEADER, day_timestamp(40)),
        ("no header.csv", 7, "a,b,c,4", day_timestamp(40)),
    ]
    lines += [("wide.csv", 1, 'a,"b,""c""",,d', day_timestamp(40))]
    lines += [("wide.csv", 2, f"{2**40},{2**70},{day(0)}", day_timestamp(40))]
    for name, arrival_offset in [
        ("b.csv", 40),
        ("a b+ñ%20.csv", 41),
        ("_x=../y.csv", 41),
        ("007", 39),
        ("", 42),
    ]:
        csv_lines = [
            format_csv_line(
                (
                    *row[:3],
                    *(fuzz(value, *edge_case_numbers) for value in row[3:6]),
                    *row[6:8],
                )
            )
            for row in rng.sample(sales, 60)
        ]
        csv_lines += [f"{day(50)},S1,P1,{units},1.0,0,{name},2" for units in (9, 8)]
        indexed_lines = enumerate(
            [
                SALES_CSV_HEADER,
                *rng.sample(
                    csv_lines + edge_case_lines, len(csv_lines + edge_case_lines)
                ),
            ]
        )
        lines += [
            (name, 2 * index + 1, text, day_timestamp(arrival_offset))
            for index, text in indexed_lines
        ]

    edge_case_demand = [
        nan,
        inf,
        -inf,
        -2.00005,
        0.0,
        2.5,
        0.00005,
        999999.99994,
        999999.99995,
        3e9,
    ]
    orders = [
        (
            order_id,
            fuzz(store),
            fuzz(product),
            fuzz(day(rng.randrange(10, 40))),
            fuzz(60, 0, -5),
        )
        for order_id, (store, product) in enumerate(series * 5)
    ]
    return write_tables(
        output_dir,
        daily_sales=sales,
        landing_lines=rng.sample(lines, len(lines)),
        archive_sales=[
            (r[2], r[1], r[6], r[0], r[4], r[3], fuzz(None, 'a "note"\nb'))
            for r in sales[:50]
        ],
        demand_forecasts=add_duplicates(
            [
                (
                    fuzz(day(offset)),
                    fuzz(store),
                    product,
                    fuzz(
                        fuzz(rng.uniform(0, 70), *edge_case_demand), *edge_case_demand
                    ),
                    day_timestamp(choice([18, 19])),
                )
                for store, product in series
                for offset in rng.choices(range(20, 45), k=choice([1, 30, 40]))
            ]
        ),
        demand_scenarios=add_duplicates(
            [
                (
                    fuzz(day(offset), day(offset)),
                    store,
                    fuzz(product, product),
                    fuzz(scenario * 2**33, 0),
                    fuzz(rng.randrange(300, 700) / 4, nan, inf, -1.0, 0.0, 500.0, 2e6),
                )
                for store, product in series
                for scenario in range(choice([1, 2, 8, 20]))
                for offset in range(25, 30)
            ]
        ),
        risk_history=add_duplicates(
            [
                (
                    fuzz(day(offset)),
                    fuzz(product),
                    fuzz(store),
                    make_decimal(choice([0, 1000, 4999, 5000, 10000])),
                    make_decimal(choice([40000, 155000])),
                    make_decimal(choice([200000, 300001])),
                    make_decimal(choice([-9999999999, 1, 2500000])),
                    day_timestamp(choice([0.25, 7.25, 13.9, 14.25, 14.75])),
                )
                for store, product in series
                for offset in rng.choices(range(10), k=30)
            ]
        ),
        stock_counts=add_duplicates(
            [
                (
                    fuzz(store),
                    product,
                    fuzz(day(choice([10, 19]))),
                    fuzz(choice([8, 150, 2000]), -(2**31)),
                )
                for store, product in series[2:] * 3
            ]
        ),
        supply_terms=[
            (product, choice([1, 2, None]), lead_days)
            for product, lead_days in zip(
                EDGE_CASE_PRODUCT_IDS, [3, 0, None, -1, 2**31 - 1, 7, 2, 90]
            )
        ],
        restock_orders=add_duplicates(orders),
        order_receipts=add_duplicates(
            [
                (
                    receipt_id,
                    fuzz(order[0], -1),
                    fuzz(day(choice(range(15, 35)))),
                    fuzz(choice([20, 40]), 0),
                )
                for receipt_id, order in enumerate(
                    rng.choices(orders, k=5 * len(orders))
                )
            ]
        ),
    )


def _to_arrow(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
