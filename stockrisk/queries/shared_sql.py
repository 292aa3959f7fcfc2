"""Shared SQL expressions and common table expressions (CTEs) for use in ``WITH`` clauses."""


def parse_date(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d([ T]\d\d?:\d\d.*| *)')
        AND ltrim({expr}) NOT LIKE '0000%' THEN try_cast(left(ltrim({expr}), 10) AS DATE) END"""


def parse_integer(expr: str, sql_type: str = "INTEGER") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+') THEN try_cast({expr} AS {sql_type}) END"


def parse_double(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN try_cast({expr} AS DOUBLE) END"


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


HAS_KEY = "sale_date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL"

TOTAL_AGGREGATES = """sum(units)::BIGINT AS total_units,
    sum(revenue) FILTER (NOT isnan(revenue)) AS total_revenue"""

DATED_SALES_CTE = f"dated AS (SELECT * REPLACE ({parse_date('sale_date')} AS sale_date) FROM daily_sales)"

SILVER_CTE = f"""{DATED_SALES_CTE},
silver AS (
    SELECT * REPLACE (coalesce(category, 'Sin Categoria') AS category) FROM dated WHERE units >= 0
)"""

KEYED_SALES_CTE = f"{SILVER_CTE}, keyed AS (SELECT * FROM silver WHERE {HAS_KEY})"

ACTUALS_CTE = f"""{KEYED_SALES_CTE},
actuals AS (
    SELECT sale_date, store_id, product_id, units FROM keyed
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, store_id, product_id ORDER BY ingested_at DESC, units DESC) = 1
)"""


def build_features_query(sales_table: str) -> str:
    return f"""SELECT * FROM (
        SELECT *, lag(units, 1) OVER series AS lag_1, lag(units, 7) OVER series AS lag_7,
            avg(units) OVER (series ROWS 6 PRECEDING) AS moving_avg_7,
            (dayofweek(sale_date) + 1)::INTEGER AS day_of_week, month(sale_date)::INTEGER AS month
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY store_id, product_id
                ORDER BY sale_date NULLS FIRST, ingested_at, units, unit_price NULLS FIRST,
                    on_promo NULLS FIRST, category, revenue NULLS FIRST, source_file) AS series_row
            FROM {sales_table})
        WINDOW series AS (PARTITION BY store_id, product_id ORDER BY series_row))
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(unit_price) AND NOT isnan(revenue)"""


GOLD_CTE = f"{SILVER_CTE}, gold AS ({build_features_query('silver')})"

SPLIT_CTE = f"""{GOLD_CTE},
labelled AS (
    SELECT *, (lead(units) OVER (PARTITION BY store_id, product_id ORDER BY series_row))::DOUBLE AS label
    FROM gold QUALIFY label IS NOT NULL
),
split_rows AS (
    SELECT *, CASE WHEN sale_date <= cutoff_date THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, (SELECT quantile_disc(sale_date, 0.8) FROM labelled) AS cutoff_date FROM labelled)
)"""

LINE_FIELDS_CTE = r"""line_fields AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"')
            ELSE field END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines WHERE line_no = 1 OR regexp_matches(line_text, '[^\x00-\x20]')
)"""

LANDED_CTE = f"""{LINE_FIELDS_CTE},
landed AS (
    SELECT nullif(fields[1], '') AS sale_date, nullif(fields[2], '') AS store_id,
        nullif(fields[3], '') AS product_id, {parse_integer("fields[4]")} AS units,
        {parse_double("fields[5]")} AS unit_price, {parse_integer("fields[6]")} AS on_promo,
        nullif(fields[7], '') AS category, {parse_double("fields[8]")} AS revenue,
        file_name AS source_file, arrived_at, line_no, line_text, fields
    FROM line_fields WHERE line_no <> 1
)"""

LANDED_SILVER_CTE = f"""{LANDED_CTE},
landed_silver AS (
    SELECT * EXCLUDE (line_text, fields) REPLACE (
        {parse_date("sale_date")} AS sale_date, coalesce(category, 'Sin Categoria') AS category)
    FROM landed WHERE units >= 0
)"""

PLANNED_DEMAND_CTE = f"""latest_forecasts AS (
    SELECT * FROM demand_forecasts WHERE {HAS_KEY} AND isfinite(expected_demand)
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, store_id, product_id
        ORDER BY issued_at DESC, expected_demand DESC) = 1
),
planned AS (
    SELECT sale_date, store_id, product_id, greatest(expected_demand, 0) AS expected_demand
    FROM latest_forecasts
)"""

STOCK_COUNTS_CTE = """counts AS (
    SELECT store_id, product_id, counted_on, greatest(on_hand, 0) AS on_hand
    FROM stock_counts WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id ORDER BY counted_on DESC, stock_counts.on_hand) = 1
)"""

VALID_ORDERS_CTE = "placed AS (SELECT DISTINCT * FROM restock_orders WHERE COLUMNS(*) IS NOT NULL AND units > 0)"

CURRENT_RISK_CTE = f"""current_risk AS (
    SELECT * FROM risk_history WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY sale_date, store_id, product_id
        ORDER BY processed_at DESC, stockout_prob DESC NULLS LAST, demand_p50 DESC NULLS LAST,
            demand_p95 DESC NULLS LAST, expected_stock DESC NULLS LAST) = 1
)"""


def build_scenario_paths_cte(keys: str = "store_id, product_id") -> str:
    return f"""paths AS (
    SELECT *, sum(demand) OVER (PARTITION BY {keys}, scenario_id ORDER BY sale_date) AS cum_demand,
        500 - cum_demand AS projected_stock, (projected_stock < 0)::INTEGER AS stockout
    FROM (
        SELECT sale_date, {keys}, scenario_id, sum(demand) AS demand FROM demand_scenarios
        WHERE COLUMNS(*) IS NOT NULL AND isfinite(demand) AND demand >= 0 GROUP BY ALL)
)"""
