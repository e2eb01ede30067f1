"""DuckDB SQL equivalents of the individual load steps."""

from starkeep.plans.sql import (
    INDIVIDUALS,
    NAME_COLUMNS,
    ONLINE_LINES,
    ONLINE_ORDERS,
    OPEN_END_SQL,
    STAR_COLUMNS,
    STORED_ROW_COUNTS,
    VALIDITY_TEXT,
    WATERMARK,
    current_keys_sql,
    scd2_merge_sql,
    products,
    tracked_values_equal_sql,
)

SCAN_TABLE = "SELECT * FROM dw_fact"

CREATE_STAR = CLEAR_TABLES = f"""
SELECT c.*, 0::BIGINT AS row_count, stored_rows
FROM {STAR_COLUMNS} c JOIN {STORED_ROW_COUNTS} USING (table_name)
"""

APPEND_SELECT = f"""
SELECT * REPLACE ({VALIDITY_TEXT}) FROM dw_product
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dw_product)
           + row_number() OVER (ORDER BY product_id),
       product_id, product_name, NULL, NULL, NULL
FROM {products()} ANTI JOIN dw_product USING (product_id)
"""

PROJECT = f"SELECT * FROM {products()}"

FILTER_EQUAL = f"SELECT * FROM {ONLINE_ORDERS}"

FILTER_NULLS = (
    "SELECT * FROM src_customer WHERE person_id IS NOT NULL AND store_id IS NULL"
)

FILTER_THROUGH = f"SELECT * FROM {ONLINE_ORDERS} WHERE order_date < '2014-01-01'"

FILTER_AFTER = f"SELECT * FROM {ONLINE_ORDERS} WHERE order_date >= {WATERMARK} + 1"

FILL_UNKNOWN = f"SELECT business_entity_id, {NAME_COLUMNS} FROM src_person"

SET_CONSTANTS = f"""
SELECT *, '2011-05-31' AS valid_from, '9999-12-31' AS valid_to FROM {INDIVIDUALS}
"""

COMPUTED_COLUMNS = """
SELECT *, round(unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS actual_unit_price
FROM src_detail
"""

CONFORM = """
SELECT * REPLACE (order_date::DATE AS order_date, modified_date::DATE AS modified_date)
FROM src_header
"""

JOIN_INNER = f"""
SELECT customer_id, {NAME_COLUMNS} FROM src_customer JOIN src_person ON person_id = business_entity_id
"""

JOIN_INNER_CHAIN = f"""
SELECT d.*, customer_id
FROM src_detail d JOIN {ONLINE_ORDERS} USING (sales_order_id)
JOIN src_product USING (product_id) JOIN src_customer USING (customer_id)
"""

LOOKUP_FIRST_KEY = f"""
SELECT sales_order_id, customer_id, min(customer_key) AS customer_key
FROM {ONLINE_ORDERS} LEFT JOIN dw_customer USING (customer_id) GROUP BY ALL
"""

LOOKUP_CURRENT_KEY = f"""
SELECT sales_order_id, customer_id, customer_key
FROM {ONLINE_ORDERS} LEFT JOIN {current_keys_sql("customer", "dw_customer")} USING (customer_id)
"""

SEMI_JOIN = f"SELECT * FROM {products()} SEMI JOIN dw_product USING (product_id)"

ANTI_JOIN = f"SELECT * FROM {INDIVIDUALS} ANTI JOIN dw_customer USING (customer_id)"

ATTACH_SCALAR = f"""
SELECT sales_order_id, order_day, {WATERMARK} AS watermark,
       (order_day - {WATERMARK})::INT AS days_beyond
FROM {ONLINE_ORDERS}
"""

SUM_TO_GRAIN = f"""
SELECT order_day, customer_id, product_id, sum(order_qty)::BIGINT AS product_quantity,
       sum(line_total) AS line_total
FROM {ONLINE_LINES} GROUP BY ALL
"""

EXCEPT_KEYS = """
SELECT min(side) AS only_in, product_id
FROM (
    SELECT 'source' AS side, product_id FROM src_product
    UNION SELECT 'warehouse', product_id FROM dw_product
) GROUP BY product_id HAVING count(*) = 1
"""

EXCEPT_ROWS = f"""
SELECT s.* FROM {products()} s JOIN dw_product d USING (product_id)
GROUP BY ALL HAVING NOT bool_or({tracked_values_equal_sql("product", "s", "d")})
"""


def _date_parts_sql(day: str) -> str:
    return f"""month({day})::INT AS month_number, monthname({day}) AS month_name,
               year({day})::INT AS year, day({day})::INT AS day_of_month"""


DATE_PARTS = f"SELECT sales_order_id, order_day, {_date_parts_sql('order_day')} FROM {ONLINE_ORDERS}"

SHIFT_DATE = f"""
SELECT sales_order_id, order_day - 1 AS day_before,
       (order_day + INTERVAL 1 YEAR)::DATE AS year_after, order_date + INTERVAL 1 HOUR AS hour_after
FROM {ONLINE_ORDERS}
"""

UPDATE_WHERE = """
SELECT * REPLACE (
    CASE WHEN corrected THEN round(unit_price_discount * 0.01, 4)
         ELSE unit_price_discount END::DECIMAL(19, 4) AS unit_price_discount)
FROM (SELECT *, unit_price_discount > 1 AND unit_price_discount <= 100 AS corrected FROM src_detail)
"""

ASSIGN_KEYS = """
SELECT *, row_number() OVER (
    ORDER BY sales_order_id, product_id NULLS FIRST, order_qty, unit_price, unit_price_discount,
             line_total) AS line_key
FROM src_detail
"""

CALENDAR_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY date_sql) AS date_key, date_sql, {_date_parts_sql("date_sql")}
FROM (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS date_sql
    FROM {ONLINE_ORDERS}
)
"""

_MERGED = f"""
SELECT * REPLACE ({VALIDITY_TEXT})
FROM {scd2_merge_sql("product", "dw_product", products())} m"""
_WAS_OPEN = f"FROM dw_product WHERE valid_to = {OPEN_END_SQL}"
_OPENED = f"{_MERGED} WHERE product_key NOT IN (SELECT product_key FROM dw_product)"
_CLOSED = f"""{_MERGED}
WHERE m.valid_to <> {OPEN_END_SQL} AND product_key IN (SELECT product_key {_WAS_OPEN})"""

SCD2_INSERT_NEW = f"{_OPENED} AND product_id NOT IN (SELECT product_id {_WAS_OPEN})"

SCD2_INSERT_CHANGED = f"{_OPENED} AND product_id IN (SELECT product_id {_WAS_OPEN})"

SCD2_CLOSE_DELETED = (
    f"{_CLOSED} AND product_id NOT IN (SELECT product_id FROM src_product)"
)

SCD2_CLOSE_CHANGED = f"{_CLOSED} AND product_id IN (SELECT product_id FROM src_product)"

SCD2_DETECT_CHANGED = f"""
SELECT customer_key, s.* FROM {INDIVIDUALS} s JOIN dw_customer d USING (customer_id)
WHERE valid_to = {OPEN_END_SQL} AND NOT ({tracked_values_equal_sql("customer", "s", "d")})
"""
