"""DuckDB reference queries for each stream's output after all input has been processed."""

from starkeep.plans.sql import (
    CHANGED_PRODUCTS,
    ONLINE_LINES,
    WATERMARK,
    current_keys_sql,
    daily_fact_sql,
)

_CURRENT_KEYS = current_keys_sql("customer", "dw_customer"), current_keys_sql(
    "product", "dw_product"
)

STREAM_FACT_LOAD = (
    f"SELECT * FROM {daily_fact_sql(*_CURRENT_KEYS, f'order_day > {WATERMARK}')}"
)

STREAM_DAILY_ONLINE_SALES = f"""
SELECT order_day, count(DISTINCT sales_order_id) AS order_count, count(*) AS line_count,
       sum(order_qty)::BIGINT AS product_quantity, sum(line_total) AS line_total
FROM {ONLINE_LINES} GROUP BY ALL
"""

STREAM_PRODUCT_UPSERT = f"SELECT * FROM {CHANGED_PRODUCTS}"

STREAM_PRODUCT_HISTORY = """
WITH changes AS (
    SELECT DISTINCT change_id, product_id, coalesce(product_name, 'Unknown') AS product_name,
           list_price, changed_at, change_type = 'delete' AS gone
    FROM product_changes
),
effective AS (
    FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY changed_at, change_id)
    QUALIFY gone OR lag(gone, 1, true) OVER w OR product_name <> lag(product_name) OVER w
            OR list_price IS DISTINCT FROM lag(list_price) OVER w
)
SELECT change_id, product_id, product_name, list_price, changed_at AS started_at,
       lead(changed_at) OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS ended_at
FROM effective QUALIFY NOT gone
"""
