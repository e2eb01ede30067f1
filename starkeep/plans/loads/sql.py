"""DuckDB reference SQL for the expected results of the load queries."""

from starkeep.plans.sql import (
    CHANGED_PRODUCTS,
    EXTRACT_MEMBERS,
    INDIVIDUALS,
    ONLINE_LINES,
    ONLINE_ORDERS,
    ONLINE_SALES,
    OPEN_END_SQL,
    STAR_COLUMNS,
    STORED_ROW_COUNTS,
    MEASURE_SUMS,
    WATERMARK,
    current_keys_sql,
    daily_fact_sql,
    initial_dimension_sql,
    in_force,
    scd2_merge_sql,
    products,
)

_CUSTOMERS = initial_dimension_sql("customer", INDIVIDUALS)
_PRODUCTS = initial_dimension_sql("product", products())
_MERGED_CUSTOMERS = scd2_merge_sql("customer", "dw_customer", INDIVIDUALS)
_MERGED_PRODUCTS = scd2_merge_sql("product", "dw_product", products())
_STORED_KEYS = current_keys_sql("customer", "dw_customer"), current_keys_sql(
    "product", "dw_product"
)
_MERGED_KEYS = (
    current_keys_sql("customer", _MERGED_CUSTOMERS),
    current_keys_sql("product", _MERGED_PRODUCTS),
)
_THIRTY_YEARS = "2010-01-01", "2039-12-30"
_INITIAL_LOAD_FILTER = "order_day <= '2013-12-31'"
_INCREMENTAL_FILTER = f"order_day > {WATERMARK}"
_IS_INDIVIDUAL = (
    f"coalesce(customer_id IN (SELECT customer_id FROM {INDIVIDUALS}), false)"
)
_IS_PRODUCT = "coalesce(product_id IN (SELECT product_id FROM src_product), false)"

FULL_LOAD = (
    f"SELECT * FROM {daily_fact_sql(_CUSTOMERS, _PRODUCTS, 'true', *_THIRTY_YEARS)}"
)

HISTORY_RELOAD = f"""
SELECT f.*, product_name, '2011-05-31' AS product_valid_from, '2099-12-31' AS product_valid_to
FROM {daily_fact_sql(_CUSTOMERS, _PRODUCTS, _INITIAL_LOAD_FILTER, *_THIRTY_YEARS)} f
JOIN {_PRODUCTS} USING (product_key)
"""

LINE_FACT_LOAD = f"""
SELECT date_key, customer_key, product_key, order_qty, line_total, unit_price,
       unit_price_discount AS discount,
       round(unit_price * (1 - unit_price_discount), 4)::DECIMAL(19, 4) AS actual_unit_price
FROM src_detail
JOIN (SELECT *, row_number() OVER (ORDER BY sales_order_id) AS date_key FROM {ONLINE_ORDERS})
    USING (sales_order_id)
JOIN (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM src_customer JOIN src_person ON person_id = business_entity_id
) USING (customer_id)
JOIN {_PRODUCTS} USING (product_id)
"""

INITIAL_LOAD = f"""
SELECT *, DATE '2013-12-31' AS last_updated FROM {daily_fact_sql(_CUSTOMERS, _PRODUCTS, _INITIAL_LOAD_FILTER)}
"""

INCREMENTAL_LOAD = f"""
SELECT *, DATE '2014-12-31' AS last_updated FROM {daily_fact_sql(*_MERGED_KEYS, _INCREMENTAL_FILTER)}
"""

_LAST_EXTRACT = f"""(
    FROM {EXTRACT_MEMBERS} WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)
)"""
_CUTOFF = "DATE '2013-12-31'"
_SECOND_LOAD_KEYS = current_keys_sql("customer", "customers"), current_keys_sql(
    "product", "products"
)

INITIAL_THEN_INCREMENTAL_LOAD = f"""
WITH customers AS {scd2_merge_sql("customer", _CUSTOMERS, _LAST_EXTRACT, _CUTOFF)},
     products AS {scd2_merge_sql("product", _PRODUCTS, products(CHANGED_PRODUCTS), _CUTOFF)}
SELECT f.*, product_name, last_name
FROM (
    SELECT *, 1::BIGINT AS load_id FROM {daily_fact_sql(_CUSTOMERS, _PRODUCTS, _INITIAL_LOAD_FILTER)}
    UNION ALL
    SELECT *, 2 FROM {daily_fact_sql(*_SECOND_LOAD_KEYS, "year(order_day) = 2014")}
) f JOIN products USING (product_key) JOIN customers USING (customer_key)
"""


def _star_summary_sql(product_table: str, customer_table: str, fact_table: str) -> str:
    dimension_counts = f"count(*) AS row_count, count(*) FILTER (valid_to = {OPEN_END_SQL}) AS open_rows"
    return f"""(
        SELECT 'dw_product' AS table_name, {dimension_counts}, max(product_key) AS max_key,
               NULL::DECIMAL(38, 6) AS line_total FROM {product_table}
        UNION ALL SELECT 'dw_customer', {dimension_counts}, max(customer_key), NULL FROM {customer_table}
        UNION ALL SELECT 'dw_fact', count(*), NULL, NULL, sum(line_total) FROM {fact_table}
    )"""


_FACT_AFTER_INCREMENT = f"(FROM dw_fact UNION ALL FROM {daily_fact_sql(*_MERGED_KEYS, _INCREMENTAL_FILTER)})"

INCREMENTAL_LOAD_RESTART = f"""
SELECT 'stopped' AS phase, *, {WATERMARK} AS last_updated
FROM {_star_summary_sql("dw_product", "dw_customer", "dw_fact")}
UNION ALL
SELECT unnest(['retried', 'repeated']), *, DATE '2014-12-31'
FROM {_star_summary_sql(_MERGED_PRODUCTS, _MERGED_CUSTOMERS, _FACT_AFTER_INCREMENT)}
"""

CURRENT_KEY_FACT_APPEND = f"""
SELECT *, false AS appended FROM dw_fact
UNION ALL SELECT *, true FROM {daily_fact_sql(*_STORED_KEYS, _INCREMENTAL_FILTER)}
"""

_INITIALLY_REJECTED_FILTER = f"""{_INCREMENTAL_FILTER} AND NOT (
    customer_id IN (SELECT customer_id FROM {_STORED_KEYS[0]})
    AND product_id IN (SELECT product_id FROM {_STORED_KEYS[1]}))"""

REJECT_REPLAY = (
    f"SELECT * FROM {daily_fact_sql(*_MERGED_KEYS, _INITIALLY_REJECTED_FILTER)}"
)

_POINT_IN_TIME_LINES = f"""(
    SELECT *,
        (SELECT max(customer_key) FROM dw_customer d
         WHERE d.customer_id = l.customer_id AND {in_force("order_day")}) AS customer_key,
        (SELECT max(product_key) FROM dw_product d
         WHERE d.product_id = l.product_id AND {in_force("order_day")}) AS product_key
    FROM {ONLINE_LINES} l
)"""

POINT_IN_TIME_FACT = f"""
SELECT sales_order_id, order_day, l.product_id, line_total, customer_key, product_key,
       current_price AS price_then
FROM {_POINT_IN_TIME_LINES} l LEFT JOIN dw_product USING (product_key)
"""

LATE_SALES_UPSERT = f"""
SELECT date_key, customer_key, product_key, {MEASURE_SUMS},
       CASE WHEN bool_and(late) THEN 'inserted' ELSE 'updated' END AS outcome
FROM (
    SELECT *, false AS late FROM dw_fact
    UNION ALL
    SELECT order_day - DATE '2010-12-31', customer_key, product_key, order_qty, line_total, true
    FROM {_POINT_IN_TIME_LINES}
    WHERE order_day <= {WATERMARK} AND modified_date::DATE > {WATERMARK}
      AND order_day BETWEEN '2011-01-01' AND '2014-12-30'
      AND customer_key IS NOT NULL AND product_key IS NOT NULL
) GROUP BY ALL HAVING bool_or(late)
"""

NIGHTLY_LOAD = f"""
WITH sales AS (
    SELECT *, order_day <= {WATERMARK} AND customer_key NOT NULL AND product_key NOT NULL AS as_then
    FROM {_POINT_IN_TIME_LINES}
    WHERE order_day BETWEEN '2011-01-01' AND '2014-12-31'
      AND greatest(order_day, modified_date::DATE) > {WATERMARK}
), keyed AS (
    SELECT order_day - DATE '2010-12-31' AS date_key,
           if(as_then, s.customer_key, c.customer_key) AS customer_key,
           if(as_then, s.product_key, p.product_key) AS product_key, order_qty, line_total
    FROM sales s
    LEFT JOIN {_MERGED_KEYS[0]} c USING (customer_id)
    LEFT JOIN {_MERGED_KEYS[1]} p USING (product_id)
)
SELECT date_key, customer_key, product_key, {MEASURE_SUMS}
FROM (
    SELECT *, false AS added FROM dw_fact
    UNION ALL SELECT *, true FROM keyed WHERE customer_key NOT NULL AND product_key NOT NULL
) GROUP BY ALL HAVING bool_or(added)
"""

PROVISION_WAREHOUSE = f"""
SELECT 'new' AS warehouse, *, 0::BIGINT AS row_count FROM {STAR_COLUMNS}
UNION ALL
SELECT 'stored', c.*, stored_rows FROM {STAR_COLUMNS} c JOIN {STORED_ROW_COUNTS} USING (table_name)
"""

ENFORCE_INCREMENT_LIMITS = f"""
SELECT *, {WATERMARK} AS last_updated FROM (
    SELECT 'dw_fact' AS table_name, 'product_quantity' AS column_name,
           date_key, customer_key, product_key, product_quantity AS actual_size
    FROM {daily_fact_sql(*_MERGED_KEYS, _INCREMENTAL_FILTER)}
    WHERE product_quantity NOT BETWEEN -2147483648 AND 2147483647
    UNION ALL
    SELECT 'dw_product', 'product_name', NULL, NULL, product_key, length(product_name)
    FROM {_MERGED_PRODUCTS} ANTI JOIN dw_product USING (product_key)
    WHERE length(product_name) > 50
    UNION ALL
    SELECT 'dw_customer', name, NULL, customer_key, NULL, length(text)
    FROM (
        SELECT customer_key, unnest(['first_name', 'last_name']) AS name,
               unnest([first_name, last_name]) AS text
        FROM {_MERGED_CUSTOMERS} ANTI JOIN dw_customer USING (customer_key)
    ) WHERE length(text) > 50
)
"""

COMPARE_WAREHOUSES = f"""
WITH kept AS (
    SELECT CASE WHEN date_key BETWEEN 1 AND 1460 THEN DATE '2010-12-31' + date_key::INT END
               AS sales_day, customer_id, product_id, {MEASURE_SUMS}
    FROM (FROM dw_fact UNION ALL FROM {daily_fact_sql(*_MERGED_KEYS, _INCREMENTAL_FILTER)})
    LEFT JOIN {_MERGED_CUSTOMERS} USING (customer_key)
    LEFT JOIN {_MERGED_PRODUCTS} USING (product_key) GROUP BY ALL
), rebuilt AS (
    SELECT order_day AS sales_day, customer_id, product_id,
           sum(order_qty)::BIGINT AS product_quantity, sum(line_total) AS line_total
    FROM {ONLINE_LINES}
    WHERE {_IS_INDIVIDUAL} AND {_IS_PRODUCT} AND order_day BETWEEN '2010-01-01' AND '2039-12-30'
    GROUP BY ALL
)
SELECT coalesce(k.sales_day, r.sales_day) AS sales_day,
       coalesce(k.customer_id, r.customer_id) AS customer_id,
       coalesce(k.product_id, r.product_id) AS product_id,
       CASE WHEN r.line_total IS NULL THEN 'only_kept' WHEN k.line_total IS NULL THEN 'only_rebuilt'
            ELSE 'changed' END AS difference,
       k.product_quantity AS kept_quantity, k.line_total AS kept_total,
       r.product_quantity AS rebuilt_quantity, r.line_total AS rebuilt_total
FROM kept k FULL JOIN rebuilt r ON k.sales_day IS NOT DISTINCT FROM r.sales_day
    AND k.customer_id IS NOT DISTINCT FROM r.customer_id
    AND k.product_id IS NOT DISTINCT FROM r.product_id
WHERE k.product_quantity IS DISTINCT FROM r.product_quantity OR k.line_total <> r.line_total
"""

LOAD_RECONCILIATION = f"""
SELECT order_month, outcome, count(*) AS line_count, sum(order_qty)::BIGINT AS product_quantity,
       sum(amount) AS line_total, sum(amount) FILTER (outcome = 'loaded') AS fact_total
FROM (
    SELECT order_qty, line_total AS amount,
           coalesce(strftime(order_date, '%Y-%m'), 'none') AS order_month,
           CASE WHEN order_date IS NULL THEN 'no_order'
                WHEN online_order_flag IS NOT TRUE THEN 'not_online'
                WHEN year(order_date) > 2013 THEN 'after_cutoff'
                WHEN year(order_date) >= 2011 AND {_IS_INDIVIDUAL} AND {_IS_PRODUCT} THEN 'loaded'
                ELSE 'rejected' END AS outcome
    FROM src_detail LEFT JOIN src_header USING (sales_order_id)
) GROUP BY ALL
"""

STRICT_LOAD_GATE = f"""
WITH sales AS (FROM {ONLINE_SALES} WHERE {_INITIAL_LOAD_FILTER})
SELECT *, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'date_key' AS rule_name, count(*) AS violations FROM sales WHERE year(order_day) < 2011
    UNION ALL SELECT 'customer_key', count(*) FROM sales WHERE NOT {_IS_INDIVIDUAL}
    UNION ALL SELECT 'product_key', count(*) FROM sales WHERE NOT {_IS_PRODUCT}
    UNION ALL SELECT 'customer_name', count(*) FROM {INDIVIDUALS}
              WHERE length(first_name) > 50 OR length(last_name) > 50
    UNION ALL SELECT 'product_name', count(*) FROM src_product WHERE length(product_name) > 50
)
"""

SALES_EXTRACT = f"""
SELECT sales_order_id, order_day, customer_id,
       CASE WHEN {_IS_PRODUCT} THEN product_id END AS product_id,
       order_qty::INT AS product_quantity, line_total
FROM {ONLINE_SALES}
"""

REJECTED_SALES = f"""
SELECT * FROM (
    SELECT sales_order_id, order_day, customer_id, product_id, order_qty, line_total,
           CASE WHEN order_qty IS NULL THEN 'no_lines'
                WHEN NOT {_IS_PRODUCT} THEN 'unknown_product'
                WHEN NOT {_IS_INDIVIDUAL} THEN 'not_individual'
                WHEN order_day NOT BETWEEN '2011-01-01' AND '2014-12-30' THEN 'outside_calendar'
           END AS reason
    FROM {ONLINE_SALES}
) WHERE reason IS NOT NULL
"""

_FIRST_KEYS = (
    "(SELECT customer_id, min(customer_key) AS customer_key FROM dw_customer GROUP BY ALL)",
    "(SELECT product_id, min(product_key) AS product_key FROM dw_product GROUP BY ALL)",
)

FIRST_KEY_FACT = f"SELECT * FROM {daily_fact_sql(*_FIRST_KEYS, 'true', *_THIRTY_YEARS)}"

STRICT_KEY_LOOKUP = """
SELECT sales_order_id, product_id, line_total, CASE WHEN n = 1 THEN lowest END AS product_key,
       coalesce(n, 0) AS match_count,
       CASE WHEN n = 1 THEN 'found' WHEN n > 1 THEN 'ambiguous' ELSE 'missing' END AS lookup_status
FROM src_detail
LEFT JOIN (
    SELECT product_id, count(*) AS n, min(product_key) AS lowest FROM dw_product GROUP BY ALL
) USING (product_id)
"""
