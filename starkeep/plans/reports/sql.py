"""DuckDB reference queries for the exact (non-approximate) reports."""

from starkeep.plans.sql import (
    DATED_FACTS,
    CALENDAR_DAYS,
    ONLINE_LINES,
    ONLINE_SALES,
    OPEN_END_SQL,
    MEASURE_SUMS,
    WATERMARK,
)

_MONTH = "year(date_sql)::INT AS year, month(date_sql)::INT AS month_number"

MONTHLY_SALES_REPORT = f"""
SELECT {_MONTH}, monthname(date_sql) AS month_name, count(*) AS fact_rows,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products, {MEASURE_SUMS}
FROM {DATED_FACTS} JOIN dw_customer USING (customer_key) JOIN dw_product USING (product_key)
GROUP BY ALL
"""

CALENDAR_SALES_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT product_id, {label} AS period_label, '{level}' AS period_level,
           count(*) AS fact_rows, {MEASURE_SUMS}
    FROM {DATED_FACTS} JOIN dw_product USING (product_key) GROUP BY ALL
    """
    for level, label in (
        ("month", "strftime(date_sql, '%Y-%m')"),
        ("year", "strftime(date_sql, '%Y')"),
        ("all", "'all'"),
    )
)

EXPORT_FLAT_SALES = f"""
SELECT {_MONTH}, date_sql, customer_id, first_name, last_name, product_id, product_name,
       current_price, product_quantity, line_total
FROM {DATED_FACTS}
LEFT JOIN dw_customer USING (customer_key) LEFT JOIN dw_product USING (product_key)
"""

DAILY_SALES_RUNNING_TOTALS = f"""
WITH days AS (
    SELECT date_sql, coalesce(sum(line_total), 0) AS sales
    FROM {CALENDAR_DAYS} LEFT JOIN dw_fact USING (date_key) GROUP BY ALL
)
SELECT date_sql, sales AS line_total,
       (SELECT sum(sales) FROM days e
        WHERE e.date_sql BETWEEN d.date_sql - 6 AND d.date_sql) AS week_total,
       (SELECT sum(sales) FROM days e
        WHERE year(e.date_sql) = year(d.date_sql) AND e.date_sql <= d.date_sql) AS year_to_date,
       (SELECT sales FROM days e WHERE e.date_sql = d.date_sql - INTERVAL 1 YEAR) AS year_before
FROM days d
"""

TOP_PRODUCTS_BY_MONTH = f"""
SELECT sales_month,
       row_number() OVER (PARTITION BY sales_month ORDER BY line_total DESC, product_id)::INT
           AS sales_rank,
       product_id, product_name, product_quantity, line_total
FROM (
    SELECT strftime(date_sql, '%Y-%m') AS sales_month, product_id, {MEASURE_SUMS}
    FROM {DATED_FACTS} JOIN dw_product USING (product_key) GROUP BY ALL
) JOIN (
    SELECT product_id, arg_max(product_name, product_key) AS product_name
    FROM dw_product GROUP BY ALL
) USING (product_id)
QUALIFY sales_rank <= 10
"""

CUSTOMER_LIFETIME_SALES = f"""
SELECT customer_id, arg_max(first_name, customer_key) AS first_name,
       arg_max(last_name, customer_key) AS last_name,
       coalesce(bool_or(valid_to = {OPEN_END_SQL}), false) AS is_current,
       min(date_sql) AS first_day, max(date_sql) AS last_day,
       count(DISTINCT date_sql) AS active_days, {MEASURE_SUMS}
FROM dw_customer LEFT JOIN {DATED_FACTS} USING (customer_key) GROUP BY ALL
"""

SALES_BY_THEN_AND_NOW_NAME = f"""
SELECT product_id, product_name AS name_then, name_now,
       count(DISTINCT product_key) AS versions_sold, {MEASURE_SUMS}
FROM dw_fact JOIN dw_product USING (product_key)
LEFT JOIN (
    SELECT product_id, arg_max(product_name, product_key) AS name_now
    FROM dw_product WHERE valid_to = {OPEN_END_SQL} GROUP BY ALL
) USING (product_id)
GROUP BY ALL
"""

PRICE_CHANGE_EFFECT = f"""
WITH lived AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from, product_key) AS n,
           (SELECT coalesce(sum(product_quantity), 0) FROM dw_fact f
            WHERE f.product_key = d.product_key)::DOUBLE / day_count AS rate
    FROM (SELECT *, least(valid_to, {WATERMARK}) - valid_from AS day_count FROM dw_product) d
    WHERE valid_to IS NOT NULL AND day_count > 0
)
SELECT b.product_key, b.product_id, b.valid_from AS change_day, a.current_price AS old_price,
       b.current_price AS new_price, a.rate AS units_per_day_before, b.rate AS units_per_day_after
FROM lived a JOIN lived b ON a.product_id = b.product_id AND a.n + 1 = b.n
WHERE a.valid_to = b.valid_from AND a.current_price <> b.current_price
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH purchases AS (
    SELECT *, min(date_trunc('month', date_sql)) OVER (PARTITION BY customer_id) AS cohort
    FROM {DATED_FACTS} JOIN dw_customer USING (customer_key)
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, date_sql)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       coalesce(sum(line_total), 0) AS line_total
FROM purchases
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
    USING (cohort)
GROUP BY ALL
"""

SAME_DAY_REPEAT_PURCHASES = f"""
SELECT order_day, customer_id, product_id, count(*) AS line_count,
       count(DISTINCT sales_order_id) AS order_count, sum(order_qty)::BIGINT AS product_quantity,
       sum(line_total) AS line_total
FROM {ONLINE_LINES} WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

MONTHLY_DISCOUNT_REPORT = f"""
SELECT *, gross_amount - net_amount AS discount_amount
FROM (
    SELECT strftime(order_day, '%Y-%m') AS order_month, product_subcategory_id,
           count(*) AS line_count, count(*) FILTER (unit_price_discount > 0) AS discounted_lines,
           sum(order_qty * unit_price) AS gross_amount,
           sum(order_qty * round(unit_price * (1 - unit_price_discount), 4)) AS net_amount
    FROM {ONLINE_LINES} JOIN src_product USING (product_id)
    WHERE unit_price_discount BETWEEN 0 AND 1 GROUP BY ALL
)
"""

WATERMARK_SKIPPED_ORDERS = f"""
WITH delays AS (
    SELECT greatest(modified_date::DATE - order_day, 0)::INT AS days_late,
           count(DISTINCT sales_order_id) AS order_count, coalesce(sum(line_total), 0) AS line_total
    FROM {ONLINE_SALES} GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.order_count), 0)::BIGINT AS orders_still_missed,
       coalesce(sum(e.line_total), 0) AS total_still_missed
FROM delays d LEFT JOIN delays e ON e.days_late > d.days_late GROUP BY ALL
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT sales_order_id, product_id FROM {ONLINE_LINES})
    WHERE product_id IS NOT NULL
)
SELECT *, orders_both::DOUBLE * (SELECT count(DISTINCT sales_order_id) FROM entries)
          / (orders_a::DOUBLE * orders_b) AS lift
FROM (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
           a.orders AS orders_a, b.orders AS orders_b
    FROM entries a JOIN entries b USING (sales_order_id)
    WHERE a.product_id < b.product_id GROUP BY ALL HAVING count(*) > 1
)
"""
