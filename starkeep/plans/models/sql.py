"""DuckDB reference SQL for the model queries that have exact expected results."""

from starkeep.plans.sql import DATED_FACTS, WATERMARK

DURABLE_CUSTOMER_IDENTITY = """
WITH RECURSIVE links AS (
    SELECT customer_id, person_id FROM src_customer
    UNION SELECT customer_id, person_id FROM customer_extracts
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM links
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN links a ON a.customer_id = r.other JOIN links b USING (person_id)
),
identities AS (SELECT customer_id, min(other) AS durable_id FROM reached GROUP BY ALL)
SELECT customer_id, durable_id, accounts, persons
FROM identities JOIN (
    SELECT durable_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT person_id) AS persons
    FROM identities JOIN links USING (customer_id) GROUP BY ALL
) USING (durable_id)
"""

PRODUCT_DEMAND_FORECAST = f"""
WITH sales AS (
    SELECT product_id, 24 - date_diff('month', date_sql, {WATERMARK}) AS n, product_quantity
    FROM {DATED_FACTS} JOIN dw_product USING (product_key)
),
points AS (
    SELECT product_id, n, coalesce(sum(product_quantity), 0) AS units
    FROM (SELECT DISTINCT product_id, unnest(range(1, 25)) AS n FROM sales s
          WHERE s.n BETWEEN 1 AND 24)
    LEFT JOIN sales USING (product_id, n) GROUP BY ALL
)
SELECT product_id, y::BIGINT AS total_units, round(rise / spread, 6) + 0.0 AS monthly_trend,
       round(greatest((y * spread + (24 * 25 - x) * rise) / (24 * spread), 0), 6) AS forecast_units
FROM (
    SELECT product_id, sum(n) AS x, sum(units) AS y, 24 * sum(n * units) - x * y AS rise,
           24 * sum(n * n) - x * x AS spread
    FROM points GROUP BY product_id
)
"""
