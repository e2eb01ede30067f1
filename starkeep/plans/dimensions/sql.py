"""DuckDB SQL reference implementations of the dimension queries."""

from starkeep.plans.sql import (
    EXTRACT_MEMBERS,
    INDIVIDUALS,
    ONLINE_ORDERS,
    OPEN_END_SQL,
    VALIDITY_TEXT,
    initial_dimension_sql,
    in_force,
    scd2_merge_sql,
    products,
    tracked_values_equal_sql,
)

_SELECT_FORMATTED = f"SELECT * REPLACE ({VALIDITY_TEXT}) FROM"
_MONTH_COLUMNS = (
    "month(order_date)::INT AS month_number, monthname(order_date) AS month_name"
)

CUSTOMER_DIMENSION = (
    f"{_SELECT_FORMATTED} {initial_dimension_sql('customer', INDIVIDUALS)}"
)

PRODUCT_DIMENSION = (
    f"{_SELECT_FORMATTED} {initial_dimension_sql('product', products())}"
)

CUSTOMER_SCD2_MERGE = (
    f"{_SELECT_FORMATTED} {scd2_merge_sql('customer', 'dw_customer', INDIVIDUALS)}"
)

PRODUCT_SCD2_MERGE = (
    f"{_SELECT_FORMATTED} {scd2_merge_sql('product', 'dw_product', products())}"
)

ORDER_DATE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY sales_order_id) AS date_key, sales_order_id AS date_id,
       order_date, {_MONTH_COLUMNS}
FROM {ONLINE_ORDERS}
"""

DISTINCT_ORDER_DATE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY order_date) AS date_key, order_date, {_MONTH_COLUMNS}
FROM (SELECT DISTINCT order_date FROM {ONLINE_ORDERS})
"""

PRODUCT_SNAPSHOT_DIFF = f"""
SELECT product_id,
       CASE WHEN d.product_id IS NULL THEN 'new' WHEN s.product_id IS NULL THEN 'deleted'
            ELSE 'changed' END AS change_kind,
       product_key, d.product_name AS old_name, d.current_price AS old_price,
       s.product_name AS new_name, s.current_price AS new_price
FROM (
    FROM dw_product WHERE valid_to = {OPEN_END_SQL}
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id)
) d FULL JOIN {products()} s USING (product_id)
WHERE NOT ({tracked_values_equal_sql("product", "s", "d")})
"""

CUSTOMER_CHANGES_IGNORING_CASE = f"""
SELECT customer_key, customer_id, d.first_name AS old_first_name, d.last_name AS old_last_name,
       s.first_name AS new_first_name, s.last_name AS new_last_name
FROM dw_customer d JOIN {INDIVIDUALS} s USING (customer_id)
WHERE valid_to = {OPEN_END_SQL}
  AND (lower(rtrim(d.first_name, ' ')) <> lower(rtrim(s.first_name, ' '))
       OR lower(rtrim(d.last_name, ' ')) <> lower(rtrim(s.last_name, ' ')))
"""


def _history_comparison_sql(name: str, snapshot: str) -> str:
    versions = f"FROM dw_{name} d WHERE d.{name}_id = s.{name}_id"
    matches = f"{versions} AND {tracked_values_equal_sql(name, 's', 'd')}"
    return f"""
        SELECT '{name}' AS dimension_name, {name}_id AS member_id,
               CASE WHEN NOT EXISTS ({matches}) THEN 'unseen'
                    WHEN EXISTS ({versions} AND valid_to = {OPEN_END_SQL}) THEN 'reverted'
                    ELSE 'returned' END AS change_kind,
               (SELECT max({name}_key) {matches}) AS matching_key
        FROM {snapshot} s WHERE EXISTS ({versions}) AND NOT EXISTS ({matches} AND valid_to = {OPEN_END_SQL})
    """


CHANGES_AGAINST_HISTORY = f"""
{_history_comparison_sql("product", products())} UNION ALL {_history_comparison_sql("customer", INDIVIDUALS)}
"""

_EXTRACTS_CTE = f"""
extracts AS (
    SELECT extract_date, row_number() OVER (ORDER BY extract_date) AS n,
           lag(extract_date, 1, DATE '2011-05-31') OVER (ORDER BY extract_date) AS stamp
    FROM (SELECT DISTINCT extract_date FROM customer_extracts)
),
listed AS (FROM {EXTRACT_MEMBERS} JOIN extracts USING (extract_date))"""

CUSTOMER_HISTORY_FROM_EXTRACTS = f"""
WITH {_EXTRACTS_CTE},
runs AS (
    SELECT customer_id, first_name, last_name, min(n) AS first_n, max(n) AS last_n,
           min(stamp) AS valid_from,
           CASE WHEN max(n) = (SELECT max(n) FROM extracts) THEN {OPEN_END_SQL}
                ELSE max(extract_date) END AS valid_to
    FROM (
        SELECT *, n - row_number() OVER (
            PARTITION BY customer_id, first_name, last_name ORDER BY n) AS run
        FROM listed
    ) GROUP BY customer_id, first_name, last_name, run
)
SELECT row_number() OVER (ORDER BY first_n, changed, customer_id) AS customer_key,
       customer_id, first_name, last_name, {VALIDITY_TEXT}
FROM (
    SELECT *, EXISTS (
        FROM listed m WHERE m.customer_id = r.customer_id AND m.n = r.first_n - 1) AS changed
    FROM runs r
)
"""

EXTRACT_TURNOVER = f"""
WITH {_EXTRACTS_CTE},
moves AS (
    SELECT coalesce(s.n, d.n + 1) AS n, s.n IS NOT NULL AS here, d.n IS NOT NULL AS was_there,
           {tracked_values_equal_sql("customer", "s", "d")} AS same, s.n > s.first_n AS known
    FROM (SELECT *, min(n) OVER (PARTITION BY customer_id) AS first_n FROM listed) s
    FULL JOIN listed d ON d.customer_id = s.customer_id AND d.n + 1 = s.n
)
SELECT extract_date, count(*) FILTER (here) AS members, count(*) FILTER (NOT was_there) AS added,
       count(*) FILTER (NOT was_there AND known) AS returned,
       count(*) FILTER (NOT here) AS removed,
       count(*) FILTER (here AND was_there AND NOT same) AS renamed
FROM extracts LEFT JOIN moves USING (n) GROUP BY ALL
"""

PRODUCT_HISTORY_FROM_CHANGES = f"""
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY stamp NULLS FIRST) AS n
    FROM (
        SELECT *, NULL::DATE AS stamp, false AS gone FROM {products()}
        UNION ALL
        SELECT product_id, coalesce(product_name, 'Unknown'), list_price, changed_at::DATE - 1,
               change_type = 'delete'
        FROM product_changes
        QUALIFY row_number() OVER (
            PARTITION BY product_id, changed_at::DATE ORDER BY changed_at DESC, change_id DESC) = 1
    )
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n)::INT AS version_number,
       product_name, current_price, coalesce(stamp, DATE '2011-05-31')::VARCHAR AS valid_from,
       coalesce((
           SELECT min(d.stamp) FROM events d WHERE d.product_id = s.product_id AND d.n > s.n
             AND (d.gone OR NOT ({tracked_values_equal_sql("product", "s", "d")}))
       ), {OPEN_END_SQL})::VARCHAR AS valid_to
FROM events s
WHERE NOT gone AND NOT EXISTS (
    FROM events d WHERE d.product_id = s.product_id AND d.n = s.n - 1
      AND NOT d.gone AND {tracked_values_equal_sql("product", "s", "d")})
"""

CUSTOMERS_AS_OF = f"""
{_SELECT_FORMATTED} (
    FROM dw_customer WHERE {in_force("DATE '2012-12-31'")}
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
)
"""
