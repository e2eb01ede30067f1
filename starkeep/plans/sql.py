"""DuckDB SQL subqueries shared by the `sql` modules of several subpackages."""

OPEN_END_SQL = "DATE '9999-12-31'"
WATERMARK = "(SELECT max(last_updated) FROM dw_watermark)"
VALIDITY_TEXT = "valid_from::VARCHAR AS valid_from, valid_to::VARCHAR AS valid_to"
MEASURE_SUMS = """coalesce(sum(product_quantity), 0)::BIGINT AS product_quantity,
       coalesce(sum(line_total), 0) AS line_total"""

TRACKED_COLUMNS = {
    "customer": ("first_name", "last_name"),
    "product": ("product_name", "current_price"),
}
NAME_COLUMNS = """coalesce(first_name, 'Unknown') AS first_name,
           coalesce(last_name, 'Unknown') AS last_name"""

INDIVIDUALS = f"""(
    SELECT customer_id, {NAME_COLUMNS}
    FROM src_customer JOIN src_person ON person_id = business_entity_id WHERE store_id IS NULL
)"""
ONLINE_ORDERS = (
    "(SELECT *, order_date::DATE AS order_day FROM src_header WHERE online_order_flag)"
)
ONLINE_LINES = f"(SELECT * FROM {ONLINE_ORDERS} JOIN src_detail USING (sales_order_id))"
ONLINE_SALES = (
    f"(SELECT * FROM {ONLINE_ORDERS} LEFT JOIN src_detail USING (sales_order_id))"
)
EXTRACT_MEMBERS = f"""(
    SELECT DISTINCT extract_date, customer_id, {NAME_COLUMNS}
    FROM customer_extracts WHERE person_id IS NOT NULL AND store_id IS NULL
)"""
CALENDAR_DAYS = """(
    SELECT n AS date_key, DATE '2010-12-31' + n::INT AS date_sql FROM range(1, 1461) keys(n)
)"""
DATED_FACTS = f"(SELECT * FROM dw_fact JOIN {CALENDAR_DAYS} USING (date_key))"
CHANGED_PRODUCTS = """(
    SELECT product_id, product_name, list_price, change_id AS last_change_id
    FROM (
        SELECT * FROM product_changes
        QUALIFY row_number() OVER (
            PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) = 1
    ) WHERE change_type <> 'delete'
    UNION ALL
    SELECT product_id, product_name, list_price, NULL
    FROM src_product ANTI JOIN product_changes USING (product_id)
)"""
STORED_ROW_COUNTS = """(
    SELECT 'dw_date' AS table_name, 0 AS stored_rows
    UNION ALL SELECT 'dw_product', count(*) FROM dw_product
    UNION ALL SELECT 'dw_customer', count(*) FROM dw_customer
    UNION ALL SELECT 'dw_fact', count(*) FROM dw_fact
    UNION ALL SELECT 'dw_watermark', count(*) FROM dw_watermark
)"""
STAR_COLUMNS = """(
    SELECT table_name, column_name, ordinal_position::INT AS column_position,
           replace(lower(data_type), 'varchar', 'string') AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('dw_product', 'dw_customer', 'dw_fact', 'dw_watermark')
    UNION ALL
    SELECT 'dw_date', * FROM (VALUES
        ('date_key', 1, 'bigint'), ('date_sql', 2, 'date'), ('month_number', 3, 'int'),
        ('month_name', 4, 'string'), ('year', 5, 'int'), ('day_of_month', 6, 'int'))
)"""


def products(table: str = "src_product") -> str:
    """Build a subquery that selects the product snapshot from `table`."""
    return f"""(
        SELECT product_id, coalesce(product_name, 'Unknown') AS product_name,
               list_price AS current_price
        FROM {table}
    )"""


def initial_dimension_sql(dimension: str, snapshot: str) -> str:
    """Build a subquery for `dimension` after an initial load of `snapshot`."""
    return f"""(
        SELECT row_number() OVER (ORDER BY {dimension}_id) AS {dimension}_key, *,
               DATE '2011-05-31' AS valid_from, {OPEN_END_SQL} AS valid_to
        FROM {snapshot}
    )"""


def tracked_values_equal_sql(dimension: str, left: str, right: str) -> str:
    """Build a null-safe equality predicate on the tracked columns of aliases `left` and `right`."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}"
        for c in TRACKED_COLUMNS[dimension]
    )


def scd2_merge_sql(
    dimension: str, target: str, snapshot: str, merge_date: str = WATERMARK
) -> str:
    """Build a subquery for the SCD2 merge of `snapshot` into `target` on `merge_date`."""
    is_unchanged = f"s.{dimension}_id = d.{dimension}_id AND {tracked_values_equal_sql(dimension, 's', 'd')}"
    return f"""(
        WITH held AS MATERIALIZED (FROM {target}), today AS MATERIALIZED (FROM {snapshot}),
             running AS (FROM held WHERE valid_to = {OPEN_END_SQL})
        SELECT * REPLACE (
            CASE WHEN valid_to = {OPEN_END_SQL} AND NOT EXISTS (FROM today s WHERE {is_unchanged})
                 THEN {merge_date} ELSE valid_to END AS valid_to)
        FROM held d
        UNION ALL
        SELECT (SELECT coalesce(max({dimension}_key), 0) FROM held) + row_number() OVER (
                   ORDER BY {dimension}_id IN (SELECT {dimension}_id FROM running), {dimension}_id),
               {dimension}_id, {", ".join(TRACKED_COLUMNS[dimension])}, {merge_date}, {OPEN_END_SQL}
        FROM today s WHERE NOT EXISTS (FROM running d WHERE {is_unchanged})
    )"""


def current_keys_sql(dimension: str, versions: str) -> str:
    """Build a surrogate key lookup for business keys with exactly one open version."""
    return f"""(
        SELECT {dimension}_id, min({dimension}_key) AS {dimension}_key FROM {versions}
        WHERE valid_to = {OPEN_END_SQL} GROUP BY ALL HAVING count(*) = 1
    )"""


def daily_fact_sql(
    customer_keys: str,
    product_keys: str,
    date_filter: str,
    start: str = "2011-01-01",
    end: str = "2014-12-30",
) -> str:
    """Build a subquery that aggregates online order lines by date, customer and product key.

    Only lines that match `date_filter` and fall in the calendar range `start` to `end` are included.
    """
    return f"""(
        SELECT (order_day - DATE '{start}' + 1)::BIGINT AS date_key, customer_key, product_key,
               sum(order_qty)::BIGINT AS product_quantity, sum(line_total) AS line_total
        FROM {ONLINE_LINES} JOIN {customer_keys} USING (customer_id) JOIN {product_keys} USING (product_id)
        WHERE order_day BETWEEN '{start}' AND '{end}' AND {date_filter}
        GROUP BY ALL
    )"""


def in_force(day: str) -> str:
    """Build a predicate that checks whether a version is effective on `day`."""
    return f"""{day} <= valid_to
        AND ({day} > valid_from OR ({day} = valid_from AND valid_from = '2011-05-31'))"""
