"""DuckDB reference queries for the exact (non-approximate) data quality checks."""

from starkeep.plans.sql import CALENDAR_DAYS, ONLINE_ORDERS, OPEN_END_SQL

CHECK_FACT_PRIMARY_KEY = """
SELECT date_key, customer_key, product_key,
       CASE WHEN date_key IS NULL OR customer_key IS NULL OR product_key IS NULL
            THEN 'null_key' ELSE 'duplicate' END AS violation,
       count(*) AS row_count, count(DISTINCT (product_quantity, line_total)) AS distinct_measures
FROM dw_fact GROUP BY ALL HAVING violation = 'null_key' OR count(*) > 1
"""

CHECK_FACT_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, {key} AS missing_key, count(*) AS row_count,
           coalesce(sum(line_total), 0) AS line_total
    FROM dw_fact ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """
    for key, parent in (
        ("date_key", CALENDAR_DAYS),
        ("customer_key", "dw_customer"),
        ("product_key", "dw_product"),
    )
)

CHECK_SOURCE_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule_name, {column} AS missing_id, count(*) AS row_count FROM {child}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_keys}) GROUP BY {column}
    """
    for rule, child, column, parent_keys in (
        (
            "line_order",
            "src_detail",
            "sales_order_id",
            "sales_order_id FROM src_header",
        ),
        ("line_product", "src_detail", "product_id", "product_id FROM src_product"),
        (
            "order_customer",
            "src_header",
            "customer_id",
            "customer_id FROM src_customer",
        ),
        (
            "customer_person",
            "src_customer",
            "person_id",
            "business_entity_id FROM src_person",
        ),
        (
            "order_lines",
            "src_header",
            "sales_order_id",
            "sales_order_id FROM src_detail",
        ),
    )
)

CHECK_UNIQUE_VALUES = f"""
SELECT rule_name, repeated_value, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'customer_id' AS rule_name, customer_id::VARCHAR AS repeated_value, customer_key AS id
    FROM dw_customer WHERE valid_to = {OPEN_END_SQL}
    UNION ALL SELECT 'product_name', product_name, product_id FROM src_product
    UNION ALL SELECT 'order_date', strftime(order_date, '%Y-%m-%d %H:%M:%S.%f'), sales_order_id
              FROM {ONLINE_ORDERS}
) WHERE repeated_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_REQUIRED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) = count({column}) AS passed
    FROM {table}
    """
    for table, columns in (
        (
            "dw_fact",
            (
                "date_key",
                "customer_key",
                "product_key",
                "product_quantity",
                "line_total",
            ),
        ),
        ("src_person", ("first_name", "last_name")),
        ("src_product", ("product_name",)),
        ("src_header", ("customer_id",)),
        ("src_detail", ("product_id",)),
    )
    for column in columns
)

CHECK_TEXT_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {key} AS row_id,
           {limit} AS max_length, length({column})::INT AS actual_length,
           left({column}, {limit}) AS fitting_text
    FROM {table} WHERE length({column}) > {limit}
    """
    for table, key, column, limit in (
        ("src_person", "business_entity_id", "first_name", 50),
        ("src_person", "business_entity_id", "last_name", 50),
        ("src_product", "product_id", "product_name", 50),
        ("src_product", "product_id", "product_number", 25),
    )
)

CHECK_LINE_TOTALS = """
SELECT *,
       round(order_qty * unit_price * (1 - unit_price_discount), 6)::DECIMAL(38, 6)
           AS expected_total,
       CASE WHEN unit_price_discount NOT BETWEEN 0 AND 1 THEN 'bad_discount'
            WHEN line_total <> expected_total THEN 'wrong_total' END AS finding
FROM src_detail WHERE finding IS NOT NULL
"""

CHECK_EXTRACT_KEYS = """
SELECT extract_date, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (n > 1) AS repeated_ids,
       min(customer_id) FILTER (n > 1) AS first_repeated_id, max(n) = 1 AS keys_unique
FROM (SELECT *, count(*) OVER (PARTITION BY extract_date, customer_id) AS n FROM customer_extracts)
GROUP BY ALL
"""
