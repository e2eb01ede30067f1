"""DuckDB reference SQL for the expected results of the maintenance queries."""

from starkeep.plans.sql import (
    DATED_FACTS,
    OPEN_END_SQL,
    MEASURE_SUMS,
    VALIDITY_TEXT,
    in_force,
)


def _history_audit_sql(name: str) -> str:
    return f"""
        SELECT '{name}' AS dimension_name, {name}_key AS version_key, finding,
               {name}_id AS member_id
        FROM (
            SELECT *, 'undated' AS finding FROM dw_{name}
            WHERE valid_from IS NULL OR valid_to IS NULL
            UNION ALL SELECT *, 'inverted' FROM dw_{name} WHERE valid_to < valid_from
            UNION ALL SELECT *, 'several_open' FROM dw_{name} WHERE valid_to = {OPEN_END_SQL}
                      QUALIFY count(*) OVER (PARTITION BY {name}_id) > 1
            UNION ALL SELECT *, CASE sign(valid_from - max(valid_to) OVER earlier)
                                     WHEN -1 THEN 'overlap' WHEN 1 THEN 'gap' END
                      FROM dw_{name} WHERE valid_from <= valid_to
                      WINDOW earlier AS (PARTITION BY {name}_id ORDER BY valid_from, {name}_key
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) WHERE finding IS NOT NULL
    """


HISTORY_AUDIT = (
    f"{_history_audit_sql('product')} UNION ALL {_history_audit_sql('customer')}"
)

HISTORY_REPAIR = """
SELECT customer_key, customer_id, first_name, last_name, valid_from::VARCHAR AS valid_from,
       least(d.valid_to, next_start)::VARCHAR AS valid_to,
       coalesce(next_start < d.valid_to, false) AS repaired
FROM dw_customer d
LEFT JOIN (
    SELECT customer_key, lead(valid_from) OVER (
        PARTITION BY customer_id ORDER BY valid_from, customer_key) AS next_start
    FROM dw_customer WHERE valid_from <= valid_to
) USING (customer_key)
"""

HISTORY_COMPACTION = """
WITH marked AS (
    SELECT *, coalesce(valid_from <= valid_to, false) AS dated,
           (SELECT count(*) FROM dw_fact f WHERE f.product_key = d.product_key) AS facts
    FROM dw_product d
),
started AS (
    SELECT *, (dated AND valid_from = lag(valid_to) OVER w
               AND product_name = lag(product_name) OVER w
               AND current_price IS NOT DISTINCT FROM lag(current_price) OVER w
              ) IS NOT TRUE AS starts
    FROM marked WINDOW w AS (PARTITION BY product_id, dated ORDER BY valid_from, product_key)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (
        PARTITION BY product_id ORDER BY dated, valid_from, product_key) AS run
    FROM started
)
SELECT min(product_key) FILTER (starts) AS product_key, product_id, product_name, current_price,
       (min(valid_from) FILTER (starts))::VARCHAR AS valid_from,
       last(r.valid_to ORDER BY r.valid_from, r.product_key)::VARCHAR AS valid_to,
       count(*) AS versions, sum(facts)::BIGINT AS fact_rows
FROM numbered r GROUP BY product_id, product_name, current_price, run
"""


def _key_mapping_sql(name: str) -> str:
    return f"""(
        SELECT {name}_key, row_number() OVER (ORDER BY {name}_id, {name}_key) AS n FROM dw_{name}
    )"""


REKEY_WAREHOUSE = f"""
SELECT date_key, c.n AS customer_key, p.n AS product_key, product_quantity, line_total
FROM dw_fact
LEFT JOIN {_key_mapping_sql("customer")} c USING (customer_key)
LEFT JOIN {_key_mapping_sql("product")} p USING (product_key)
"""


def _rollback_sql(name: str) -> str:
    return f"""
        SELECT '{name}' AS dimension_name, {name}_key AS version_key, {name}_id AS member_id,
               valid_from::VARCHAR AS valid_from,
               CASE WHEN {name}_key = max({name}_key) FILTER (d.valid_to >= '2012-12-31')
                                      OVER (PARTITION BY {name}_id)
                    THEN {OPEN_END_SQL} ELSE d.valid_to END::VARCHAR AS valid_to,
               (SELECT count(*) FROM dw_fact f
                WHERE f.{name}_key = d.{name}_key AND (date_key > 731) IS NOT TRUE) AS fact_rows
        FROM dw_{name} d WHERE (d.valid_from >= '2012-12-31') IS NOT TRUE
    """


WAREHOUSE_ROLLBACK = f"{_rollback_sql('product')} UNION ALL {_rollback_sql('customer')}"

BACKFILL_CURRENT_PRICE = f"""
SELECT product_key, d.product_id, d.product_name,
       coalesce(current_price, list_price) AS current_price, {VALIDITY_TEXT},
       list_price IS NOT NULL AS updated
FROM dw_product d
LEFT JOIN src_product s
    ON s.product_id = d.product_id AND d.valid_to = {OPEN_END_SQL} AND d.current_price IS NULL
"""

ENFORCE_FACT_CONSTRAINTS = """
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE
           WHEN count(*) OVER (PARTITION BY date_key, customer_key, product_key, fault) > 1
           THEN 'key_conflict' ELSE 'kept' END) AS verdict
FROM (
    SELECT *, CASE
        WHEN date_key IS NULL OR customer_key IS NULL OR product_key IS NULL
             OR product_quantity IS NULL OR line_total IS NULL THEN 'null_value'
        WHEN date_key NOT BETWEEN 1 AND 1460
             OR customer_key NOT IN (SELECT customer_key FROM dw_customer)
             OR product_key NOT IN (SELECT product_key FROM dw_product) THEN 'unknown_key'
        WHEN product_quantity NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range'
    END AS fault
    FROM (SELECT *, count(*) AS copies FROM dw_fact GROUP BY ALL)
)
"""


def _version_mismatches_sql(name: str) -> str:
    return f"""(
        SELECT date_key, f.{name}_key, max(v.{name}_key) AS key_in_force
        FROM (
            SELECT DISTINCT date_key, date_sql, {name}_key, {name}_id
            FROM {DATED_FACTS} JOIN dw_{name} USING ({name}_key)
        ) f JOIN dw_{name} v USING ({name}_id)
        WHERE {in_force("date_sql")}
        GROUP BY ALL HAVING key_in_force <> f.{name}_key
    )"""


CHECK_FACT_VERSIONS = " UNION ALL ".join(f"""
    SELECT '{name}' AS dimension_name, {name}_key AS stored_key, key_in_force,
           min(date_sql) AS first_day, max(date_sql) AS last_day, count(*) AS fact_rows,
           coalesce(sum(line_total), 0) AS line_total
    FROM {DATED_FACTS} JOIN {_version_mismatches_sql(name)} USING (date_key, {name}_key) GROUP BY ALL
    """ for name in ("product", "customer"))

RESTATE_FACT_KEYS = f"""
WITH marked AS (
    SELECT f.*, c.key_in_force AS customer_then, p.key_in_force AS product_then,
           customer_key NOT NULL AND product_key NOT NULL
               AND coalesce(customer_then, product_then) NOT NULL AS moved
    FROM dw_fact f
    LEFT JOIN {_version_mismatches_sql("customer")} c USING (date_key, customer_key)
    LEFT JOIN {_version_mismatches_sql("product")} p USING (date_key, product_key)
), restated AS (
    SELECT *, bool_or(moved) OVER (PARTITION BY date_key, customer_key, product_key) AS reached
    FROM (
        SELECT date_key, coalesce(if(moved, customer_then, NULL), customer_key) AS customer_key,
               coalesce(if(moved, product_then, NULL), product_key) AS product_key,
               product_quantity, line_total, moved
        FROM marked
    )
)
SELECT * EXCLUDE (moved, reached) FROM restated WHERE NOT reached
UNION ALL
SELECT date_key, customer_key, product_key, {MEASURE_SUMS} FROM restated WHERE reached GROUP BY ALL
"""
