"""DuckDB SQL reference implementations of the intake queries."""

from starkeep.plans.sql import CHANGED_PRODUCTS, WATERMARK

APPLY_PRODUCT_CHANGES = f"SELECT * FROM {CHANGED_PRODUCTS}"

DELETE_ENDED_PRODUCTS = f"""
SELECT product_id, product_name, list_price, sell_end_date FROM src_product
WHERE sell_end_date IS NULL OR sell_end_date::DATE > {WATERMARK}
"""

_TIME_FORMATS = "['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S.%g']"


def _value_check_sql(column: str, cases: str) -> str:
    return f"""
        SELECT stage_row_id, '{column}' AS column_name, {column} AS raw_value,
               CASE WHEN coalesce(t, '') = '' THEN 'missing' {cases} END AS problem
        FROM (SELECT DISTINCT *, trim({column}, ' ') AS t FROM stage_lines)
    """


def _decimal_cases(precision: int, scale: int) -> str:
    return f"""
        WHEN NOT regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?') THEN 'malformed'
        WHEN try_cast(t AS DECIMAL({precision}, {scale})) IS NULL
             OR regexp_matches(t, '9{{{precision - scale}}}[.]9{{{scale}}}[5-9]')
             THEN 'out_of_range'
        WHEN length(rtrim(split_part(t, '.', 2), '0')) > {scale} THEN 'rounded'
    """


_TIME_CASES = f"""
    WHEN regexp_replace(t, '[0-9]', '9', 'g')
             NOT IN ('99999999', '9999-99-99', '9999-99-99 99:99:99.999')
         OR t LIKE '0000%' OR try_strptime(t, {_TIME_FORMATS}) IS NULL THEN 'malformed'
"""
_QUANTITY_CASES = """
    WHEN NOT regexp_full_match(t, '[+-]?[0-9]+') THEN 'malformed'
    WHEN try_cast(t AS SMALLINT) IS NULL THEN 'out_of_range'
"""

CHECK_STAGED_VALUES = f"""
SELECT * FROM (
    {_value_check_sql("order_date_text", _TIME_CASES)}
    UNION ALL {_value_check_sql("order_qty_text", _QUANTITY_CASES)}
    UNION ALL {_value_check_sql("unit_price_text", _decimal_cases(19, 4))}
    UNION ALL {_value_check_sql("discount_text", _decimal_cases(19, 4))}
    UNION ALL {_value_check_sql("line_total_text", _decimal_cases(38, 6))}
) WHERE problem IS NOT NULL
"""

CONFORM_STAGED_LINES = f"""
SELECT *, try_cast(round(unit_price * (1 - discount), 4) AS DECIMAL(19, 4)) AS actual_unit_price
FROM (
    SELECT DISTINCT stage_row_id, customer_id, product_id,
           try_strptime(trim(order_date_text), {_TIME_FORMATS}) AS order_date,
           try_cast(order_qty_text AS SMALLINT) AS order_qty,
           try_cast(unit_price_text AS DECIMAL(19, 4)) AS unit_price,
           try_cast(discount_text AS DECIMAL(19, 4)) AS discount,
           try_cast(line_total_text AS DECIMAL(38, 6)) AS line_total
    FROM stage_lines
    ANTI JOIN (FROM ({CHECK_STAGED_VALUES}) WHERE problem <> 'rounded') USING (stage_row_id)
)
"""
