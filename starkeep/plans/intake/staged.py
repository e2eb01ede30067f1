"""Parse and validate manually entered order lines, whose values are staged as strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from starkeep.functions.money import AMOUNT_TYPE, MONEY_TYPE, net_unit_price
from starkeep.functions.parsing import (
    ParseResult,
    parse_decimal,
    parse_time,
    parse_integer,
)
from starkeep.operators.constraints import any_null
from starkeep.plans.tables import STAGED_LINES, TIME
from starkeep.schema import Table, TableSource
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage
from starkeep.sources.store import Store

TYPED_LINES = Table(
    "typed_lines",
    {
        "stage_row_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date": TIME,
        "order_qty": "smallint",
        "unit_price": MONEY_TYPE,
        "discount": MONEY_TYPE,
        "line_total": AMOUNT_TYPE,
        "actual_unit_price": MONEY_TYPE,
    },
    key=("stage_row_id",),
)
INVALID_LINES = Table("unconverted_lines", STAGED_LINES.columns, key=("stage_row_id",))


def run_staged_conversion(source: TableSource, target: Store) -> DataFrame:
    """Write lines that parse successfully, with their net unit price, and quarantine the rest.

    Quarantined rows keep their raw strings; use `find_invalid_values` to see why they failed.
    """
    parsed_columns = {
        name: parsed.value for name, parsed in _parse_staged_columns().items()
    }
    is_invalid = any_null(parsed_columns)
    raw_columns = {
        f"{name}_text": when(is_invalid, col(f"{name}_text")) for name in parsed_columns
    }
    net_price = net_unit_price(col("unit_price"), col("discount"))
    with target.update() as draft:
        deduplicated = source.read(STAGED_LINES).distinct()
        converted = stage(
            deduplicated.withColumns(parsed_columns).withColumns(raw_columns)
        )
        valid_lines = converted.filter(~is_invalid).withColumn(
            "actual_unit_price", net_price
        )
        written, _ = run_concurrently(
            draft.spark,
            lambda: draft.replace(TYPED_LINES, valid_lines),
            lambda: draft.replace(INVALID_LINES, converted.filter(is_invalid)),
        )
    return written


def find_invalid_values(staged_lines: DataFrame) -> DataFrame:
    """Return one row per value that is missing, malformed, out of range or would be rounded."""
    checks = [
        struct(
            lit(f"{name}_text").alias("column_name"),
            col(f"{name}_text").alias("raw_value"),
            parsed.problem.alias("problem"),
        )
        for name, parsed in _parse_staged_columns().items()
    ]
    results = staged_lines.select("stage_row_id", inline(array(*checks)))
    return results.filter(isnotnull("problem")).distinct()


def _parse_staged_columns() -> dict[str, ParseResult]:
    return {
        "order_date": parse_time("order_date_text"),
        "order_qty": parse_integer("order_qty_text", "smallint"),
        "unit_price": parse_decimal("unit_price_text", 19, 4),
        "discount": parse_decimal("discount_text", 19, 4),
        "line_total": parse_decimal("line_total_text", 38, 6),
    }
