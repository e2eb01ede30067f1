"""Full loads that rebuild the star schema from the source, overwriting the warehouse contents.

Surrogate keys restart at 1 in business key order, so reruns produce identical tables. Sales with
unresolved keys go to `rejected_sales` with a reject reason. With `strict` they fail the load
instead, as does any name or quantity that exceeds its declared limit.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from starkeep.functions.money import net_unit_price
from starkeep.operators.calendar import Calendar
from starkeep.operators.constraints import find_key_violations, validate_constraints
from starkeep.operators.lookups import with_key
from starkeep.operators.rows import union_all
from starkeep.operators.scd2 import build_initial_versions
from starkeep.plans import snapshots
from starkeep.plans.dimensions.jobs import build_order_date_dimension
from starkeep.plans.loads.facts import (
    Pending,
    append_sales,
    aggregate_sales,
    ingest_orders,
)
from starkeep.plans.loads.limits import report_overlong_names, require_within_limits
from starkeep.plans.sales import (
    OrderDateRange,
    StarKeys,
    online_orders,
    orders_without_lines,
    with_reject_reason,
)
from starkeep.plans.tables import (
    CALENDAR,
    CUSTOMERS,
    DETAIL,
    DW_LINE_FACT,
    DW_ORDER_DATE,
    GRAIN,
    INITIAL_CUTOFF,
    PLAIN_CUSTOMERS,
    PLAIN_PRODUCTS,
    PRODUCTS,
    REJECTED_SALES,
    RELOAD_OPEN_END,
    DUPLICATE_LINE_KEYS,
    INGESTED_ORDERS,
    THIRTY_YEAR_CALENDAR,
)
from starkeep.plans.warehouse import set_watermark, truncate_star, write_calendar
from starkeep.schema import Dimension, TableSource
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage
from starkeep.sources.store import Draft, Store


def run_initial_load(
    source: TableSource,
    warehouse: Store,
    cutoff: date = INITIAL_CUTOFF,
    calendar: Calendar = CALENDAR,
    strict: bool = False,
) -> None:
    """Initialize the versioned warehouse with online sales through `cutoff`, its first watermark."""
    with warehouse.update() as draft:
        truncate_star(draft)
        batch, keys = run_concurrently(
            draft.spark,
            lambda: ingest_orders(draft, source, OrderDateRange(through=cutoff)),
            lambda: _build_first_key_lookups(source, CUSTOMERS, PRODUCTS, calendar),
        )
        with batch.sized():
            _write_star(
                draft, CUSTOMERS, PRODUCTS, keys, batch.keyed(keys, draft), strict
            )
        set_watermark(draft, cutoff)


def run_full_load(
    source: TableSource,
    warehouse: Store,
    calendar: Calendar = THIRTY_YEAR_CALENDAR,
    strict: bool = False,
) -> None:
    """Build a star schema without dimension history from all online sales."""
    _rebuild(source, warehouse, PLAIN_PRODUCTS, calendar, OrderDateRange(), strict)


def run_history_reload(
    source: TableSource,
    warehouse: Store,
    cutoff: date = INITIAL_CUTOFF,
    calendar: Calendar = THIRTY_YEAR_CALENDAR,
    strict: bool = False,
) -> None:
    """Truncate the warehouse and rebuild it through `cutoff`, with validity dates on products."""
    product_dim = replace(PRODUCTS, open_end=RELOAD_OPEN_END)
    _rebuild(
        source, warehouse, product_dim, calendar, OrderDateRange(through=cutoff), strict
    )


def run_line_fact_load(source: TableSource, warehouse: Store) -> None:
    """Build a star schema with one fact row per online order line, preserving prices and discounts.

    The date dimension has one row per order, and customers include store contacts. Lines are not
    aggregated, so they can share all three keys; `shared_line_keys` lists these duplicates.
    """
    detail = source.read(DETAIL)
    orders = online_orders(source)
    with warehouse.update() as draft:
        truncate_star(draft)
        customers, products, order_dates = run_concurrently(
            draft.spark,
            lambda: build_initial_versions(
                snapshots.customers_with_person(source), PLAIN_CUSTOMERS
            ),
            lambda: build_initial_versions(snapshots.products(source), PLAIN_PRODUCTS),
            lambda: build_order_date_dimension(orders),
        )
        lines = detail.join(
            with_key(order_dates, customers, CUSTOMERS), "sales_order_id"
        )
        lines = with_reject_reason(with_key(lines, products, PRODUCTS))
        sales = stage(
            union_all([lines, orders_without_lines(orders, detail)]).select(
                *GRAIN,
                *REJECTED_SALES.columns,
                "unit_price",
                col("unit_price_discount").alias("discount"),
            )
        )
        net_price = net_unit_price(col("unit_price"), col("discount"))
        facts = sales.filter(isnull("reason")).withColumn(
            "actual_unit_price", net_price
        )
        references = {
            "date_key": order_dates,
            "customer_key": customers,
            "product_key": products,
        }
        run_concurrently(
            draft.spark,
            lambda: draft.replace(DW_LINE_FACT, facts),
            lambda: validate_constraints(facts, DW_LINE_FACT, references),
            lambda: draft.replace(PLAIN_CUSTOMERS.table, customers),
            lambda: draft.replace(PLAIN_PRODUCTS.table, products),
            lambda: draft.replace(DW_ORDER_DATE, order_dates),
            lambda: draft.replace(
                DUPLICATE_LINE_KEYS, find_key_violations(facts, GRAIN)
            ),
            lambda: draft.replace(REJECTED_SALES, sales.filter(isnotnull("reason"))),
        )


def _rebuild(
    source: TableSource,
    warehouse: Store,
    product_dim: Dimension,
    calendar: Calendar,
    date_range: OrderDateRange,
    strict: bool,
) -> None:
    """Rebuild the star schema without tracking ingested rows, as no incremental load will follow."""
    with warehouse.update() as draft:
        truncate_star(draft)
        orders = INGESTED_ORDERS.conform(date_range.orders(source))
        batch, keys = run_concurrently(
            draft.spark,
            lambda: Pending.of(stage(orders, compact=True), date_range.detail(source)),
            lambda: _build_first_key_lookups(
                source, PLAIN_CUSTOMERS, product_dim, calendar
            ),
        )
        with batch.sized():
            _write_star(
                draft, PLAIN_CUSTOMERS, product_dim, keys, batch.keyed(keys), strict
            )


def _build_first_key_lookups(
    source: TableSource,
    customer_dim: Dimension,
    product_dim: Dimension,
    calendar: Calendar,
) -> StarKeys:
    individuals = snapshots.individuals(source)
    versions = run_concurrently(
        individuals.sparkSession,
        lambda: build_initial_versions(individuals, customer_dim),
        lambda: build_initial_versions(snapshots.products(source), product_dim),
    )
    return StarKeys(calendar, *versions, with_key)


def _write_star(
    draft: Draft,
    customer_dim: Dimension,
    product_dim: Dimension,
    keys: StarKeys,
    sales: DataFrame,
    strict: bool,
) -> None:
    def write_dimensions() -> None:
        draft.replace(customer_dim.table, keys.customers)
        draft.replace(product_dim.table, keys.products)
        write_calendar(draft, keys.calendar)
        report_overlong_names(draft)

    run_concurrently(
        draft.spark,
        lambda: append_sales(draft, aggregate_sales(sales, strict), keys),
        write_dimensions,
    )
    if strict:
        require_within_limits(draft)
