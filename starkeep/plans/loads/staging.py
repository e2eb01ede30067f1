"""Staging tables that preview a load's input and rejects without modifying the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from starkeep.functions.money import AMOUNT_TYPE
from starkeep.operators.calendar import Calendar
from starkeep.operators.joins import look_up
from starkeep.operators.lookups import with_key
from starkeep.operators.presence import left_join_skewed
from starkeep.plans import snapshots
from starkeep.plans.sales import StarKeys, online_orders
from starkeep.plans.tables import CALENDAR, DETAIL, PRODUCT, REJECTED_SALES
from starkeep.schema import Table, TableSource
from starkeep.sources.store import Store

SALES_EXTRACT = Table(
    "sales_extract",
    {
        "sales_order_id": "bigint",
        "order_day": "date",
        "customer_id": "bigint",
        "product_id": "bigint",
        "product_quantity": "int",
        "line_total": AMOUNT_TYPE,
    },
)
UNLOADABLE_SALES = Table("unloadable_sales", REJECTED_SALES.columns)


def extract_sales(source: TableSource) -> DataFrame:
    """Left join online orders to their lines, setting `product_id` to null for unknown products."""
    sales = left_join_skewed(
        online_orders(source), source.read(DETAIL), "sales_order_id"
    )
    known_products = source.read(PRODUCT).select(
        "product_id", col("product_id").alias("listed_id")
    )
    column_exprs = {
        "product_id": col("listed_id"),
        "product_quantity": col("order_qty"),
    }
    return SALES_EXTRACT.conform(
        look_up(sales, known_products, "product_id").withColumns(column_exprs)
    )


def run_sales_extract(source: TableSource, target: Store) -> DataFrame:
    """Overwrite the `sales_extract` staging table with all online sales."""
    with target.update() as draft:
        return draft.replace(SALES_EXTRACT, extract_sales(source))


def run_reject_preview(
    source: TableSource, target: Store, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Quarantine online sales whose keys cannot be resolved from this source, with reject reasons.

    Only the existence of a key matters here, so business keys are used as surrogate keys.
    """
    customers = snapshots.individuals(source).withColumn(
        "customer_key", col("customer_id")
    )
    products = snapshots.products(source).withColumn("product_key", col("product_id"))
    key_resolver = StarKeys(calendar, customers, products, with_key)
    sales = key_resolver.key_sales(online_orders(source), source.read(DETAIL))
    with target.update() as draft:
        return draft.replace(UNLOADABLE_SALES, sales.filter(isnotnull("reason")))
