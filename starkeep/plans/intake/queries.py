"""Queries that run each intake job on a working copy of a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starkeep.plans.intake import products, staged
from starkeep.plans.tables import PRODUCT, STAGED_LINES
from starkeep.plans.warehouse import watermark
from starkeep.sources.store import Store, open_tables, working_copy

LISTING = ("product_id", "product_name", "list_price")


def apply_product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products after applying the change log's inserts, updates and deletes."""
    updated = products.run_product_changes(working_copy(spark, data_dir))
    return updated.select(*LISTING, "last_change_id")


def insert_products_with_defaults(
    spark: SparkSession, data_dir: str, load_time: datetime = datetime(2015, 1, 1)
) -> DataFrame:
    """Insert new products with defaults and return the full table with an `inserted` flag."""
    source = working_copy(spark, data_dir)
    before_insert = source.latest()
    products.run_product_inserts(source, load_time)
    all_products = source.latest().read_marked(PRODUCT, before_insert, "inserted")
    return all_products.select(
        *LISTING, "color", "rowguid", "modified_date", "inserted"
    )


def delete_ended_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete products with a `sell_end_date` on or before the watermark and return the rest."""
    source = working_copy(spark, data_dir)
    remaining = products.run_ended_product_purge(source, watermark(source.latest()))
    return remaining.select(*LISTING, "sell_end_date")


def conform_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid staged lines cast to the warehouse types, with their net unit price."""
    return staged.run_staged_conversion(
        open_tables(spark, data_dir), Store.scratch(spark)
    )


def check_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that are missing, malformed, or exceed their type's range or precision."""
    return staged.find_invalid_values(open_tables(spark, data_dir).read(STAGED_LINES))
