"""Run each stream to completion, using the table files in a data directory as sources."""

from pyspark.sql import DataFrame, SparkSession

from starkeep.operators.history import format_validity_dates
from starkeep.plans.tables import (
    CUSTOMER_EXTRACTS,
    DETAIL,
    DW_CUSTOMER,
    DW_FACT,
    HEADER,
    PRODUCT_CHANGES,
)
from starkeep.schema import Table
from starkeep.sources.store import Store, open_tables, working_copy
from starkeep.streaming import customers, products, sales
from starkeep.streaming.feed import FileSource


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines and return the daily facts, keyed to the current dimension versions."""
    tables = open_tables(spark, data_dir)
    target = Store.scratch(spark)
    sales.run_fact_stream(_table_source(data_dir, DETAIL), tables, tables, target)
    return target.read(DW_FACT)


def stream_daily_online_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily online sales aggregated from separate order header and order line streams."""
    target = Store.scratch(spark)
    sales.run_daily_sales_stream(
        _table_source(data_dir, HEADER), _table_source(data_dir, DETAIL), target
    )
    return target.read(sales.DAILY_SALES)


def stream_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a replica of the product table with streamed inserts, updates and deletes applied."""
    source = open_tables(spark, data_dir)
    target = Store.scratch(spark)
    products.run_product_upsert_stream(
        _table_source(data_dir, PRODUCT_CHANGES), source, target
    )
    return products.current_products(target)


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream product changes and return the version history with exact timestamps."""
    target = Store.scratch(spark)
    products.run_product_history_stream(
        _table_source(data_dir, PRODUCT_CHANGES), target
    )
    return products.product_versions(target)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after merging full extracts, each delivered atomically."""
    target = working_copy(spark, data_dir)
    extracts = _table_source(data_dir, CUSTOMER_EXTRACTS)
    customers.run_customer_extract_stream(extracts, target, arrive_whole=True)
    return format_validity_dates(target.read(DW_CUSTOMER))


def _table_source(data_dir: str, table: Table) -> FileSource:
    return FileSource(f"{data_dir}/{table.name}.parquet")
