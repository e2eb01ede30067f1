"""Queries that run each load end to end on a data directory and return its output."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from starkeep.errors import JobError
from starkeep.functions.text import first_matching_label
from starkeep.operators.joins import look_up
from starkeep.operators.lookups import (
    match_count_column,
    with_first_key,
    with_key_in_force,
    with_unambiguous_key,
)
from starkeep.operators.presence import look_up_integer_keys
from starkeep.operators.rows import with_literal_columns, union_all
from starkeep.plans import snapshots
from starkeep.plans.dimensions.jobs import run_dimension_merge
from starkeep.plans.intake.products import run_product_changes
from starkeep.plans.loads import corrections, rebuild
from starkeep.plans.loads.comparison import run_star_comparison
from starkeep.plans.loads.nightly import run_nightly
from starkeep.plans.loads.staging import run_reject_preview, run_sales_extract
from starkeep.plans.sales import StarKeys, aggregate_daily_sales, online_orders
from starkeep.plans.tables import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    DETAIL,
    DIMENSIONS,
    DW_CUSTOMER,
    DW_FACT,
    DW_LINE_FACT,
    DW_PRODUCT,
    LOAD_LOG,
    PRODUCTS,
    THIRTY_YEAR_CALENDAR,
)
from starkeep.plans.warehouse import CORE_TABLES, run_provisioning, watermark
from starkeep.sources.catalog import describe_files
from starkeep.sources.store import Draft, Release, Store, open_tables, working_copy

# Inclusive end date for the incremental loads below.
THROUGH = date(2014, 12, 31)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online sales by individual customer, product and day from an unversioned star schema."""
    warehouse = Store.scratch(spark)
    rebuild.run_full_load(open_tables(spark, data_dir), warehouse)
    return warehouse.read(DW_FACT)


def line_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per online order line, with its unit price, discount and net price."""
    warehouse = Store.scratch(spark)
    rebuild.run_line_fact_load(open_tables(spark, data_dir), warehouse)
    return warehouse.read(DW_LINE_FACT)


def history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the warehouse, and return its facts with product names and validity dates."""
    warehouse = working_copy(spark, data_dir)
    rebuild.run_history_reload(open_tables(spark, data_dir), warehouse)
    star = warehouse.latest()
    products = star.read(DW_PRODUCT).select(
        "product_key",
        "product_name",
        col("valid_from").cast("string").alias("product_valid_from"),
        col("valid_to").cast("string").alias("product_valid_to"),
    )
    enriched_facts = look_up(star.read(DW_FACT), products, "product_key")
    return enriched_facts.select(*DW_FACT.columns, *products.columns[1:])


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts and watermark after the initial load of the versioned warehouse."""
    warehouse = Store.scratch(spark)
    rebuild.run_initial_load(open_tables(spark, data_dir), warehouse)
    return _with_watermark(warehouse.read(DW_FACT), warehouse.latest())


class _SimulatedFailure(JobError):
    """Raised to deliberately abort a load when testing failure recovery."""


def late_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert back-dated orders into the existing fact table and return the changed rows."""
    source = open_tables(spark, data_dir)
    return corrections.run_late_sales_upsert(source, working_copy(spark, data_dir))


def nightly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows a nightly run inserts or updates: new days, late sales and replays."""
    return run_nightly(
        open_tables(spark, data_dir), working_copy(spark, data_dir), THROUGH
    )


def provision_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing tables in a new and an existing warehouse, and return columns and row counts."""
    stores = {"new": Store.scratch(spark), "stored": working_copy(spark, data_dir)}
    for store in stores.values():
        run_provisioning(store)
    return union_all(
        with_literal_columns(
            describe_files(store.latest(), *CORE_TABLES), warehouse=name
        )
        for name, store in stores.items()
    )


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all online sales to a staging table, including orders without lines."""
    return run_sales_extract(open_tables(spark, data_dir), Store.scratch(spark))


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online sales with an unresolved dimension key, each with its reject reason."""
    return run_reject_preview(open_tables(spark, data_dir), Store.scratch(spark))


def first_key_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily facts using each member's first surrogate key and the thirty-year calendar."""
    tables = open_tables(spark, data_dir)
    keys = StarKeys(
        THIRTY_YEAR_CALENDAR,
        tables.read(DW_CUSTOMER),
        tables.read(DW_PRODUCT),
        with_first_key,
    )
    return aggregate_daily_sales(
        keys.key_lines(online_orders(tables), tables.read(DETAIL))
    )


def point_in_time_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each online line with its customer version, product version and price as of order day."""
    tables = open_tables(spark, data_dir)
    customers = tables.read(DW_CUSTOMER)
    products = tables.read(DW_PRODUCT)
    orders = online_orders(tables)
    detail = tables.read(DETAIL)
    keyed_orders = with_key_in_force(orders, customers, CUSTOMERS, "order_day")
    lines, lookup_pairs = (
        detail.join(orders_df, "sales_order_id") for orders_df in (keyed_orders, orders)
    )
    keyed_lines = with_key_in_force(
        lines, products, PRODUCTS, "order_day", ["current_price"], lookup_pairs
    )
    return keyed_lines.select(
        "sales_order_id",
        "order_day",
        "product_id",
        "line_total",
        "customer_key",
        "product_key",
        col("current_price").alias("price_then"),
    )


def strict_key_lookup(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Resolve each line's product key if exactly one row matches; `strict` fails on multiple matches."""
    tables = open_tables(spark, data_dir)
    lines = with_unambiguous_key(
        tables.read(DETAIL), tables.read(DW_PRODUCT), PRODUCTS, strict
    )
    match_count = col(match_count_column(PRODUCTS))
    status = first_matching_label(
        {"missing": match_count == 0, "found": match_count == 1}, "ambiguous"
    )
    return lines.select(
        "sales_order_id",
        "product_id",
        "line_total",
        "product_key",
        match_count.alias("match_count"),
        status.alias("lookup_status"),
    )


def _with_watermark(rows: DataFrame, star: Release) -> DataFrame:
    return rows.withColumn("last_updated", lit(watermark(star)))


def _summarize_star(star: Release) -> DataFrame:
    dimension_stats = [
        star.read(dimension.table).agg(
            lit(dimension.table.name).alias("table_name"),
            count("*").alias("row_count"),
            count_if(dimension.is_open()).alias("open_rows"),
            F.max(dimension.key).alias("max_key"),
        )
        for dimension in DIMENSIONS
    ]
    fact_stats = star.read(DW_FACT).agg(
        lit(DW_FACT.name).alias("table_name"),
        count("*").alias("row_count"),
        F.sum("line_total").alias("line_total"),
    )
    return _with_watermark(union_all([*dimension_stats, fact_stats]), star)
