"""Queries that build, merge, compare and read the dimensions in a data directory."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starkeep.operators import scd2
from starkeep.operators.history import as_of, format_validity_dates
from starkeep.operators.rows import union_all
from starkeep.operators.series import compute_turnover
from starkeep.plans import snapshots
from starkeep.plans.dimensions import jobs
from starkeep.plans.sales import online_orders
from starkeep.plans.tables import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    DIMENSIONS,
    DW_CUSTOMER,
    DW_ORDER_DATE,
    DW_ORDER_TIME,
    DW_PRODUCT,
    PRODUCTS,
)
from starkeep.schema import Dimension
from starkeep.sources.store import Store, open_tables, working_copy


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial version of each individual customer, with cleaned names and dense keys."""
    return _load_initial_versions(spark, data_dir, CUSTOMERS)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial version of each product, with cleaned names, list prices and dense keys."""
    return _load_initial_versions(spark, data_dir, PRODUCTS)


def order_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with one row per online order."""
    return DW_ORDER_DATE.conform(
        jobs.build_order_date_dimension(online_orders(open_tables(spark, data_dir)))
    )


def distinct_order_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension of distinct online order timestamps, with stored month columns."""
    orders = online_orders(open_tables(spark, data_dir))
    with Store.scratch(spark).update() as draft:
        return draft.replace(DW_ORDER_TIME, jobs.build_order_time_dimension(orders))


def customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after merging the current snapshot of individuals."""
    return _merged(spark, data_dir, CUSTOMERS)


def product_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after merging the current product snapshot."""
    return _merged(spark, data_dir, PRODUCTS)


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, deleted and changed products with their old and new values, without merging."""
    tables = open_tables(spark, data_dir)
    diff = scd2.snapshot_diff(
        tables.read(DW_PRODUCT), snapshots.products(tables), PRODUCTS
    )
    return diff.select(
        "product_id",
        "change_kind",
        "old.product_key",
        col("old.product_name").alias("old_name"),
        col("old.current_price").alias("old_price"),
        col("new.product_name").alias("new_name"),
        col("new.current_price").alias("new_price"),
    )


def customer_changes_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open customer versions whose names changed, ignoring case and trailing spaces."""
    tables = open_tables(spark, data_dir)
    case_insensitive_dim = replace(CUSTOMERS, ignore_case=CUSTOMERS.tracked)
    versions = tables.read(DW_CUSTOMER)
    snapshot = snapshots.individuals(tables)
    return scd2.changed_versions(versions, snapshot, case_insensitive_dim).select(
        "customer_key",
        "customer_id",
        *(col(name).alias(f"old_{name}") for name in CUSTOMERS.tracked),
        *(col("new")[name].alias(f"new_{name}") for name in CUSTOMERS.tracked),
    )


def changes_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each changed member as `unseen`, `reverted` or `returned` based on its history."""
    tables = open_tables(spark, data_dir)

    def classify_changes(dimension: Dimension) -> DataFrame:
        versions = tables.read(dimension.table)
        snapshot = snapshots.members(tables, dimension)
        return scd2.compare_with_history(versions, snapshot, dimension).select(
            lit(dimension.name).alias("dimension_name"),
            col(dimension.member).alias("member_id"),
            "change_kind",
            "matching_key",
        )

    return union_all(map(classify_changes, DIMENSIONS))


def customer_history_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD2 customer dimension from the series of full extracts."""
    source = open_tables(spark, data_dir)
    return format_validity_dates(
        jobs.run_customer_history(source, Store.scratch(spark))
    )


def product_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild product history from the change log, as if it were loaded nightly."""
    source = open_tables(spark, data_dir)
    return format_validity_dates(jobs.run_product_history(source, Store.scratch(spark)))


def extract_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, returned, removed and renamed customers per extract to expose bad extracts."""
    extracts = open_tables(spark, data_dir).read(CUSTOMER_EXTRACTS)
    series = snapshots.extract_series(extracts, snapshots.extract_dates(extracts))
    counts = compute_turnover(series, CUSTOMERS)
    return counts.withColumnsRenamed(
        {"snapshot_date": "extract_date", "changed": "renamed"}
    )


def customers_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2012, 12, 31)
) -> DataFrame:
    """Return a point-in-time view of the customer dimension as of `day`."""
    return format_validity_dates(
        as_of(open_tables(spark, data_dir).read(DW_CUSTOMER), CUSTOMERS, day)
    )


def _load_initial_versions(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    snapshot = snapshots.members(open_tables(spark, data_dir), dimension)
    with Store.scratch(spark).update() as draft:
        return format_validity_dates(
            jobs.write_initial_versions(draft, dimension, snapshot)
        )


def _merged(spark: SparkSession, data_dir: str, dimension: Dimension) -> DataFrame:
    warehouse = working_copy(spark, data_dir)
    jobs.run_dimension_merge(open_tables(spark, data_dir), warehouse, [dimension])
    return format_validity_dates(warehouse.read(dimension.table))
