"""Queries that run maintenance jobs on a working copy of a data directory's warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starkeep.functions.money import total
from starkeep.operators.history import audit, format_validity_dates
from starkeep.operators.rows import with_literal_columns, union_all
from starkeep.plans.maintenance import jobs, restatement
from starkeep.plans.tables import CUSTOMERS, DIMENSIONS, DW_FACT, PRODUCTS
from starkeep.schema import Dimension
from starkeep.sources.store import Release, open_tables, working_copy


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both dimensions for overlaps, gaps, invalid dates and multiple open versions."""
    star = open_tables(spark, data_dir)
    return union_all(
        _standardize_versions(audit(star.read(dimension.table), dimension), dimension)
        for dimension in DIMENSIONS
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension with overlapping validity ranges trimmed."""
    return format_validity_dates(
        jobs.run_history_repair(working_copy(spark, data_dir), CUSTOMERS)
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive identical product versions and return the dimension with fact counts."""
    warehouse = working_copy(spark, data_dir)
    compacted = jobs.run_history_compaction(warehouse, PRODUCTS)
    return format_validity_dates(
        _with_fact_counts(compacted, warehouse.latest(), PRODUCTS)
    )


def rekey_warehouse(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return the fact table after reassigning both dimensions' surrogate keys starting at `seed`."""
    warehouse = working_copy(spark, data_dir)
    jobs.run_rekey(warehouse, seed)
    return warehouse.read(DW_FACT)


def warehouse_rollback(
    spark: SparkSession, data_dir: str, day: date = date(2012, 12, 31)
) -> DataFrame:
    """Roll back to `day` and return the remaining versions of both dimensions with fact counts."""
    warehouse = working_copy(spark, data_dir)
    jobs.run_rollback(warehouse, day)
    star = warehouse.latest()

    def summarize_versions(dimension: Dimension) -> DataFrame:
        versions = star.read(dimension.table).drop(*dimension.tracked)
        return _standardize_versions(
            _with_fact_counts(versions, star, dimension), dimension
        )

    return format_validity_dates(union_all(map(summarize_versions, DIMENSIONS)))


def backfill_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with null prices backfilled on open versions."""
    source = open_tables(spark, data_dir)
    return format_validity_dates(
        jobs.run_price_backfill(source, working_copy(spark, data_dir))
    )


def enforce_fact_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct fact row with its validation result: `kept` or a quarantine reason."""
    return jobs.run_constraint_enforcement(working_copy(spark, data_dir))


def check_fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize facts whose dimension version differs from the one effective on the sale date."""
    star = open_tables(spark, data_dir)
    mismatches = union_all(
        with_literal_columns(
            restatement.find_version_mismatches(star, dimension),
            dimension_name=dimension.name,
        )
        for dimension in DIMENSIONS
    )
    return mismatches.groupBy("dimension_name", "stored_key", "key_in_force").agg(
        F.min("date_sql").alias("first_day"),
        F.max("date_sql").alias("last_day"),
        total("fact_rows"),
        total("line_total"),
    )


def restate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fact table with keys restated to the versions effective on each sale date."""
    warehouse = working_copy(spark, data_dir)
    restatement.run_restatement(warehouse)
    return warehouse.read(DW_FACT)


def _standardize_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    column_mapping = {dimension.key: "version_key", dimension.member: "member_id"}
    return with_literal_columns(
        versions.withColumnsRenamed(column_mapping), dimension_name=dimension.name
    )


def _with_fact_counts(
    versions: DataFrame, star: Release, dimension: Dimension
) -> DataFrame:
    counts = (
        star.read(DW_FACT).groupBy(dimension.key).agg(count("*").alias("fact_rows"))
    )
    return versions.join(counts, dimension.key, "left").fillna({"fact_rows": 0})
