"""Jobs that derive tables from the star schema for downstream consumers."""

from calendar import monthrange
from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, trunc

from starkeep.errors import StoreError
from starkeep.functions.dates import month_label, month_start, year_label
from starkeep.functions.money import AMOUNT_TYPE, MONEY_TYPE, total
from starkeep.functions.text import first_matching_label
from starkeep.operators.joins import look_up
from starkeep.plans.tables import DIMENSIONS, MEASURES, PRODUCTS
from starkeep.plans.warehouse import (
    STAR_TABLES,
    get_calendar,
    dated_facts,
    with_business_key,
)
from starkeep.schema import Dimension, Table
from starkeep.session import job_settings
from starkeep.sources.catalog import publish_views
from starkeep.sources.store import Release, Store

SALES_ROLLUP = Table(
    "product_sales_rollup",
    {
        "product_id": "bigint",
        "period_label": "string",
        "period_level": "string",
        "fact_rows": "bigint",
        "product_quantity": "bigint",
        "line_total": AMOUNT_TYPE,
    },
    key=("product_id", "period_label"),
)
FLAT_SALES = Table(
    "flat_sales",
    {
        "year": "int",
        "month_number": "int",
        "date_sql": "date",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "product_id": "bigint",
        "product_name": "string",
        "current_price": MONEY_TYPE,
        "product_quantity": "bigint",
        "line_total": AMOUNT_TYPE,
    },
)
SUM_COLUMNS = ("fact_rows", *MEASURES)


def aggregate_monthly_sales(star: Release, dimension: Dimension) -> DataFrame:
    """Compute `SUM_COLUMNS` per `month` and surrogate key, then add the business key.

    Facts are aggregated before the dimension join, so a hot key has only one row per month.
    """
    grouped = dated_facts(star).groupBy(
        month_start("date_sql").alias("month"), dimension.key
    )
    totals = grouped.agg(count("*").alias("fact_rows"), *map(total, MEASURES))
    return with_business_key(totals, star, dimension)


def run_sales_rollup(star: Release, target: Store) -> DataFrame:
    """Write each product's sales by month, with subtotals by year and for all time."""
    monthly_sales = aggregate_monthly_sales(star, PRODUCTS).withColumn(
        "year", trunc("month", "year")
    )
    levels = [("product_id", "year", "month"), ("product_id", "year"), ("product_id",)]
    totals = monthly_sales.groupingSets(levels, *levels[0]).agg(
        *map(total, SUM_COLUMNS)
    )
    level = first_matching_label(
        {"month": isnotnull("month"), "year": isnotnull("year")}, "all"
    )
    label = coalesce(month_label("month"), year_label("year"), lit("all"))
    rollup = totals.withColumns({"period_level": level, "period_label": label})
    with target.update() as draft:
        return draft.replace(SALES_ROLLUP, rollup)


def flat_sales(star: Release, months: Collection[int] | None = None) -> DataFrame:
    """Denormalize facts with their dimension attributes, optionally only for `months` (`yyyymm`).

    Facts with no matching dimension row are retained.
    """
    partition_columns = {
        "year": F.year("date_sql"),
        "month_number": F.month("date_sql"),
    }
    sales = dated_facts(star).withColumns(partition_columns)
    if months is not None:
        sales = sales.filter(
            reduce(or_, (_in_month(star, month) for month in months), lit(False))
        )
    for dimension in DIMENSIONS:
        versions = star.read(dimension.table).drop("valid_from", "valid_to")
        sales = look_up(sales, versions, dimension.key)
    return FLAT_SALES.conform(sales)


def run_flat_export(
    star: Release, path: str, months: Collection[int] | None = None
) -> DataFrame:
    """Export the star schema as a denormalized Parquet table, partitioned by year and month.

    A full export requires a `path` that does not exist yet. With `months`, given as `yyyymm`, only
    those are exported, using dynamic partition overwrite: selected months with sales are replaced,
    and all other partitions are left unchanged.
    """
    if months is None and star.store.files.exists(path):
        raise StoreError(
            f"{path} exists; name the months to replace, or choose a new folder"
        )
    partition_columns = ("year", "month_number")
    writer = (
        flat_sales(star, months)
        .hint("rebalance", *partition_columns)
        .write.partitionBy(*partition_columns)
    )
    if months is not None:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with job_settings(star.spark):
        writer.parquet(path)
    return (
        star.spark.read.schema(FLAT_SALES.ddl).parquet(path).select(*FLAT_SALES.columns)
    )


def run_view_publication(star: Release, namespace: str) -> None:
    """Publish the star schema's tables as SQL views in the catalog database `namespace`.

    No data is copied. The views point to this release until the job runs again. They are
    replaced one at a time, so avoid starting reports while the job is running.
    """
    publish_views(star, namespace, *filter(star.has, STAR_TABLES))


def _in_month(star: Release, year_month: int) -> Column:
    """Build a date key range predicate for the month, which can be pushed down to the scan."""
    year, month = divmod(year_month, 100)
    first_key = get_calendar(star).position(date(year, month, 1))
    return col("date_key").between(
        first_key, first_key + monthrange(year, month)[1] - 1
    )
