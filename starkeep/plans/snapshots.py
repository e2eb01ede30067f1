"""Build customer and product dimension snapshots from source tables, extracts and change logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date

from starkeep.operators.changes import apply_changes
from starkeep.operators.series import SnapshotSeries
from starkeep.plans.tables import CUSTOMER, PERSON, PRODUCT, PRODUCT_CHANGES, UNKNOWN
from starkeep.schema import Dimension, TableSource

LOGGED_VALUES = ("product_name", "list_price")


def members(source: TableSource, dimension: Dimension) -> DataFrame:
    """Return the current source snapshot for the customer or product dimension."""
    return {"customer": individuals, "product": products}[dimension.name](source)


def individuals(source: TableSource) -> DataFrame:
    """Return the IDs and names of customers with a person record and no store."""
    return _with_person_names(source.read(CUSTOMER).filter(isnull("store_id")), source)


def customers_with_person(source: TableSource) -> DataFrame:
    """Return customers with a person record, including those linked to a store."""
    return _with_person_names(source.read(CUSTOMER), source)


def extract_series(extracts: DataFrame, dates: Sequence[date]) -> SnapshotSeries:
    """Build a snapshot series of individual customers from the extracts taken on `dates`."""
    df = extracts.filter(isnotnull("person_id") & isnull("store_id")).select(
        col("extract_date").alias("snapshot_date"),
        "customer_id",
        "first_name",
        "last_name",
    )
    return SnapshotSeries(
        df.filter(col("snapshot_date").isin(*dates)).fillna(UNKNOWN), dates
    )


def individuals_from_extract(extracts: DataFrame, day: date) -> DataFrame:
    """Return deduplicated individual customers for `day`, partitioned by the merge key."""
    snapshot = extract_series(extracts, [day]).rows.drop("snapshot_date")
    return snapshot.repartition("customer_id").distinct()


def extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        day for (day,) in extracts.select("extract_date").distinct().collect()
    )


def products(source: TableSource) -> DataFrame:
    """Return all products with the dimension's tracked attributes, name and price."""
    return normalize_products(source.read(PRODUCT.only("product_id", *LOGGED_VALUES)))


def products_after_changes(
    source: TableSource, through: date | None = None
) -> DataFrame:
    """Return products with the change log applied up to and including the date `through`."""
    changes = source.read(PRODUCT_CHANGES)
    if through is not None:
        changes = changes.filter(to_date("changed_at") <= lit(through))
    updated = apply_changes(source.read(PRODUCT), changes, "product_id", LOGGED_VALUES)
    return normalize_products(updated.select("product_id", *LOGGED_VALUES))


def normalize_products(df: DataFrame) -> DataFrame:
    """Rename `list_price` to `current_price` and fill null names in product or change rows."""
    return df.withColumnRenamed("list_price", "current_price").fillna(
        {"product_name": UNKNOWN}
    )


def _with_person_names(customers: DataFrame, source: TableSource) -> DataFrame:
    joined = customers.join(
        source.read(PERSON), col("person_id") == col("business_entity_id")
    )
    return joined.select("customer_id", "first_name", "last_name").fillna(UNKNOWN)
