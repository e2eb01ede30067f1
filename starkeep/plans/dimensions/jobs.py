"""Jobs that write dimension tables."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.functions.dates import month_columns
from starkeep.functions.money import MONEY_TYPE
from starkeep.operators.changes import build_nightly_history
from starkeep.operators.keys import assign_surrogate_keys
from starkeep.operators.scd2 import (
    MergeResult,
    close_outdated_versions,
    build_initial_versions,
    merge_snapshot,
)
from starkeep.operators.series import history_from_series
from starkeep.plans import snapshots
from starkeep.plans.tables import (
    CUSTOMER_EXTRACTS,
    CUSTOMERS,
    DIMENSIONS,
    DW_CUSTOMER,
    PRODUCT_CHANGES,
    PRODUCTS,
)
from starkeep.plans.warehouse import watermark
from starkeep.schema import OPEN_END, Dimension, Table, TableSource
from starkeep.session import run_concurrently
from starkeep.sources.store import Draft, Store

CUSTOMER_HISTORY = Table("customer_history", DW_CUSTOMER.columns, key=DW_CUSTOMER.key)
PRODUCT_HISTORY = Table(
    "product_history",
    {
        "product_id": "bigint",
        "version_number": "int",
        "product_name": "string",
        "current_price": MONEY_TYPE,
        "valid_from": "date",
        "valid_to": "date",
    },
    key=("product_id", "version_number"),
)

log = logging.getLogger(__name__)


def write_initial_versions(
    draft: Draft, dimension: Dimension, snapshot: DataFrame
) -> DataFrame:
    """Overwrite the dimension with one version per `snapshot` member, with keys starting at 1."""
    return draft.replace(dimension.table, build_initial_versions(snapshot, dimension))


def write_merged(
    draft: Draft, dimension: Dimension, snapshot: DataFrame, stamp: date
) -> MergeResult:
    """Merge `snapshot` into the stored dimension, using `stamp` as the effective date.

    Only open versions are rewritten. The write is skipped if nothing changed.
    """
    result = merge_snapshot(draft.read(dimension.table), snapshot, dimension, stamp)
    log.info(
        "%s: %d versions opened, %d closed",
        dimension.name,
        result.opened,
        result.closed,
    )

    def apply_delta(versions: DataFrame) -> DataFrame:
        existing = close_outdated_versions(
            versions, result.delta, dimension, stamp, result.closed
        )
        return existing.unionByName(result.added)

    if result.opened or result.closed:
        draft.rewrite(
            dimension.table, [int(dimension.open_end == OPEN_END)], apply_delta
        )
    return result._replace(versions=draft.read(dimension.table))


def run_dimension_merge(
    source: TableSource, warehouse: Store, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Refresh `dimensions` from the source as of the watermark, without loading sales."""
    with warehouse.update() as draft:
        effective_date = watermark(draft)
        merge_tasks = (
            partial(
                write_merged,
                draft,
                dimension,
                snapshots.members(source, dimension),
                effective_date,
            )
            for dimension in dimensions
        )
        run_concurrently(draft.spark, *merge_tasks)


def run_customer_history(source: TableSource, target: Store) -> DataFrame:
    """Rebuild the customer dimension from all extracts, as if they were loaded sequentially."""
    extracts = source.read(CUSTOMER_EXTRACTS)
    series = snapshots.extract_series(extracts, snapshots.extract_dates(extracts))
    with target.update() as draft:
        return draft.replace(CUSTOMER_HISTORY, history_from_series(series, CUSTOMERS))


def run_product_history(source: TableSource, target: Store) -> DataFrame:
    """Rebuild the product history table from the change log, as if it were loaded nightly."""
    changes = snapshots.normalize_products(source.read(PRODUCT_CHANGES))
    history = build_nightly_history(snapshots.products(source), changes, PRODUCTS)
    with target.update() as draft:
        return draft.replace(PRODUCT_HISTORY, history)


def build_order_date_dimension(orders: DataFrame) -> DataFrame:
    """Build a date dimension with one row per order, assigning keys by ascending order ID."""
    order_dates = orders.select(
        "sales_order_id", "order_date", "order_day", "customer_id"
    )
    keyed = assign_surrogate_keys(order_dates, "date_key", ["sales_order_id"])
    return keyed.withColumns(
        {"date_id": col("sales_order_id"), **month_columns("order_date")}
    )


def build_order_time_dimension(orders: DataFrame) -> DataFrame:
    """Build a dimension of distinct order timestamps, assigning keys chronologically."""
    keyed = assign_surrogate_keys(
        orders.select("order_date").distinct(), "date_key", ["order_date"]
    )
    return keyed.withColumns(month_columns("order_date"))
