"""Inserts, updates and deletes on the source product table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, to_date, uuid

from starkeep.functions.dates import timestamp_ntz_literal
from starkeep.operators.changes import apply_changes, first_inserts
from starkeep.operators.rows import delete_where, with_defaults
from starkeep.plans.snapshots import LOGGED_VALUES
from starkeep.plans.tables import PRODUCT, PRODUCT_CHANGES
from starkeep.sources.store import Store


def run_product_changes(source: Store) -> DataFrame:
    """Apply the change log to the product table and return the table with `last_change_id`."""
    with source.update() as draft:
        change_log = draft.read(PRODUCT_CHANGES)
        updated = apply_changes(
            draft.read(PRODUCT), change_log, "product_id", LOGGED_VALUES
        )
        return draft.replace(PRODUCT.plus(last_change_id="bigint"), updated)


def run_product_inserts(source: Store, load_time: datetime | None = None) -> DataFrame:
    """Append change log inserts for products not already in the table and return the new rows.

    `modified_date` is set to `load_time`, which defaults to the current time. A null `rowguid`
    is replaced with a new UUID, and all other columns missing from the log are null.
    """
    defaults = {"modified_date": timestamp_ntz_literal(load_time or datetime.now())}
    with source.update() as draft:
        inserts = first_inserts(draft.read(PRODUCT_CHANGES), "product_id")
        new_products = inserts.join(
            draft.read(PRODUCT), "product_id", "left_anti"
        ).select(
            "product_id", *LOGGED_VALUES, coalesce("rowguid", uuid()).alias("rowguid")
        )
        return draft.append(
            PRODUCT, with_defaults(new_products, PRODUCT.columns, defaults)
        )


def run_ended_product_purge(source: Store, day: date) -> DataFrame:
    """Delete products with a `sell_end_date` on or before `day` and return the remaining rows."""
    with source.update() as draft:
        has_ended = to_date("sell_end_date") <= lit(day)
        return draft.replace(PRODUCT, delete_where(draft.read(PRODUCT), has_ended))
