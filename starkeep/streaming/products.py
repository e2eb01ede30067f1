"""Product CDC streams that handle late, out-of-order and duplicate changes.

Target tables are partitioned by a hash of the product ID. Each micro-batch reads and rewrites
only the affected buckets, so choose more buckets than there are products in a typical batch.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.functions.money import MONEY_TYPE
from starkeep.operators.changes import build_full_history, is_delete, latest_changes
from starkeep.operators.presence import having_match, lacking_match
from starkeep.operators.rows import with_defaults
from starkeep.plans.snapshots import LOGGED_VALUES
from starkeep.plans.tables import PRODUCT, PRODUCT_CHANGES, TIME, UNKNOWN
from starkeep.schema import Partitioning, Table, TableSource
from starkeep.sources.store import Draft, Store
from starkeep.streaming.feed import FileSource, run_stream

DEFAULT_NUM_BUCKETS = 16
CHANGES = PRODUCT_CHANGES.without("rowguid")
# Latest change per product. Deletes are kept as tombstones so late, older changes cannot undo them.
PRODUCT_STATE = replace(CHANGES, name="product_state")
# Deduplicated change log. Never pruned, since a late change can land anywhere in the history.
RECEIVED_CHANGES = replace(CHANGES, name="received_changes")
PRODUCT_VERSIONS = Table(
    "product_versions",
    {
        "change_id": "bigint",
        "product_id": "bigint",
        "product_name": "string",
        "list_price": MONEY_TYPE,
        "started_at": TIME,
        "ended_at": TIME,
    },
)


def run_product_upsert_stream(
    changes: FileSource,
    source: TableSource,
    target: Store,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> None:
    """Upsert `changes` into a replica of the `source` products. Read it with `current_products`.

    The number of `buckets` is fixed by the first run against `target`.
    """

    def upsert(batch_df: DataFrame, draft: Draft) -> None:
        affected_buckets = state_table.partitioning.values_in(batch_df)
        draft.rewrite(
            state_table,
            affected_buckets,
            lambda df: latest_changes(df.union(batch_df), "product_id"),
        )

    with target.update() as draft:
        state_table = _with_bucket_partitioning(PRODUCT_STATE, draft, buckets)
        if not draft.has(state_table):
            draft.replace(
                state_table, with_defaults(source.read(PRODUCT), CHANGES.columns, {})
            )
    run_stream(
        changes.read(target.spark, CHANGES), target, "product_upserts", upsert, every
    )


def current_products(target: Store) -> DataFrame:
    """Return the current state of each non-deleted product, with its `last_change_id`."""
    active_df = target.read(PRODUCT_STATE).filter(~is_delete())
    return active_df.select(
        "product_id", *LOGGED_VALUES, col("change_id").alias("last_change_id")
    )


def run_product_history_stream(
    changes: FileSource,
    target: Store,
    every: str | None = None,
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> None:
    """Maintain SCD Type 2 product history with exact timestamps. Read it with `product_versions`.

    A late change can split a version or make an earlier no-op significant, so each batch rebuilds
    the history of its products. The number of `buckets` is fixed by the first run against `target`.
    """

    def update_history(batch_df: DataFrame, draft: Draft) -> None:
        affected_buckets, batch_df = change_log.partitioning.values_in(
            batch_df
        ), batch_df.fillna({"product_name": UNKNOWN})
        draft.rewrite(
            change_log, affected_buckets, lambda df: df.union(batch_df).distinct()
        )
        changes_df = having_match(
            draft.read(change_log, affected_buckets), batch_df, "product_id"
        )
        rebuilt_df = build_full_history(changes_df, "product_id", LOGGED_VALUES)
        draft.rewrite(
            versions_table,
            affected_buckets,
            lambda df: lacking_match(df, batch_df, "product_id").unionByName(
                rebuilt_df
            ),
        )

    with target.update() as draft:
        change_log = _with_bucket_partitioning(RECEIVED_CHANGES, draft, buckets)
        versions_table = _with_bucket_partitioning(PRODUCT_VERSIONS, draft, buckets)
        draft.create(change_log, versions_table)
    run_stream(
        changes.read(target.spark, CHANGES),
        target,
        "product_history",
        update_history,
        every,
    )


def product_versions(target: Store) -> DataFrame:
    """Return product versions, valid from `started_at` to `ended_at` (null if current)."""
    return target.read(PRODUCT_VERSIONS)


def _with_bucket_partitioning(table: Table, draft: Draft, buckets: int) -> Table:
    num_buckets = draft.notes.setdefault("product buckets", buckets)
    return replace(
        table,
        partitioning=Partitioning("bucket", f"pmod(hash(product_id), {num_buckets})"),
    )
