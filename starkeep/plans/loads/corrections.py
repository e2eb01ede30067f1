"""Backfill sales into days that are already loaded, without advancing the load watermark."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from starkeep.functions.text import first_matching_label
from starkeep.operators.joins import look_up
from starkeep.operators.lookups import with_current_key, with_key_in_force
from starkeep.operators.presence import having_match, lacking_match
from starkeep.plans.loads.arrivals import ingest_late_arrivals
from starkeep.plans.loads.facts import (
    merge_into_fact,
    subtract_from_fact,
    aggregate_sales,
)
from starkeep.plans.sales import NO_LINES, StarKeys, aggregate_daily_sales
from starkeep.plans.tables import (
    DIMENSIONS,
    DW_FACT,
    GRAIN,
    REJECTED_SALES,
    REPLAYED_SALES,
)
from starkeep.schema import Table, TableSource
from starkeep.session import sized_for, run_concurrently
from starkeep.sources.scratch import stage
from starkeep.sources.store import Draft, Store

# Changes from the latest run of each job, for consumers that have already read those days.
LATE_FACTS = Table("late_facts", {**DW_FACT.columns, "outcome": "string"}, key=GRAIN)
RECOVERED_FACTS = Table("recovered_facts", DW_FACT.columns, key=GRAIN)


def run_late_sales_upsert(
    source: TableSource, warehouse: Store, entered_since: date | None = None
) -> DataFrame:
    """Upsert back-dated orders and late-arriving order lines into the fact table.

    Lines resolve to the dimension versions in effect on their order day. They are recorded as
    ingested in the same release, so reruns are idempotent. The job tracks an entry watermark;
    `entered_since` rescans all orders entered on or after that date. Returns the `updated` and
    `inserted` fact rows with their new totals.
    """
    with warehouse.update() as draft:
        late_batch = ingest_late_arrivals(draft, source, entered_since)
        keys = StarKeys.of(
            draft, partial(with_key_in_force, day="order_day", pairs=late_batch.lines)
        )
        aggregated = aggregate_sales(stage(late_batch.keyed(keys), compact=True))
        merged, _ = run_concurrently(
            draft.spark,
            lambda: merge_into_fact(draft, stage(aggregated.facts), keys),
            lambda: _update_quarantine(draft, late_batch.lines, aggregated.rejected),
        )
        outcome = when(col("was_stored"), "updated").otherwise("inserted")
        return draft.replace(LATE_FACTS, merged.withColumn("outcome", outcome))


def run_reject_replay(warehouse: Store) -> DataFrame:
    """Load the quarantined sales whose keys now resolve, and leave the rest in quarantine.

    Run this after updating the dimensions or the calendar. Sales resolve to the current versions,
    which may postdate them, so they are recorded in `replayed_sales` to support rollback. The
    quarantine is not rewritten if nothing is recovered. Returns the aggregated recovered sales.
    """
    row_count = sum(
        warehouse.read(table).count() for table in (REJECTED_SALES, DW_FACT)
    )
    with warehouse.update() as draft, sized_for(warehouse.spark, row_count):
        quarantine = draft.read(REJECTED_SALES)
        is_line = col("reason") != NO_LINES
        keys = StarKeys.of(draft, with_current_key)
        retried = keys.key_recorded(quarantine.filter(is_line))
        recovered = stage(retried.filter(isnull("reason")), compact=True)
        recovered_facts = draft.replace(
            RECOVERED_FACTS, aggregate_daily_sales(recovered)
        )
        if not recovered.isEmpty():
            still_rejected = REJECTED_SALES.conform(retried.filter(isnotnull("reason")))
            run_concurrently(
                draft.spark,
                lambda: merge_into_fact(draft, recovered_facts, keys),
                lambda: draft.append(REPLAYED_SALES, recovered),
                lambda: draft.replace(
                    REJECTED_SALES, still_rejected.union(quarantine.filter(~is_line))
                ),
            )
    return recovered_facts


def requarantine_replayed_sales(draft: Draft, day: date) -> None:
    """Requarantine sales up to `day` that were replayed against versions starting on or after it.

    A rollback to `day` removes those versions, and later loads reuse their keys for other members.
    """
    if not draft.paths(REPLAYED_SALES):
        return
    replayed = draft.read(REPLAYED_SALES).filter(col("order_day") <= lit(day))
    for dimension in DIMENSIONS:
        newer_versions = draft.read(dimension.table).filter(
            col("valid_from") >= lit(day)
        )
        flagged_keys = newer_versions.select(
            dimension.key, lit(True).alias(f"young_{dimension.name}")
        )
        replayed = look_up(replayed, flagged_keys, dimension.key)
    reasons = {
        "unknown_product": col("young_product"),
        "not_individual": col("young_customer"),
    }
    classified_sales = stage(
        replayed.withColumn("reason", first_matching_label(reasons))
    )
    orphaned_sales = classified_sales.filter(isnotnull("reason"))
    orphaned_totals = aggregate_daily_sales(
        orphaned_sales.withColumn("reason", lit(None))
    )
    reversed_sales = look_up(
        orphaned_sales, subtract_from_fact(draft, orphaned_totals), GRAIN, "left_semi"
    )
    draft.append(REJECTED_SALES, reversed_sales)
    draft.replace(REPLAYED_SALES, classified_sales.filter(isnull("reason")))


def _update_quarantine(draft: Draft, lines: DataFrame, rejected: DataFrame) -> None:
    """Remove previously empty orders that now have `lines` from quarantine, and append `rejected`."""
    draft.create(REJECTED_SALES)
    quarantine = draft.read(REJECTED_SALES)
    is_line = col("reason") != NO_LINES
    if not having_match(quarantine.filter(~is_line), lines, "sales_order_id").isEmpty():
        empty_orders = lacking_match(
            quarantine.filter(~is_line), lines, "sales_order_id"
        )
        draft.replace(
            REJECTED_SALES, quarantine.filter(is_line).unionByName(empty_orders)
        )
    draft.append(REJECTED_SALES, rejected)
