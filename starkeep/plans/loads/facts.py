"""Shared load steps: ingest orders, aggregate them, and write them to the fact table."""

from contextlib import AbstractContextManager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starkeep.operators.constraints import require_no_violations, validate_constraints
from starkeep.operators.facts import (
    AggregationResult,
    add_stored_measures,
    find_matching_facts,
)
from starkeep.operators.joins import look_up
from starkeep.operators.presence import has_small_key_set, prefilter_by_keys
from starkeep.operators.rows import union_all
from starkeep.plans.sales import (
    OrderDateRange,
    StarKeys,
    aggregate_daily_sales_with_rejects,
    orders_without_lines,
)
from starkeep.plans.tables import (
    DATE_KEY_PARTITIONING,
    DW_FACT,
    GRAIN,
    KEYED_LINES,
    MEASURES,
    REJECTED_SALES,
)
from starkeep.plans.warehouse import record_ingested_orders
from starkeep.schema import TableSource
from starkeep.session import sized_for, run_concurrently
from starkeep.sources.scratch import stage
from starkeep.sources.store import Draft

# The fact table without rebalancing, for writing rows that are already sorted by day.
ORDERED_FACT = replace(
    DW_FACT, partitioning=replace(DATE_KEY_PARTITIONING, rebalanced=False)
)
# A high estimate for sizing shuffles before the lines are read; Spark coalesces small partitions.
LINES_PER_ORDER = 5


class IngestedBatch(NamedTuple):
    """The orders and lines that one load recorded as ingested."""

    orders: DataFrame
    lines: DataFrame

    def keyed(self, keys: StarKeys) -> DataFrame:
        """Return the lines with surrogate keys or a reject reason, plus orders without lines."""
        return union_all([keys.key_recorded(self.lines), orders_without_lines(*self)])


class Pending(NamedTuple):
    """The materialized orders of one load and a lazily read superset of their source lines."""

    orders: DataFrame
    nearby: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, detail: DataFrame) -> "Pending":
        """Pair `orders` with `detail`, prefiltered as far as possible without a shuffle."""
        return cls(orders, prefilter_by_keys(detail, orders, "sales_order_id"))

    def sized(self) -> AbstractContextManager[None]:
        """Return a context manager that tunes Spark for joining and aggregating this batch."""
        return sized_for(
            self.orders.sparkSession, self.orders.count() * LINES_PER_ORDER
        )

    def keyed(self, keys: StarKeys, draft: Draft | None = None) -> DataFrame:
        """Return the lines with surrogate keys or a reject reason, plus orders without lines.

        Lines are read and written once: recorded as ingested in `draft` if given, otherwise staged.
        """
        lines = keys.key_lines(*self).withColumn("copies", lit(1))
        if draft is None:
            lines = stage(KEYED_LINES.conform(lines), compact=True)
        else:
            lines = draft.append(KEYED_LINES, lines)
        # Size the key set from the orders, which is cheaper and covers every order id in the lines.
        is_small_key_set = has_small_key_set(self.orders, "sales_order_id")
        return union_all(
            [lines, orders_without_lines(self.orders, lines, is_small_key_set)]
        )


def ingest_orders(
    draft: Draft, source: TableSource, date_range: OrderDateRange
) -> Pending:
    """Record the online orders in `date_range` as ingested; lines are recorded during key lookup.

    The source may still be receiving orders and lines. Reading it only once ensures that a load
    covers exactly what it recorded, so later arrivals can be identified.
    """
    return Pending.of(
        record_ingested_orders(draft, date_range.orders(source)),
        date_range.detail(source),
    )


def aggregate_sales(keyed_sales: DataFrame, strict: bool = False) -> AggregationResult:
    """Aggregate the materialized lines whose keys resolved; reject the rest, or fail if `strict`."""
    aggregated = aggregate_daily_sales_with_rejects(keyed_sales)
    if strict:
        require_no_violations(DW_FACT.name, {"sale without a key": aggregated.rejected})
    return aggregated


def append_sales(
    draft: Draft, aggregated: AggregationResult, keys: StarKeys
) -> AggregationResult:
    """Append and validate the result of `aggregate_sales` for days not yet in the fact table.

    Validation reads the written files; if it fails, the draft is not published.
    """

    def write_facts() -> DataFrame:
        written = draft.append(ORDERED_FACT, aggregated.facts)
        _validate_facts(written, keys)
        return written

    return AggregationResult(
        *run_concurrently(
            draft.spark,
            write_facts,
            lambda: draft.append(REJECTED_SALES, aggregated.rejected),
        )
    )


def merge_into_fact(
    draft: Draft, deltas: DataFrame, keys: StarKeys | None = None
) -> DataFrame:
    """Additively upsert `deltas` into the fact table, validating them first if `keys` is given.

    Existing rows with the same grain keys are summed into the new row, and only their partitions
    are rewritten. Returns the new rows, with `was_stored` flagging those that were merged.
    """
    if keys:
        _validate_facts(deltas, keys)
    merged = add_stored_measures(
        deltas, _pop_matching_facts(draft, deltas), GRAIN, MEASURES
    )
    draft.append(DW_FACT, merged)
    return merged


def subtract_from_fact(draft: Draft, deltas: DataFrame) -> DataFrame:
    """Subtract `deltas` from the matching fact rows, dropping rows whose measures all reach zero.

    Returns the keys of the deltas that matched an existing row; unmatched deltas are ignored.
    """
    negated = deltas.withColumns({name: -col(name) for name in MEASURES})
    adjusted = add_stored_measures(
        negated, _pop_matching_facts(draft, deltas), GRAIN, MEASURES
    ).filter("was_stored")
    draft.append(DW_FACT, adjusted.filter("product_quantity <> 0 OR line_total <> 0"))
    return adjusted.select(*GRAIN)


def _pop_matching_facts(draft: Draft, deltas: DataFrame) -> DataFrame:
    """Delete the fact rows whose keys match `deltas`, and return them aggregated to the grain."""
    if not draft.paths(DW_FACT):
        return DW_FACT.empty(draft.spark)
    candidate_facts = draft.read(DW_FACT, DATE_KEY_PARTITIONING.values_in(deltas))
    matched_facts = stage(find_matching_facts(candidate_facts, deltas, GRAIN, MEASURES))
    partitions = DATE_KEY_PARTITIONING.values_in(matched_facts)
    draft.rewrite(
        DW_FACT,
        partitions,
        lambda existing: look_up(existing, matched_facts, GRAIN, "left_anti"),
    )
    return matched_facts


def _validate_facts(facts: DataFrame, keys: StarKeys) -> None:
    """Check not-null and foreign key constraints; aggregation already guarantees uniqueness."""
    validate_constraints(facts, replace(DW_FACT, key=()), keys.references())
