"""Streaming jobs for orders and order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from starkeep.functions.money import AMOUNT_TYPE, total
from starkeep.operators.facts import sum_to_grain
from starkeep.operators.lookups import get_unambiguous_keys, with_key
from starkeep.operators.presence import lacking_match, prefilter_by_keys
from starkeep.operators.rows import union_all
from starkeep.plans.loads.facts import merge_into_fact
from starkeep.plans.sales import StarKeys, aggregate_daily_sales_with_rejects
from starkeep.plans.tables import (
    CUSTOMERS,
    DETAIL,
    DW_FACT,
    GRAIN,
    HEADER,
    PRODUCTS,
    REJECTED_SALES,
)
from starkeep.plans.warehouse import get_calendar, watermark
from starkeep.schema import Dimension, Table, TableSource
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage, staging_scope
from starkeep.sources.store import Draft, Release, Store
from starkeep.streaming.feed import FileSource, run_stream

LINE_MEASURES = {
    "line_count": "bigint",
    "product_quantity": "bigint",
    "line_total": AMOUNT_TYPE,
}
DAILY_SALES = Table(
    "daily_online_sales",
    {"order_day": "date", "order_count": "bigint", **LINE_MEASURES},
    key=("order_day",),
)
# One row per order and micro-batch: line totals, plus the order day if the online header arrived.
ORDER_ARRIVALS = Table(
    "order_arrivals", {"sales_order_id": "bigint", "order_day": "date", **LINE_MEASURES}
)
# Spark cannot prune columns through foreachBatch, so drop the unused ones at the source.
ARRIVING_LINES = DETAIL.without("unit_price", "unit_price_discount")
PENDING_LINES = replace(ARRIVING_LINES, name="waiting_lines")


def run_fact_stream(
    lines: FileSource,
    source: TableSource,
    star: Release,
    target: Store,
    every: str | None = None,
) -> None:
    """Aggregate streamed order lines not yet loaded in `star` into the fact table of `target`.

    Lines are joined to the online orders in `source` after the watermark of `star`, and get
    surrogate keys from its current dimension versions. Lines that fail a key lookup go to
    `rejected_sales`. Orders are re-read for every micro-batch. A line whose order has not
    arrived stays in `waiting_lines` and is retried on each micro-batch and at startup.
    """
    spark = target.spark
    loaded_through = watermark(star)
    live_source = source.store if isinstance(source, Release) else source

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        pending = draft.read(PENDING_LINES).unionByName(batch_df)
        headers = live_source.read(HEADER.without("modified_date"))
        orders = stage(prefilter_by_keys(headers, pending, "sales_order_id"))
        online = orders.filter("online_order_flag").withColumn(
            "order_day", to_date("order_date")
        )
        new_orders = online.filter(col("order_day") > lit(loaded_through))
        keyed = key_lookups.key_lines(new_orders, pending).select(
            *GRAIN, *REJECTED_SALES.columns
        )
        aggregated, _ = run_concurrently(
            spark,
            lambda: aggregate_daily_sales_with_rejects(stage(keyed, compact=True)),
            lambda: draft.replace(
                PENDING_LINES, lacking_match(pending, orders, "sales_order_id")
            ),
        )
        run_concurrently(
            spark,
            lambda: merge_into_fact(draft, stage(aggregated.facts)),
            lambda: draft.append(REJECTED_SALES, aggregated.rejected),
        )

    with staging_scope():
        key_lookups = _current_key_lookups(star)
        with target.update() as draft:
            draft.create(DW_FACT, REJECTED_SALES, PENDING_LINES)
            if draft.paths(PENDING_LINES) and _has_orders_for_pending_lines(
                draft, live_source
            ):
                process_batch(ARRIVING_LINES.empty(spark), draft)
        run_stream(
            lines.read(spark, ARRIVING_LINES),
            target,
            "order_lines",
            process_batch,
            every,
        )


def run_daily_sales_stream(
    orders: FileSource, lines: FileSource, target: Store, every: str | None = None
) -> None:
    """Incrementally update daily online sales, allowing any delay between orders and lines.

    A stream-stream join would have to keep every line in state indefinitely. Instead, each
    micro-batch is aggregated to one row per order, and only the affected orders are reprocessed.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        history = draft.read(ORDER_ARRIVALS)
        incoming = draft.append(ORDER_ARRIVALS, _aggregate_by_order(batch_df))
        previous = _aggregate_by_order(
            prefilter_by_keys(history, incoming, "sales_order_id")
        )
        combined = draft.read(DAILY_SALES).unionByName(
            _compute_order_deltas(incoming, previous)
        )
        totals = sum_to_grain(combined, ["order_day"], ["order_count", *LINE_MEASURES])
        draft.replace(DAILY_SALES, totals)

    headers = orders.read(target.spark, HEADER).filter("online_order_flag")
    headers = headers.select("sales_order_id", to_date("order_date").alias("order_day"))
    details = lines.read(target.spark, DETAIL).select(
        "sales_order_id",
        lit(1).alias("line_count"),
        col("order_qty").alias("product_quantity"),
        "line_total",
    )
    with target.update() as draft:
        draft.create(DAILY_SALES, ORDER_ARRIVALS)
    run_stream(
        union_all([headers, details]), target, "daily_sales", process_batch, every
    )


def _has_orders_for_pending_lines(draft: Draft, source: TableSource) -> bool:
    lines = draft.read(PENDING_LINES)
    orders = prefilter_by_keys(source.read(HEADER), lines, "sales_order_id")
    return not orders.join(lines, "sales_order_id", "left_semi").isEmpty()


def _current_key_lookups(star: Release) -> StarKeys:
    """Stage the unambiguous current surrogate keys once, instead of in every micro-batch."""

    def stage_keys(dimension: Dimension) -> DataFrame:
        return stage(
            get_unambiguous_keys(
                star.read(dimension.table).filter(dimension.is_open()), dimension
            )
        )

    lookups = run_concurrently(
        star.spark, lambda: stage_keys(CUSTOMERS), lambda: stage_keys(PRODUCTS)
    )
    return StarKeys(get_calendar(star), *lookups, with_key)


def _aggregate_by_order(parts: DataFrame) -> DataFrame:
    order_day = F.max("order_day").alias("order_day")
    return parts.groupBy("sales_order_id").agg(order_day, *map(total, LINE_MEASURES))


def _compute_order_deltas(incoming: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the increment to the daily totals for each order whose header has arrived."""
    state = previous.select(
        "sales_order_id", struct("order_day", *LINE_MEASURES).alias("before")
    )
    had_header = isnotnull("before.order_day")
    already_counted = had_header & (col("before.line_count") > 0)
    pending = {
        name: zeroifnull(when(~had_header, col("before")[name]))
        for name in LINE_MEASURES
    }
    deltas = incoming.join(state, "sales_order_id", "left").select(
        coalesce("before.order_day", "order_day").alias("order_day"),
        (~already_counted).cast("int").alias("order_count"),
        *((col(name) + pending[name]).alias(name) for name in LINE_MEASURES),
    )
    return deltas.filter(isnotnull("order_day") & (col("line_count") > 0))
