"""Detect late-arriving orders and lines that reached the source after their day was loaded.

Orders have an entry timestamp, so they are read incrementally from a stored watermark. Lines have
no timestamp or primary key, so a row count and checksum are stored per block of order ids.
Recomputing these identifies the changed blocks, at the cost of a scan but almost no shuffle. The
same two metrics then identify the changed orders within those blocks, and only for those orders
are the source lines compared with the ingested lines.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lit,
    shiftright,
    to_date,
    when,
    xxhash64,
)

from starkeep.operators.facts import sum_to_grain
from starkeep.operators.joins import covering_ranges, in_ranges, filter_by_key_ranges
from starkeep.operators.presence import having_match, lacking_match, prefilter_by_keys
from starkeep.operators.rows import largest, repeat_rows
from starkeep.plans.loads.facts import LINES_PER_ORDER, IngestedBatch
from starkeep.plans.sales import OrderDateRange
from starkeep.plans.tables import DETAIL, LINE_COUNTS, INGESTED_LINES, INGESTED_ORDERS
from starkeep.plans.warehouse import (
    ENTRY_WATERMARK,
    adopted_through,
    record_ingested_orders,
    watermark,
)
from starkeep.schema import TableSource
from starkeep.session import sized_for
from starkeep.sources.scratch import stage
from starkeep.sources.store import Draft

ORDER = "sales_order_id"
# Order ids that differ only in this many low-order bits belong to the same block.
BLOCK_BITS = 10
LINE_VALUES = [name for name in INGESTED_LINES.columns if name in DETAIL.columns]


def ingest_late_arrivals(
    draft: Draft, source: TableSource, entered_since: date | None = None
) -> IngestedBatch:
    """Record and return the orders and lines up to the load watermark that are not yet ingested.

    `entered_since` extends the lookback beyond the stored entry watermark. If an ingested line of
    a scanned order was deleted or updated in the source, it is returned with negated measures.
    """
    load_watermark = watermark(draft)
    adoption_cutoff = adopted_through(draft)
    entry_watermark = _get_entry_watermark(draft, adoption_cutoff)
    scan_start = entry_watermark and min(
        entry_watermark, entered_since or entry_watermark
    )
    recent_orders = OrderDateRange(
        through=load_watermark, entered_since=scan_start
    ).orders(source)
    orders = recent_orders.union(
        _filter_to_changed_blocks(
            draft, source, OrderDateRange(through=load_watermark).orders(source)
        )
    )
    if adoption_cutoff is not None:
        orders = orders.filter(
            greatest("order_day", to_date("modified_date")) > lit(adoption_cutoff)
        )
    orders = stage(orders.distinct(), compact=True)

    # Cap the entry watermark so that a mistyped date cannot advance it past the completed days.
    max_entry_date = largest(
        orders.select(to_date("modified_date").alias("day")), "day"
    )
    if max_entry_date is not None:
        draft.notes[ENTRY_WATERMARK] = min(
            max(max_entry_date, entry_watermark or max_entry_date), load_watermark
        ).isoformat()

    with sized_for(draft.spark, orders.count() * LINES_PER_ORDER):
        new_orders = record_ingested_orders(
            draft, _exclude_ingested_orders(draft, orders)
        )
        changed_orders = stage(_find_orders_with_changed_lines(draft, source, orders))
        differences = draft.append(
            INGESTED_LINES, _line_differences(draft, source, changed_orders)
        )
    return IngestedBatch(new_orders, _expand_line_differences(differences))


def _get_entry_watermark(draft: Draft, adoption_cutoff: date | None) -> date | None:
    """Return the earliest entry date that may have missed orders, or None if unbounded."""
    if ENTRY_WATERMARK in draft.notes:
        return date.fromisoformat(draft.notes[ENTRY_WATERMARK])
    return adoption_cutoff and adoption_cutoff + timedelta(days=1)


def _filter_to_changed_blocks(
    draft: Draft, source: TableSource, orders: DataFrame
) -> DataFrame:
    """Refresh the stored line counts and checksums, and return the `orders` in changed blocks."""
    block = shiftright(ORDER, BLOCK_BITS).alias("order_block")
    aggregations = count("*").alias("line_count"), _line_checksum().alias(
        "line_checksum"
    )
    block_stats = stage(
        LINE_COUNTS.conform(source.read(DETAIL).groupBy(block).agg(*aggregations))
    )
    draft.create(LINE_COUNTS)
    changed_blocks = stage(block_stats.subtract(draft.read(LINE_COUNTS)))
    order_id_ranges = [
        block_range._replace(
            low=block_range.low << BLOCK_BITS,
            high=(block_range.high + 1 << BLOCK_BITS) - 1,
        )
        for block_range in covering_ranges(changed_blocks, "order_block")
    ]
    if order_id_ranges:
        draft.replace(LINE_COUNTS, block_stats)
    candidate_orders = orders.filter(in_ranges(ORDER, order_id_ranges)).select(
        "*", block
    )
    return having_match(candidate_orders, changed_blocks, "order_block").select(
        *orders.columns
    )


def _line_checksum() -> Column:
    """Sum the line hashes into a checksum that ignores row order and counts duplicates."""
    return F.sum(_line_hash())


def _line_hash() -> Column:
    """Hash a line as a decimal so sums cannot overflow, adding null flags as xxhash64 skips nulls."""
    return xxhash64(*LINE_VALUES, *map(isnull, LINE_VALUES)).cast("decimal(38,0)")


def _exclude_ingested_orders(draft: Draft, orders: DataFrame) -> DataFrame:
    if not draft.has(INGESTED_ORDERS):
        return orders
    return lacking_match(
        orders, filter_by_key_ranges(draft.read(INGESTED_ORDERS), orders, ORDER), ORDER
    )


def _find_orders_with_changed_lines(
    draft: Draft, source: TableSource, orders: DataFrame
) -> DataFrame:
    """Return the `orders` whose source and ingested lines differ in count, checksum, day or customer."""
    header_cols = list(INGESTED_ORDERS.columns)
    metric_cols = ["line_count", "line_checksum"]
    lines_by_order = prefilter_by_keys(source.read(DETAIL), orders, ORDER).groupBy(
        ORDER
    )
    source_stats = (
        lines_by_order.agg(count("*"), _line_checksum())
        .toDF(ORDER, *metric_cols)
        .join(orders, ORDER)
    )
    ingested_lines = prefilter_by_keys(draft.read(INGESTED_LINES), orders, ORDER)
    negated_stats = ingested_lines.select(
        *header_cols, -col("copies"), -col("copies") * _line_hash()
    )
    deltas = sum_to_grain(
        source_stats.select(*header_cols, *metric_cols).union(negated_stats),
        header_cols,
        metric_cols,
    )
    changed_order_ids = stage(
        deltas.filter("line_count <> 0 OR line_checksum <> 0").select(ORDER)
    )
    return having_match(orders, changed_order_ids, ORDER)


def _line_differences(
    draft: Draft, source: TableSource, orders: DataFrame
) -> DataFrame:
    """Return each distinct changed line of `orders`, with `copies` as source minus ingested count."""
    source_lines = prefilter_by_keys(source.read(DETAIL), orders, ORDER).join(
        orders, ORDER
    )
    ingested_lines = prefilter_by_keys(draft.read(INGESTED_LINES), orders, ORDER).join(
        orders, ORDER, "left_semi"
    )
    signed_lines = INGESTED_LINES.conform(
        source_lines.withColumn("copies", lit(1))
    ).union(INGESTED_LINES.conform(ingested_lines.withColumn("copies", -col("copies"))))
    grouped_lines = signed_lines.groupBy(*INGESTED_LINES.without("copies").columns)
    return grouped_lines.agg(F.sum("copies").alias("copies")).filter("copies <> 0")


def _expand_line_differences(differences: DataFrame) -> DataFrame:
    signed_measures = {
        name: when(col("copies") < 0, -col(name)).otherwise(col(name))
        for name in ("order_qty", "line_total")
    }
    return repeat_rows(
        differences.withColumns({**signed_measures, "copies": F.abs("copies")}),
        "copies",
    )
