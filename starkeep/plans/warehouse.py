"""Warehouse state management: the calendar, the watermark and ingested orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from starkeep.errors import StoreError, WatermarkError
from starkeep.operators.calendar import Calendar
from starkeep.operators.facts import sum_to_grain
from starkeep.operators.joins import look_up
from starkeep.operators.keys import get_max_key
from starkeep.operators.rows import largest
from starkeep.plans.tables import (
    CALENDAR,
    CUSTOMERS,
    DW_CUSTOMER,
    DW_DATE,
    DW_FACT,
    DW_LINE_FACT,
    DW_ORDER_DATE,
    DW_PRODUCT,
    DW_WATERMARK,
    LINE_COUNTS,
    LOAD_LOG,
    MEASURES,
    OVERLONG_NAMES,
    REJECTED_SALES,
    REPLAYED_SALES,
    DUPLICATE_LINE_KEYS,
    INGESTED_LINES,
    INGESTED_ORDERS,
)
from starkeep.schema import Dimension
from starkeep.sources.store import Draft, Release, Store

# Metadata key for the earliest entry date that may still have orders to ingest.
ENTRY_WATERMARK = "entered_since"
ADOPTED_THROUGH = "adopted_through"

FACT_TABLES = (DW_FACT, DW_LINE_FACT)
DIMENSION_TABLES = (DW_PRODUCT, DW_CUSTOMER, DW_DATE, DW_ORDER_DATE)
CONTROL_TABLES = (
    DW_WATERMARK,
    REJECTED_SALES,
    REPLAYED_SALES,
    INGESTED_ORDERS,
    INGESTED_LINES,
    LINE_COUNTS,
)
REPORT_TABLES = (LOAD_LOG, OVERLONG_NAMES, DUPLICATE_LINE_KEYS)
STAR_TABLES = (*FACT_TABLES, *DIMENSION_TABLES, *CONTROL_TABLES, *REPORT_TABLES)
# The SCD2 star schema and its watermark, without the other control and report tables.
CORE_TABLES = (DW_FACT, DW_PRODUCT, DW_CUSTOMER, DW_DATE, DW_WATERMARK)


def run_provisioning(warehouse: Store) -> None:
    """Create any missing core tables with their declared schemas, without loading data."""
    with warehouse.update() as draft:
        draft.write_empty(*(table for table in CORE_TABLES if not draft.paths(table)))


def run_clearing(warehouse: Store) -> None:
    """Truncate the five core tables, preserving their schemas, and reset all load state."""
    with warehouse.update() as draft:
        truncate_star(draft)
        draft.write_empty(*CORE_TABLES)


def truncate_star(draft: Draft) -> None:
    """Truncate every warehouse table and reset load metadata, as the first step of a rebuild."""
    draft.clear(*STAR_TABLES)
    for metadata_key in ("calendar", ENTRY_WATERMARK):
        draft.notes.pop(metadata_key, None)
    draft.notes[ADOPTED_THROUGH] = None


def get_calendar(release: Release) -> Calendar:
    """Return the calendar that defines the date keys, or `CALENDAR` if no load recorded one."""
    bounds = release.notes.get("calendar")
    return Calendar(*map(date.fromisoformat, bounds)) if bounds else CALENDAR


def write_calendar(draft: Draft, calendar: Calendar) -> None:
    """Append the dates in `calendar` that are missing from the date dimension."""
    max_key = (
        get_max_key(draft.read(DW_DATE), "date_key") if draft.paths(DW_DATE) else 0
    )
    if max_key < calendar.length:
        draft.append(
            DW_DATE, calendar.rows(draft.spark).filter(col("date_key") > max_key)
        )
    draft.notes["calendar"] = [
        calendar.first_day.isoformat(),
        calendar.last_day.isoformat(),
    ]


def watermark(release: Release) -> date:
    """Return the latest loaded date, or raise `WatermarkError` if there is none."""
    day = (
        largest(release.read(DW_WATERMARK), "last_updated")
        if release.has(DW_WATERMARK)
        else None
    )
    if day is None:
        raise WatermarkError(
            f"{release.store.location} has no watermark; run an initial load first"
        )
    return day


def set_watermark(draft: Draft, day: date) -> None:
    """Record a completed load through `day`. The table is a single file with one row per load."""
    loads = draft.read(DW_WATERMARK).coalesce(1)
    new_load = loads.agg(zeroifnull(F.max("load_id")) + 1, lit(day))
    draft.replace(DW_WATERMARK, loads.union(new_load).coalesce(1))


def record_ingested_orders(draft: Draft, orders: DataFrame) -> DataFrame:
    """Record `orders` so they are never treated as late-arriving, and return the written rows."""
    if draft.has(INGESTED_ORDERS) and not draft.has(INGESTED_LINES):
        raise StoreError(
            f"{draft.store.location} has no record of its lines; rebuild it"
        )
    adoption_watermark = adopted_through(draft)
    draft.notes[ADOPTED_THROUGH] = adoption_watermark and adoption_watermark.isoformat()
    draft.create(INGESTED_LINES)
    return draft.append(INGESTED_ORDERS, orders)


def adopted_through(release: Release) -> date | None:
    """Return the watermark at which an externally loaded warehouse was adopted, otherwise None.

    An adopted warehouse has no record of its ingested orders. It is assumed to contain every
    order both dated and entered on or before that date, including all order lines.
    """
    if ADOPTED_THROUGH not in release.notes:
        return watermark(release)
    iso_date = release.notes[ADOPTED_THROUGH]
    return iso_date and date.fromisoformat(iso_date)


def dated_facts(release: Release) -> DataFrame:
    """Return the fact rows within the calendar range, with their date added as `date_sql`."""
    calendar = get_calendar(release)
    facts = release.read(DW_FACT).filter(calendar.holds("date_key"))
    return facts.withColumn("date_sql", calendar.day_of("date_key"))


def with_business_key(
    df: DataFrame, release: Release, dimension: Dimension
) -> DataFrame:
    """Inner join `df` to the dimension on the surrogate key to add the business key."""
    versions = release.read(dimension.table).select(dimension.key, dimension.member)
    return look_up(df, versions, dimension.key, "inner")


def aggregate_daily_customer_sales(release: Release) -> DataFrame:
    """Sum the measures by `customer_id` and `date_sql`, to at most one row per customer and day."""
    facts = with_business_key(dated_facts(release), release, CUSTOMERS)
    return sum_to_grain(facts, ["customer_id", "date_sql"], MEASURES)
