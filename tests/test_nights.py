"""Tests for consecutive nightly loads: late lines, no-op runs, rollbacks, limits and comparisons."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starkeep import Store
from starkeep.plans import tables as t
from starkeep.plans.loads import rebuild
from starkeep.plans.loads.comparison import run_star_comparison
from starkeep.plans.loads.corrections import run_late_sales_upsert
from starkeep.plans.loads.nightly import run_nightly
from starkeep.plans.maintenance.jobs import run_rekey, run_rollback
from starkeep.plans.warehouse import (
    CORE_TABLES,
    ENTRY_WATERMARK,
    run_provisioning,
    watermark,
)
from tests.shop import line, order
from tests.support import row_multiset

CUTOFF = date(2013, 12, 31)
NIGHTLY_LOAD_DATES = [date(2014, 1, day) for day in range(1, 6)]
# Synthetic source data. At the first nightly load, order 1 has no lines and product 99 is unknown.
SOURCE_DATA = {
    "src_customer": [(10, 1, None)],
    "src_person": [(1, "Ada", "Lee")],
    "src_product": [(30, "Rope", Decimal(10))],
    "src_header": [order(order_id, datetime(2014, 1, 1), 10) for order_id in (1, 2, 3)],
    "src_detail": [line(2, 30, 1, 5), line(3, 99, 1, 70)],
}


def append_rows(tables=SOURCE_DATA, **rows_by_table):
    return {
        **tables,
        **{name: tables[name] + new_rows for name, new_rows in rows_by_table.items()},
    }


def read_facts_and_rejects(warehouse):
    """Return fact totals by product ID (null for orphaned product keys) and the rejected sales."""
    facts_df = warehouse.read(t.DW_FACT).join(
        warehouse.read(t.DW_PRODUCT), "product_key", "left"
    )
    totals_df = facts_df.groupBy("product_id").agg(F.sum("line_total"))
    rejected_df = warehouse.read(t.REJECTED_SALES).select("reason", "line_total")
    return dict(totals_df.collect()), row_multiset(rejected_df)


@pytest.fixture(scope="module")
def first_night(spark, store_of):
    source = store_of(**SOURCE_DATA)
    warehouse = Store.scratch(spark)
    run_provisioning(warehouse)
    rebuild.run_initial_load(source, warehouse)
    run_nightly(source, warehouse, NIGHTLY_LOAD_DATES[0])
    assert read_facts_and_rejects(warehouse) == (
        {30: 5},
        row_multiset([("no_lines", None), ("unknown_product", 70)]),
    )
    assert warehouse.latest().notes[ENTRY_WATERMARK] == "2014-01-01"
    return warehouse


@pytest.fixture
def warehouse(first_night):
    return first_night.working_copy()


def test_late_lines_are_loaded_exactly_once_regardless_of_delay(store_of, warehouse):
    with warehouse.update() as txn:
        txn.notes[ENTRY_WATERMARK] = "2020-01-01"
    late_lines = [line(1, 30, 1, 100), line(2, 30, 1, 20), line(2, 30, 1, 5)]
    source = store_of(**append_rows(src_detail=late_lines))
    assert row_multiset(
        run_nightly(source, warehouse, NIGHTLY_LOAD_DATES[1])
    ) == row_multiset([(1097, 1, 1, 4, 130)])
    assert run_late_sales_upsert(source, warehouse, entered_since=CUTOFF).isEmpty()
    assert read_facts_and_rejects(warehouse) == (
        {30: 130},
        row_multiset([("unknown_product", 70)]),
    )


@pytest.mark.parametrize("gaining", [1, 2])
def test_late_line_is_loaded_when_block_line_count_is_unchanged(
    store_of, warehouse, gaining
):
    with warehouse.update() as txn:
        txn.notes[ENTRY_WATERMARK] = "2020-01-01"
    source = store_of(
        **{**SOURCE_DATA, "src_detail": [line(gaining, 30, 1, 100), line(3, 99, 1, 70)]}
    )
    assert row_multiset(
        run_nightly(source, warehouse, NIGHTLY_LOAD_DATES[1])
    ) == row_multiset([(1097, 1, 1, 1, 100)])
    assert run_late_sales_upsert(source, warehouse, entered_since=CUTOFF).isEmpty()


def test_blocks_without_checksum_are_rechecked(store_of, warehouse):
    with warehouse.update() as txn:
        txn.notes[ENTRY_WATERMARK] = "2020-01-01"
        txn.replace(
            t.LINE_COUNTS.only("order_block", "line_count"), txn.read(t.LINE_COUNTS)
        )
    source = store_of(
        **{**SOURCE_DATA, "src_detail": [line(1, 30, 1, 100), line(3, 99, 1, 70)]}
    )
    run_late_sales_upsert(source, warehouse)
    assert row_multiset(warehouse.read(t.DW_FACT)) == row_multiset(
        [(1097, 1, 1, 1, 100)]
    )
    assert warehouse.read(t.LINE_COUNTS).filter("line_checksum IS NULL").isEmpty()


def test_updated_source_line_is_not_double_counted(store_of, warehouse):
    updated_source = store_of(
        **{**SOURCE_DATA, "src_detail": [line(2, 30, 2, 10), line(3, 99, 1, 70)]}
    )
    run_late_sales_upsert(updated_source, warehouse)
    assert row_multiset(warehouse.read(t.DW_FACT)) == row_multiset(
        [(1097, 1, 1, 2, 10)]
    )


def test_noop_nightly_load_writes_no_star_schema_or_quarantine_files(
    store_of, warehouse
):
    tables = (
        t.DW_FACT,
        t.DW_PRODUCT,
        t.DW_CUSTOMER,
        t.DW_DATE,
        t.REJECTED_SALES,
        t.INGESTED_LINES,
    )
    original_paths = list(map(warehouse.latest().paths, tables))
    assert run_nightly(
        store_of(**SOURCE_DATA), warehouse, NIGHTLY_LOAD_DATES[1]
    ).isEmpty()
    assert list(map(warehouse.latest().paths, tables)) == original_paths


def test_rollback_reverts_sales_replayed_against_later_dimension_versions(
    store_of, warehouse
):
    run_nightly(
        store_of(**append_rows(src_product=[(99, "Stove", None)])),
        warehouse,
        NIGHTLY_LOAD_DATES[1],
    )
    assert read_facts_and_rejects(warehouse) == (
        {30: 5, 99: 70},
        row_multiset([("no_lines", None)]),
    )
    run_rekey(warehouse, seed=11)
    run_rollback(warehouse, NIGHTLY_LOAD_DATES[0])
    assert read_facts_and_rejects(warehouse) == (
        {30: 5},
        row_multiset([("no_lines", None), ("unknown_product", 70)]),
    )
    updated_data = append_rows(src_product=[(50, "Lamp", None), (99, "Stove", None)])
    run_nightly(store_of(**updated_data), warehouse, NIGHTLY_LOAD_DATES[1])
    assert read_facts_and_rejects(warehouse) == (
        {30: 5, 99: 70},
        row_multiset([("no_lines", None)]),
    )


def test_provisioning_creates_empty_typed_core_tables_and_is_idempotent(spark, store):
    run_provisioning(store)
    run_provisioning(store)
    assert store.latest().number == 1
    for table in CORE_TABLES:
        table_df = spark.read.parquet(*store.latest().paths(table))
        assert (table_df.dtypes, table_df.count()) == (list(table.columns.items()), 0)


def test_star_comparison_ignores_surrogate_key_and_calendar_differences(
    spark, store_of, warehouse, store
):
    rebuild.run_full_load(
        store_of(**append_rows(src_product=[(1, "Peg", None)])), store
    )
    assert run_star_comparison(
        warehouse.latest(), store.latest(), Store.scratch(spark)
    ).isEmpty()
