"""End-to-end load tests: a hand-computed lifecycle, rejections, recovery and corrections."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starkeep import Store
from starkeep.plans import tables as t
from starkeep.plans.dimensions.jobs import run_dimension_merge
from starkeep.plans.loads import corrections, rebuild, staging
from starkeep.plans.loads.nightly import run_nightly
from starkeep.plans.maintenance.jobs import run_rollback
from starkeep.plans.reports.jobs import run_view_publication
from starkeep.plans.reports.queries import monthly_sales_report
from starkeep.plans.warehouse import watermark
from starkeep.sources import scratch
from starkeep.sources.store import working_copy
from tests import brute_force
from tests.shop import EXTRACT_DAYS, line, order, read_rows
from tests.support import row_multiset, fetch_rows

CUTOFF = date(2013, 12, 31)
YEAR_END = date(2014, 12, 31)
STAR_TABLES = (
    t.DW_CUSTOMER,
    t.DW_PRODUCT,
    t.DW_FACT,
    t.DW_WATERMARK,
    t.REJECTED_SALES,
    t.INGESTED_ORDERS,
)

# Synthetic source data. In the new year (AFTER), Peg is deleted, Rope is renamed and Stove is added.
BEFORE = {
    "src_customer": [(10, 1, None), (11, 2, None), (12, 1, 500)],
    "src_person": [(1, "Ada", None), (2, "Bo", "x" * 51)],
    "src_product": [
        (1, "Peg", Decimal(5)),
        (30, "Rope", Decimal(10)),
        (70, "Tent", Decimal(35)),
    ],
    "src_header": [
        order(1, datetime(2013, 12, 31), 10),
        order(
            2, datetime(2013, 12, 31, 23, 59), 10, entered=datetime(2014, 1, 1, 0, 1)
        ),
        order(3, datetime(2013, 12, 31), 12, online=False),
        order(4, datetime(2014, 1, 1), 11),
        order(5, datetime(2014, 1, 2), 11),
        order(6, datetime(2014, 1, 3), 11),
        order(7, datetime(2014, 12, 31), 10),
    ],
    "src_detail": [
        line(1, 70, 1, 35),
        line(2, 70, 2, 70),
        line(3, 70, 5, 175),
        line(4, 30, 1, 10),
        line(5, 1, 1, 5),
        line(5, 1, 1, 5),
        line(7, 70, 1, 35),
    ],
}
AFTER = {
    **BEFORE,
    "src_product": [
        (30, "Rope L", Decimal(10)),
        (70, "Tent", Decimal(35)),
        (99, "Stove", None),
    ],
}


def read_star_tables(warehouse):
    snapshot = warehouse.latest()
    return {table.name: row_multiset(snapshot.read(table)) for table in STAR_TABLES}


def read_rejection_reasons(warehouse):
    return row_multiset(
        warehouse.read(t.REJECTED_SALES).select("sales_order_id", "reason")
    )


def test_line_fact_load_reports_duplicate_keys_and_cleans_up_staging(
    store_of, store, monkeypatch
):
    created_folders = []

    class RecordingTemporaryFolder(scratch.TemporaryFolder):
        def __init__(self, *args):
            super().__init__(*args)
            created_folders.append(Path(urlparse(self.path).path))

    monkeypatch.setattr(scratch, "TemporaryFolder", RecordingTemporaryFolder)
    rebuild.run_line_fact_load(store_of(**BEFORE), store)
    assert (
        store.read(t.DW_LINE_FACT).count() == store.read(t.DW_ORDER_DATE).count() == 6
    )
    assert row_multiset(store.read(t.DUPLICATE_LINE_KEYS)) == row_multiset(
        [(4, 2, 1, 2)]
    )
    assert read_rejection_reasons(store) == {(6, "no_lines"): 1}
    assert created_folders and not any(folder.exists() for folder in created_folders)


def test_loaded_and_rejected_amounts_reconcile_with_online_sales(spark, odd_dir, store):
    rebuild.run_full_load(Store(spark, odd_dir), store)
    facts = store.read(t.DW_FACT).collect()
    rejects = store.read(t.REJECTED_SALES).collect()
    online_lines_sql = (
        "src_detail JOIN src_header USING (sales_order_id) WHERE online_order_flag"
    )
    total = sum(row.line_total or 0 for row in facts + rejects)
    assert [(total,)] == fetch_rows(
        odd_dir, f"SELECT sum(line_total) FROM {online_lines_sql}"
    )


def test_sales_extract_overwrites_previous_extract(store_of, store):
    staging.run_sales_extract(store_of(**BEFORE), store)
    staging.run_sales_extract(store_of(src_header=BEFORE["src_header"][:1]), store)
    assert row_multiset(store.read(staging.SALES_EXTRACT)) == row_multiset(
        [(1, CUTOFF, 10, None, None, None)]
    )


def expected_catch_up(data_dir):
    table_names = (
        "src_header src_detail src_product product_changes customer_extracts".split()
    )
    headers, lines, source_products, changes, extracts = (
        read_rows(data_dir, name) for name in table_names
    )
    dimensions, load_log = [
        read_rows(data_dir, "dw_product"),
        read_rows(data_dir, "dw_customer"),
    ], []
    for last_load_date, load_date in zip(EXTRACT_DAYS, EXTRACT_DAYS[1:]):
        product_snapshot = brute_force.products_as_of(
            source_products, changes, load_date
        )
        snapshots = product_snapshot, brute_force.individuals_as_of(extracts, load_date)
        merged = [
            brute_force.merge_scd2(*pair, last_load_date)
            for pair in zip(dimensions, snapshots)
        ]
        change_counts = []
        for old, new in zip(dimensions, merged):
            change_counts += [
                len(new) - len(old),
                sum(a != b for a, b in zip(old, new)),
            ]
        products, customers = dimensions = merged
        totals, rejected = brute_force.load_sales(
            headers, lines, customers, products, last_load_date, load_date
        )
        load_log.append(
            (
                load_date,
                last_load_date,
                *change_counts,
                len(totals),
                sum(totals.values()),
                rejected,
            )
        )
    return load_log, *dimensions
