"""Tests for the data that maintenance and export jobs persist, beyond their return values."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import lit

from starkeep import StoreError, WatermarkError
from starkeep.operators import history, ordered
from starkeep.plans import tables as t
from starkeep.plans.maintenance import jobs, queries, sql
from starkeep.plans.maintenance.restatement import run_restatement
from starkeep.plans.reports import queries as reports
from starkeep.plans.reports import sql as report_sql
from starkeep.plans.reports.jobs import run_flat_export
from starkeep.plans.warehouse import watermark
from starkeep.sources.store import working_copy
from starkeep.streaming import queries as streams
from starkeep.streaming import sql as stream_sql
from tests.support import assert_matches_sql, row_multiset

BUSINESS_KEYS = [dimension.member for dimension in t.DIMENSIONS]


@pytest.fixture
def warehouse(spark, odd_dir):
    return working_copy(spark, odd_dir)


def denormalize_facts(warehouse, *columns):
    """Return the fact rows with the given dimension columns in place of their surrogate keys."""
    snapshot = warehouse.latest()
    facts_df = snapshot.read(t.DW_FACT)
    for dimension in t.DIMENSIONS:
        facts_df = facts_df.join(snapshot.read(dimension.table), dimension.key, "left")
    return row_multiset(facts_df.select("date_key", *t.MEASURES, *columns))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.history_audit, sql.HISTORY_AUDIT),
        (queries.history_repair, sql.HISTORY_REPAIR),
        (queries.history_compaction, sql.HISTORY_COMPACTION),
        (reports.price_change_effect, report_sql.PRICE_CHANGE_EFFECT),
        (streams.stream_product_history, stream_sql.STREAM_PRODUCT_HISTORY),
    ],
    ids=["audit", "repair", "compaction", "price_change", "stream"],
)
def test_splitting_skewed_business_key_does_not_change_result(
    spark, odd_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 3)
    assert_matches_sql(query(spark, odd_dir), odd_dir, statement)


def test_history_repair_removes_overlaps_and_is_idempotent(warehouse):
    assert (
        jobs.run_history_repair(warehouse, t.CUSTOMERS).filter("repaired").count() > 0
    )
    findings_df = history.audit(warehouse.read(t.DW_CUSTOMER), t.CUSTOMERS)
    assert findings_df.filter("finding = 'overlap'").count() == 0
    assert (
        jobs.run_history_repair(warehouse, t.CUSTOMERS).filter("repaired").count() == 0
    )


def test_compaction_and_rekey_preserve_denormalized_facts(warehouse):
    columns = ("product_id", *t.PRODUCTS.tracked, "customer_id", *t.CUSTOMERS.tracked)
    original_facts = denormalize_facts(warehouse, *columns)
    version_count = warehouse.read(t.DW_CUSTOMER).count()
    jobs.run_history_compaction(warehouse, t.CUSTOMERS)
    jobs.run_rekey(warehouse, seed=100)
    keys = sorted(row.customer_key for row in warehouse.read(t.DW_CUSTOMER).collect())
    assert len(keys) < version_count and keys == list(range(100, 100 + len(keys)))
    assert denormalize_facts(warehouse, *columns) == original_facts


def test_restatement_preserves_totals_per_business_key_and_is_idempotent(warehouse):
    def compute_totals():
        totals = Counter()
        for date_key, _, amount, *business_keys in denormalize_facts(
            warehouse, *BUSINESS_KEYS
        ).elements():
            totals[(date_key, *business_keys)] += amount or 0
        return totals

    original_facts = row_multiset(warehouse.read(t.DW_FACT))
    original_totals = compute_totals()
    run_restatement(warehouse)
    assert (
        row_multiset(warehouse.read(t.DW_FACT)) != original_facts
        and compute_totals() == original_totals
    )
    snapshot_number = warehouse.latest().number
    run_restatement(warehouse)
    assert warehouse.latest().number == snapshot_number


def test_constraint_enforcement_quarantines_invalid_facts_without_data_loss(warehouse):
    original_facts = row_multiset(warehouse.read(t.DW_FACT))
    jobs.run_constraint_enforcement(warehouse)
    valid_facts = row_multiset(warehouse.read(t.DW_FACT))
    quarantine_df = warehouse.read(jobs.REJECTED_FACTS)
    assert valid_facts + row_multiset(quarantine_df.drop("reason")) == original_facts
    assert set(Counter(row[:3] for row in valid_facts.elements()).values()) == {1}
    assert {row.reason for row in quarantine_df.collect()} == {
        *("null_value", "unknown_key", "out_of_range", "key_conflict", "surplus_copy")
    }


def test_price_backfill_is_idempotent(warehouse):
    source = warehouse.latest()
    assert jobs.run_price_backfill(source, warehouse).filter("updated").count() > 0
    assert jobs.run_price_backfill(source, warehouse).filter("updated").count() == 0


def test_rollback_keeps_undated_facts_and_never_advances_watermark(warehouse):
    original_facts = row_multiset(warehouse.read(t.DW_FACT))
    jobs.run_rollback(warehouse, date(2012, 12, 31))
    with pytest.raises(WatermarkError, match="only reaches 2012-12-31"):
        jobs.run_rollback(warehouse, date(2014, 1, 1))
    assert watermark(warehouse.latest()) == date(2012, 12, 31)
    expected = {
        row: count
        for row, count in original_facts.items()
        if row[0] is None or row[0] <= 731
    }
    assert row_multiset(warehouse.read(t.DW_FACT)) == expected


def test_roll_back_warehouse_always_sets_watermark_to_target_date(warehouse):
    jobs.roll_back_warehouse(warehouse, date(2014, 1, 1))
    assert watermark(warehouse.latest()) == date(2014, 1, 1)


def test_reexporting_month_overwrites_only_its_partition(spark, warehouse, tmp_path):
    export_dir = tmp_path / "export"
    full_export_df = run_flat_export(warehouse.latest(), str(export_dir))
    original_rows = row_multiset(full_export_df)
    original_files = set(export_dir.rglob("*.parquet"))
    assert len({file.parent for file in original_files}) == len(
        {row[:2] for row in original_rows}
    )
    with warehouse.update() as txn:
        txn.replace(t.DW_FACT, txn.read(t.DW_FACT).withColumn("line_total", lit(1)))
    with pytest.raises(StoreError, match="name the months"):
        run_flat_export(warehouse.latest(), str(export_dir))
    run_flat_export(warehouse.latest(), str(export_dir), months=[201212])
    changed_files = original_files ^ set(export_dir.rglob("*.parquet"))
    assert {file.parent for file in changed_files} == {
        export_dir / "year=2012" / "month_number=12"
    }
    updated_rows = row_multiset(
        spark.read.parquet(str(export_dir)).select(*full_export_df.columns)
    )
    assert updated_rows == row_multiset(
        (*r[:-1], 1) if r[:2] == (2012, 12) else r for r in original_rows.elements()
    )
