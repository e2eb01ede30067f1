"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

import os
import random
import time
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from starkeep import StoreError
from starkeep.plans import tables as t
from starkeep.plans.warehouse import watermark
from starkeep.sources.store import Draft, open_tables, working_copy
from starkeep.streaming import customers, products, queries, sales, sql
from starkeep.streaming.feed import FileSource
from tests import brute_force
from tests.shop import EXTRACT_DAYS, read_rows, write_file
from tests.support import assert_matches_sql, row_multiset, fetch_rows


class BatchProducer:
    """Writes a table's rows to a file source, one file per micro-batch."""

    def __init__(self, folder, table):
        self.folder = folder / table.name
        self.table = table
        self.sent = 0
        self.folder.mkdir()
        self.feed = FileSource(str(self.folder), files_per_batch=1)

    def send(self, *batches):
        for rows in batches:
            self.sent += 1
            path = self.folder / f"{self.sent}.parquet"
            write_file(path, self.table, rows)
            os.utime(path, (time.time() + self.sent,) * 2)


def split_into_three_batches(data_dir, table):
    rows = read_rows(data_dir, table.name)
    random.Random(8).shuffle(rows)
    return rows[0::3], rows[1::3], rows[2::3]


@pytest.fixture(params=["before_publishing", "after_publishing"])
def crash(request, monkeypatch):
    """Return a runner that fails a stream's next micro-batch before its checkpoint commit."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if request.param == "after_publishing":
            original_publish(draft)
        raise InterruptedError

    def run_with_crash(run_stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Draft, "publish", failing_publish)
            run_stream()

    return run_with_crash


def send_batches_with_crash(producer, batches, run_stream, crash):
    first, second, third = batches
    producer.send(first)
    run_stream()
    producer.send(second, third)
    crash(run_stream)
    run_stream()


def test_fact_stream_processes_each_line_exactly_once(
    spark, odd_dir, store, tmp_path, crash
):
    tables = open_tables(spark, odd_dir)
    producer = BatchProducer(tmp_path, t.DETAIL)
    send_batches_with_crash(
        producer,
        split_into_three_batches(odd_dir, t.DETAIL),
        lambda: sales.run_fact_stream(producer.feed, tables, tables, store),
        crash,
    )
    assert_matches_sql(store.read(t.DW_FACT), odd_dir, sql.STREAM_FACT_LOAD)
    written_rows = (
        store.read(t.DW_FACT).collect() + store.read(t.REJECTED_SALES).collect()
    )
    source_total_sql = """SELECT sum(line_total) FROM src_detail JOIN src_header USING (sales_order_id)
               WHERE online_order_flag AND order_date >= '2013-07-01'"""
    assert [(sum(row.line_total for row in written_rows),)] == fetch_rows(
        odd_dir, source_total_sql
    )


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, odd_dir, store, tmp_path, crash
):
    tables = open_tables(spark, odd_dir)
    producer = BatchProducer(tmp_path, t.PRODUCT_CHANGES)
    send_batches_with_crash(
        producer,
        split_into_three_batches(odd_dir, t.PRODUCT_CHANGES),
        lambda: products.run_product_upsert_stream(producer.feed, tables, store),
        crash,
    )
    assert_matches_sql(
        products.current_products(store), odd_dir, sql.STREAM_PRODUCT_UPSERT
    )


def test_late_changes_correct_product_history(odd_dir, store, tmp_path, crash):
    producer = BatchProducer(tmp_path, t.PRODUCT_CHANGES)
    send_batches_with_crash(
        producer,
        split_into_three_batches(odd_dir, t.PRODUCT_CHANGES),
        lambda: products.run_product_history_stream(producer.feed, store),
        crash,
    )
    assert_matches_sql(
        products.product_versions(store), odd_dir, sql.STREAM_PRODUCT_HISTORY
    )


def test_single_product_batch_accesses_only_its_bucket(spark, odd_dir, store, tmp_path):
    tables = open_tables(spark, odd_dir)
    producer = BatchProducer(tmp_path, t.PRODUCT_CHANGES)
    state_tables = (
        products.PRODUCT_STATE,
        products.RECEIVED_CHANGES,
        products.PRODUCT_VERSIONS,
    )

    def ingest_and_list_paths(changes):
        producer.send(changes)
        products.run_product_upsert_stream(producer.feed, tables, store, buckets=4)
        products.run_product_history_stream(producer.feed, store, buckets=4)
        return {path for table in state_tables for path in store.latest().paths(table)}

    *earlier_changes, last_change = read_rows(odd_dir, "product_changes")
    (bucket,) = spark.sql(f"SELECT pmod(hash({last_change[3]}L), 4)").first()
    other_bucket_paths = {
        path
        for path in ingest_and_list_paths(earlier_changes)
        if not path.endswith(f"bucket={bucket}")
    }
    for file in (
        f
        for path in other_bucket_paths
        for f in Path(urlparse(path).path).glob("*.parquet")
    ):
        file.write_text(
            "Deliberately corrupted for the test, so that reading it would fail."
        )
    assert other_bucket_paths and other_bucket_paths < ingest_and_list_paths(
        [last_change]
    )


def test_pending_lines_are_loaded_when_late_orders_arrive(
    spark, odd_dir, store, tmp_path
):
    source = working_copy(spark, odd_dir)
    producer = BatchProducer(tmp_path, t.DETAIL)
    orders_df = source.read(t.HEADER)
    release = source.latest()
    first, second, third = split_into_three_batches(odd_dir, t.DETAIL)
    for max_bucket, batches in enumerate([[first], [second + third], []]):
        with source.update() as draft:
            draft.replace(
                t.HEADER,
                orders_df.filter(f"pmod(hash(sales_order_id), 3) <= {max_bucket}"),
            )
        producer.send(*batches)
        sales.run_fact_stream(producer.feed, release, release, store)
    assert_matches_sql(store.read(t.DW_FACT), odd_dir, sql.STREAM_FACT_LOAD)
    orphan_count_sql = (
        "SELECT count(*) FROM src_detail ANTI JOIN src_header USING (sales_order_id)"
    )
    assert [(store.read(sales.PENDING_LINES).count(),)] == fetch_rows(
        odd_dir, orphan_count_sql
    )


def test_daily_sales_joins_orders_and_lines_in_any_arrival_order(
    odd_dir, store, tmp_path, crash
):
    order_producer = BatchProducer(tmp_path, t.HEADER)
    line_producer = BatchProducer(tmp_path, t.DETAIL)
    order_batches = split_into_three_batches(odd_dir, t.HEADER)
    line_batches = split_into_three_batches(odd_dir, t.DETAIL)

    def run_stream():
        sales.run_daily_sales_stream(order_producer.feed, line_producer.feed, store)

    line_producer.send(line_batches[0])
    run_stream()
    assert store.read(sales.DAILY_SALES).count() == 0
    order_producer.send(*order_batches)
    line_producer.send(*line_batches[1:])
    crash(run_stream)
    run_stream()
    assert_matches_sql(
        store.read(sales.DAILY_SALES), odd_dir, sql.STREAM_DAILY_ONLINE_SALES
    )


def expected_customer_versions(data_dir):
    versions = read_rows(data_dir, "dw_customer")
    extracts = read_rows(data_dir, "customer_extracts")
    [(watermark_date,)] = fetch_rows(
        data_dir, "SELECT max(last_updated) FROM dw_watermark"
    )
    for day in sorted({row[1] for row in extracts if row[1] > watermark_date}):
        versions = brute_force.merge_scd2(
            versions, brute_force.individuals_as_of(extracts, day), watermark_date
        )
        watermark_date = day
    return versions


def test_extracts_in_same_batch_are_applied_sequentially(spark, data_dir):
    expected = [
        (*r[:-2], *(d and d.isoformat() for d in r[-2:]))
        for r in expected_customer_versions(data_dir)
    ]
    assert row_multiset(
        queries.stream_customer_history(spark, data_dir)
    ) == row_multiset(expected)


def test_partial_extract_is_buffered_until_complete(spark, odd_dir, tmp_path, crash):
    target = working_copy(spark, odd_dir)
    producer = BatchProducer(tmp_path, t.CUSTOMER_EXTRACTS)
    rows = sorted(read_rows(odd_dir, "customer_extracts"), key=lambda row: row[1])
    split_index = [row[1] for row in rows].index(EXTRACT_DAYS[2]) + 10
    producer.send(rows[:split_index])
    customers.run_customer_extract_stream(producer.feed, target)
    assert watermark(target.latest()) == EXTRACT_DAYS[1]
    producer.send(rows[split_index:])
    crash(lambda: customers.run_customer_extract_stream(producer.feed, target))
    customers.run_customer_extract_stream(producer.feed, target, whole_through=date.max)
    assert watermark(target.latest()) == EXTRACT_DAYS[-1]
    assert row_multiset(target.read(t.DW_CUSTOMER)) == row_multiset(
        expected_customer_versions(odd_dir)
    )


def test_arrive_whole_raises_if_batching_can_split_an_extract(store, tmp_path):
    feed = BatchProducer(tmp_path, t.CUSTOMER_EXTRACTS).feed
    with pytest.raises(ValueError, match="cut an extract"):
        customers.run_customer_extract_stream(feed, store, arrive_whole=True)


def test_restart_with_missing_checkpoint_raises(odd_dir, store):
    feed = FileSource(f"{odd_dir}/product_changes.parquet")
    products.run_product_history_stream(feed, store)
    with pytest.raises(StoreError, match="is missing"):
        products.run_product_history_stream(feed, store.working_copy())
