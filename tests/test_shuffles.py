"""Tests for how often jobs shuffle sales data when no table is small enough to auto-broadcast."""

import re
from datetime import date, datetime
from decimal import Decimal
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from starkeep import session
from starkeep.errors import ConstraintError
from starkeep.operators import presence, recommend, scd2
from starkeep.operators.joins import look_up
from starkeep.plans.loads import arrivals
from starkeep.plans.loads import queries as loads
from starkeep.plans.reports.queries import same_day_repeat_purchases
from starkeep.plans.tables import CUSTOMERS, INITIAL_VALID_FROM
from starkeep.schema import OPEN_END
from tests.shop import line, order
from tests.support import row_multiset, create_df, explain_plan, settings

# Synthetic source data. Product 31 is not in the product dimension yet.
SOURCE_DATA = {
    "src_customer": [(10, 1, None)],
    "src_person": [(1, "Ada", "Lee")],
    "src_product": [(30, "Rope", Decimal(10)), (31, "Hook", Decimal(2))],
    "src_header": [order(order_id, datetime(2014, 1, 1), 10) for order_id in (1, 2)],
    "src_detail": [line(1, 30, 1, 5), line(2, 30, 2, 10), line(2, 31, 1, 2)],
    "customer_extracts": [(10, date(2014, 3, 31), 1, None, "Ada", "Lee")],
    "dw_customer": [(1, 10, "Ada", "Lee", INITIAL_VALID_FROM, OPEN_END)],
    "dw_product": [(1, 30, "Rope", Decimal(10), INITIAL_VALID_FROM, OPEN_END)],
    "dw_watermark": [(1, date(2013, 12, 31))],
}
SNAPSHOT_SCHEMA = "customer_id bigint, first_name string, last_name string"
SHUFFLE_PATTERN = (
    r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (?!SinglePartition)(.*)"
)


@pytest.fixture(scope="module")
def shop(store_of):
    return store_of(**SOURCE_DATA).location


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record the shuffles in Parquet writes.

    Yields a function that returns the partitioning of each shuffle recorded so far whose input
    includes all the given columns.
    """
    exchanges = []
    original_write = DataFrameWriter.parquet
    explain_lock = Lock()

    def spy_write(writer, path):
        with explain_lock:
            exchanges.extend(
                re.findall(SHUFFLE_PATTERN, explain_plan(writer._df, "formatted"))
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(presence, "PACK_FROM_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        yield lambda *columns: [
            partitioning
            for inputs, partitioning in exchanges
            if all(f"{c}#" in inputs for c in columns)
        ]


@pytest.mark.parametrize(
    "repeats, limit, packed",
    [([], 10_000, True), ([(63, 8, 8)], 10_000, False), ([], 100, False)],
)
def test_numeric_lookup_is_packed_when_table_is_small_with_unique_keys(
    spark, monkeypatch, repeats, limit, packed
):
    monkeypatch.setattr(presence, "PACK_FROM_ROWS", 0)
    monkeypatch.setattr(presence, "BROADCAST_BYTES", limit)
    keys = [2**63 - 1, 64, 63, 5, 0, -1, -64, -65, -(2**63), None]
    entries = [(key, n if n % 3 else None, -n) for n, key in enumerate(keys)]
    lookup_df = create_df(spark, "id bigint, a bigint, b int", entries + repeats)
    input_df = create_df(
        spark, "n int, id bigint", list(enumerate([*keys, 63, 4, 62, -2, 1_000]))
    )
    result_df = presence.look_up_integer_keys(input_df, lookup_df, "id")
    expected_df = look_up(input_df, lookup_df, "id")
    assert (result_df.dtypes, row_multiset(result_df)) == (
        expected_df.dtypes,
        row_multiset(expected_df),
    )
    assert ("bit_count" in explain_plan(result_df)) == packed


def test_group_shares_are_not_shuffled_with_purchases(spark, monkeypatch, shuffles):
    pairs = [
        (buyer, item)
        for buyer in range(1, 9)
        for item in range(24)
        if item % buyer == 0
    ]
    purchases_df = create_df(spark, "buyer bigint, item bigint", pairs)
    tables = purchases_df, spark.range(9).toDF("buyer"), spark.range(26).toDF("item")
    baseline = row_multiset(recommend.recommend(*tables, top=2, groups=3, passes=2))
    assert shuffles("buyer", "part") and not shuffles("item", "part")
    monkeypatch.setattr(recommend, "BUYER_PURCHASES", 4)
    assert (
        row_multiset(recommend.recommend(*tables, top=2, groups=3, passes=2))
        == baseline
    )


def test_repeat_purchases_scales_shuffle_partitions_with_line_count(
    spark, store_of, monkeypatch, shuffles
):
    monkeypatch.setattr(session, "PARTITION_ROWS", 2)
    source = store_of(**{**SOURCE_DATA, "src_detail": SOURCE_DATA["src_detail"] * 20})
    result_df = same_day_repeat_purchases(spark, source.location).drop("order_day")
    assert row_multiset(result_df) == row_multiset(
        [(10, 30, 40, 2, 60, 300), (10, 31, 20, 1, 20, 40)]
    )
    assert {
        re.search(r", (\d+)\),", partitioning)[1] for partitioning in shuffles()
    } == {"30"}


def test_nightly_load_compares_lines_only_for_changed_orders(
    spark, store_of, monkeypatch
):
    compared_order_ids = []
    original_line_differences = arrivals._line_differences

    def spy_line_differences(txn, source, orders):
        compared_order_ids.extend(row.sales_order_id for row in orders.collect())
        return original_line_differences(txn, source, orders)

    monkeypatch.setattr(arrivals, "_line_differences", spy_line_differences)
    backdated_order = (3, datetime(2013, 12, 31), 10, True, datetime(2014, 1, 2))
    updated_tables = {
        "src_header": [*SOURCE_DATA["src_header"], backdated_order],
        "src_detail": [*SOURCE_DATA["src_detail"], line(3, 30, 1, 7)],
    }
    changed_df = loads.nightly_load(
        spark, store_of(**{**SOURCE_DATA, **updated_tables}).location
    )
    assert row_multiset(changed_df) == row_multiset(
        [(1096, 1, 1, 1, 7), (1097, 1, 1, 3, 15), (1097, 1, 2, 1, 2)]
    )
    assert compared_order_ids == [3]


@pytest.mark.parametrize(
    "broadcast, hashed, join",
    [
        (10_000, 0, "BroadcastHashJoin"),
        (1_000, 500, "ShuffledHashJoin"),
        (1_000, 50, "SortMerge"),
    ],
)
def test_string_byte_size_determines_lookup_join_strategy(
    spark, monkeypatch, shuffles, broadcast, hashed, join
):
    monkeypatch.setattr(presence, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(presence, "HASHED_BYTES", hashed)
    names = [
        (64, "é" * 500),
        (63, ""),
        (5, None),
        (0, "Rope"),
        (-1, "Hook "),
        (None, "Axe"),
    ]
    lookup_df = create_df(spark, "id bigint, name string", names)
    input_df = create_df(
        spark, "n int, id bigint", list(enumerate([64, 63, 5, 0, 0, -1, 4, 200, None]))
    )
    result_df = presence.look_up_integer_keys(input_df, lookup_df, "id")
    expected_df = look_up(input_df, lookup_df, "id")
    assert join in explain_plan(result_df)
    assert (result_df.dtypes, row_multiset(result_df)) == (
        expected_df.dtypes,
        row_multiset(expected_df),
    )


@pytest.mark.parametrize(
    "members",
    [[(10, "Lee")] * 2, [(10, "Lee"), (10, "Roy")], [(11, "Lee")] * 2, [(None, "Lee")]],
)
def test_scd2_merge_rejects_invalid_business_keys_even_in_unchanged_rows(
    spark, members
):
    existing_rows = [
        (n, customer_id, "Ada", "Lee", INITIAL_VALID_FROM, OPEN_END)
        for n, customer_id in enumerate([10, None])
    ]
    snapshot_df = create_df(
        spark,
        SNAPSHOT_SCHEMA,
        [(customer_id, "Ada", name) for customer_id, name in members],
    )
    versions_df = create_df(spark, CUSTOMERS.table.ddl, existing_rows)
    with pytest.raises(ConstraintError, match="business key broken.*row_count"):
        scd2.merge_snapshot(versions_df, snapshot_df, CUSTOMERS, date(2014, 1, 1))


def test_scd2_merge_joins_only_changed_business_keys_to_expire_versions(
    spark, monkeypatch
):
    joined_keys, effective_date = [], date(2014, 1, 1)

    def spy_look_up(df, lookup_df, on):
        joined_keys.extend(row.customer_key for row in df.collect())
        return look_up(df, lookup_df, on)

    monkeypatch.setattr(scd2, "look_up", spy_look_up)
    monkeypatch.setattr(scd2, "MANY_VERSIONS", 1, raising=False)
    customers_by_key = {
        1: (10, "Lee"),
        2: (11, "Lee"),
        3: (11, "Roy"),
        4: (200, "Lee"),
        5: (None, "Lee"),
    }
    existing_rows = [
        (key, customer_id, "Ada", name, INITIAL_VALID_FROM)
        for key, (customer_id, name) in customers_by_key.items()
    ]
    versions_df = create_df(
        spark, CUSTOMERS.table.ddl, [(*row, OPEN_END) for row in existing_rows]
    )
    snapshot_df = create_df(
        spark, SNAPSHOT_SCHEMA, [(10, "Ada", "Lee"), (11, "Ada", "Roy")]
    )
    merged_df = scd2.merge_snapshot(
        versions_df, snapshot_df, CUSTOMERS, effective_date
    ).versions
    assert row_multiset(merged_df) == row_multiset(
        [
            (*row, effective_date if row[0] in (2, 4) else OPEN_END)
            for row in existing_rows
        ]
    )
    assert sorted(joined_keys) == [2, 3, 4]
