"""Tests for surrogate keys, ordered groups, row updates, constraints, baskets and connected components."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, lit

from starkeep import ConstraintError, Table
from starkeep.operators import joins, ordered, presence, rows
from starkeep.operators.baskets import Baskets
from starkeep.operators.calendar import Calendar
from starkeep.operators.components import connected_components
from starkeep.operators.constraints import validate_constraints
from starkeep.operators.keys import assign_surrogate_keys
from starkeep.plans.tables import CALENDAR, THIRTY_YEAR_CALENDAR
from tests.support import row_multiset, create_df, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(
    spark, partitions
):
    rng = random.Random(partitions)
    pairs = [
        ("hot" if n % 3 else f"g{n}", n * 2**50)
        for n in rng.sample(range(-500, 500), 1000)
    ]
    source_df = create_df(spark, "group string, id bigint", pairs).repartition(
        partitions
    )
    with settings(spark, NO_COALESCE_CONF):
        keyed_df = assign_surrogate_keys(source_df, "key", ["group", "id"], after=2**40)
    assert len(keyed_df.inputFiles()) > 4
    assert row_multiset(keyed_df) == row_multiset(
        (*pair, key) for key, pair in enumerate(sorted(pairs), 2**40 + 1)
    )


def test_surrogate_keys_support_descending_order(spark):
    keyed_df = assign_surrogate_keys(spark.range(100), "key", [desc("id")], after=2**40)
    assert row_multiset(keyed_df) == row_multiset(
        (n, 2**40 + 100 - n) for n in range(100)
    )


def test_assign_surrogate_keys_handles_empty_input(spark):
    assert assign_surrogate_keys(spark.range(0), "key", ["id"]).collect() == []


def test_calendar_date_keys_start_at_one(spark):
    days = CALENDAR.rows(spark).collect()
    assert (len(days), THIRTY_YEAR_CALENDAR.length) == (1460, 10956)
    assert tuple(days[0]) == (1, date(2011, 1, 1), 1, "January", 2011, 1)
    assert tuple(days[424]) == (425, date(2012, 2, 29), 2, "February", 2012, 29)
    assert tuple(days[-1]) == (1460, date(2014, 12, 30), 12, "December", 2014, 30)
    with pytest.raises(ValueError, match="before"):
        Calendar(date(2011, 1, 2), date(2011, 1, 1))


@pytest.mark.parametrize("limit", [10, 10_000], ids=["in_blocks", "whole"])
def test_lag_lead_and_running_max_span_blocks_of_skewed_group(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", limit)
    rng = random.Random(5)
    events = [
        (
            rng.choice([7, 7, rng.randrange(20)]),
            n,
            rng.choice([None, None, rng.randrange(999)]),
        )
        for n in range(400)
    ]
    groups = ordered.OrderedGroups("group", ("n",))
    split_df = groups.split(create_df(spark, "group int, n int, value int", events))
    assert (ordered.BLOCK in split_df.columns) == (limit == 10)
    result_df = split_df.filter("n NOT BETWEEN 100 AND 300")
    result_df = groups.with_next(
        groups.with_previous(result_df, "before", "value"), "after"
    )
    result_df = groups.with_earlier_max(result_df, "peak", col("value"))

    filtered_events = [event for event in events if not 100 <= event[1] <= 300]
    expected = []
    for group, n, _ in filtered_events:
        preceding = [
            event for event in filtered_events if event[0] == group and event[1] < n
        ]
        following = [
            event[1] for event in filtered_events if event[0] == group and event[1] > n
        ]
        preceding_max = max(
            (value for *_, value in preceding if value is not None), default=None
        )
        previous = preceding[-1][1:] if preceding else (None, None)
        expected.append((n, *previous, min(following, default=None), preceding_max))
    assert row_multiset(
        result_df.select("n", "before.*", "after.n", "peak")
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    "kind, keys",
    [
        ("bigint", [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**63 - 1]),
        ("smallint", [-32768, -1, 0, 32, 63, 64]),
        ("string", ["", "A", "a", "b"]),
    ],
)
@pytest.mark.parametrize("start", [0, 1])
def test_semi_and_anti_joins_separate_matched_and_unmatched_rows(
    spark, kind, keys, start
):
    all_rows = [(key,) for key in [*keys, *keys, None]]
    matched_rows = [(key,) for key in keys[start::2]] * 2
    left_df = create_df(spark, f"key {kind}", all_rows)
    right_df = create_df(spark, f"key {kind}", [*matched_rows, (None,)])
    assert row_multiset(
        presence.having_match(left_df, right_df, "key")
    ) == row_multiset(matched_rows)
    assert row_multiset(
        presence.lacking_match(left_df, right_df, "key")
    ) == row_multiset(all_rows) - row_multiset(matched_rows)
    assert row_multiset(
        presence.find_missing_keys(left_df, right_df, "key")
    ) == row_multiset(zip(keys[1 - start :: 2]))
    if kind != "string":
        assert row_multiset(
            joins.filter_by_key_ranges(left_df, right_df, "key")
        ) >= row_multiset(matched_rows)
        assert (
            joins.filter_by_key_ranges(left_df, right_df.limit(0), "key").count() == 0
        )


def test_outlier_key_does_not_widen_covering_ranges(spark):
    keys_df = spark.range(10**9, 2 * 10**9, 10**5).union(
        create_df(spark, "id bigint", [(7,), (None,)])
    )
    ranges = joins.covering_ranges(keys_df, "id")
    assert (
        ranges[0] == (7, 7, 1)
        and ranges[1].low == 10**9
        and len(ranges) <= joins.MAX_RANGES
    )
    assert keys_df.filter(joins.in_ranges("id", ranges)).count() == 10_001


@pytest.mark.parametrize("words, expected", [(3, [70, 71, 900]), (2, range(70, 901))])
def test_prefilter_is_exact_for_small_key_sets_and_falls_back_to_ranges(
    spark, monkeypatch, words, expected
):
    monkeypatch.setattr(presence, "BROADCAST_WORDS", words)
    keys_df = create_df(spark, "id bigint", [(70,), (71,), (900,), (None,)])
    assert row_multiset(
        presence.prefilter_by_keys(spark.range(1000), keys_df, "id")
    ) == row_multiset(zip(expected))
    assert (
        presence.prefilter_by_keys(spark.range(1000), keys_df.limit(0), "id").count()
        == 0
    )


def test_null_condition_neither_updates_nor_deletes(spark):
    df = create_df(spark, "a int, b int", [(1, 2), (None, 3), (-1, 4)])
    is_positive = col("a") > 0
    swapped_df = rows.update_where(
        df, is_positive, {"a": col("b"), "b": col("a")}, "hit"
    )
    assert row_multiset(swapped_df) == row_multiset(
        [(2, 1, True), (None, 3, False), (-1, 4, False)]
    )
    assert row_multiset(rows.delete_where(df, is_positive)) == row_multiset(
        [(None, 3), (-1, 4)]
    )


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    defaults = {"a": lit(1), "b": lit(2)}
    result_df = rows.with_defaults(
        create_df(spark, "a int", [(None,)]), "abc", defaults
    )
    assert row_multiset(result_df) == row_multiset([(None, 2, None)])


def test_repeat_rows_replicates_each_row_by_its_count(spark):
    counts = {"none": 0, "one": 1, "piece": rows.COPIES_PER_CHUNK, "many": 123_457}
    counts_df = create_df(spark, "name string, n bigint", counts.items())
    repeated_df = rows.repeat_rows(counts_df, "n")
    assert dict(repeated_df.groupBy("name").count().collect()) == +Counter(counts)
    numbered_rows = [
        (name, n + 1) for name, count in counts.items() for n in range(count)
    ]
    assert row_multiset(
        rows.repeat_rows(counts_df, "n", number="copy")
    ) == row_multiset(numbered_rows)


@pytest.mark.parametrize(
    "bad_row, complaint",
    [
        ((1, 10, 5), "primary key broken"),
        ((None, 10, 5), "null_key"),
        ((3, 11, 5), 'unknown key {"reference":"parent","missing":11'),
        ((3, 10, None), "required value missing"),
    ],
)
def test_validation_error_identifies_violated_constraint(spark, bad_row, complaint):
    columns = {"id": "int", "parent": "int", "amount": "int"}
    table = Table("child", columns, key=("id",), required=("amount",))
    references = {"parent": create_df(spark, "parent int", [(10,)])}
    valid_rows = [(1, 10, 5), (2, None, 0)]
    validate_constraints(create_df(spark, table.ddl, valid_rows), table, references)
    with pytest.raises(ConstraintError, match=complaint):
        validate_constraints(
            create_df(spark, table.ddl, [*valid_rows, bad_row]), table, references
        )


@pytest.mark.parametrize("tile_items", [1, 4, 64])
def test_pair_counts_are_exact_for_all_basket_sizes(spark, tile_items):
    rng = random.Random(tile_items)
    sizes = [150, 90, 90, 70, *(rng.choice([1, 2, 3, 6, 12]) for _ in range(150))]
    baskets = [sorted(rng.sample(range(200), size)) for size in sizes]
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    duplicates = entries[::7] + entries[-1:] * 500
    result = Baskets.of(
        create_df(spark, "basket int, item int", entries + duplicates), tile_items
    )
    assert row_multiset(result.repeated_pairs()) == row_multiset(
        (*pair, n) for pair, n in pair_counts.items() if n > 1
    )
    assert dict(result.per_item().collect()) == Counter(item for _, item in entries)
    assert result.count() == len(baskets)


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_df = spark.range(300_000).select(
        lit(0).alias("basket"), col("id").alias("item")
    )
    small_df = create_df(spark, "basket int, item bigint", [(1, 5), (1, 9), (1, -1)])
    assert row_multiset(
        Baskets.of(large_df.union(small_df)).repeated_pairs()
    ) == row_multiset([(5, 9, 2)])


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(11)
    chain = rng.sample(range(300), 300)
    cycle = rng.sample(range(1000, 1020), 20)
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[1], cycle[0]),
    ]
    edges += [(5999, spoke) for spoke in range(5000, 5200)] + [(7000, 7000)]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1020)
    ]
    expected += [(node, 5000) for node in [*range(5001, 5200), 5999]]
    assert row_multiset(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ) == row_multiset(expected)
