"""Tests for the SCD Type 2 operators, using a standalone dimension with a string business key."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest

from starkeep import ConstraintError, Dimension, Table
from starkeep.operators import history, lookups, scd2, series
from starkeep.schema import OPEN_END
from tests import brute_force
from tests.support import row_multiset, create_df

JAN, FEB, MAR, APR = (date(2020, month, 1) for month in (1, 2, 3, 4))
SNAPSHOT_SCHEMA = "code string, town string, staff int"
COLUMNS = {"code": "string", "town": "string", "staff": "int"}
TABLE = Table(
    "shop",
    {"key": "bigint", **COLUMNS, "valid_from": "date", "valid_to": "date"},
    key=("key",),
)
SHOP_DIMENSION = Dimension("shop", TABLE, "code", ("town", "staff"), first_day=JAN)
CODES = "abcdefghijkl"


def run_merge(spark, versions, snapshot, effective_date, dimension=SHOP_DIMENSION):
    versions_df = create_df(spark, TABLE.ddl, versions)
    snapshot_df = create_df(spark, SNAPSHOT_SCHEMA, snapshot)
    result = scd2.merge_snapshot(versions_df, snapshot_df, dimension, effective_date)
    merged_rows = row_multiset(TABLE.conform(result.versions))
    assert result.opened == merged_rows.total() - len(versions)
    assert result.closed == (row_multiset(versions) - merged_rows).total()
    return sorted(merged_rows)


def test_reverted_values_and_reinserted_members_get_new_versions(spark):
    first = run_merge(
        spark, [], [("a", "Oslo", None), ("b", "Bern", 1), ("c", "Riga", None)], JAN
    )
    second = run_merge(spark, first, [("a", "Rome", None), ("c", "Riga", None)], FEB)
    snapshot = [("a", "Oslo", None), ("b", "Bern", 1), ("c", "Riga", 0)]
    third = run_merge(spark, second, snapshot, MAR)
    assert third == [
        (1, "a", "Oslo", None, JAN, FEB),
        (2, "b", "Bern", 1, JAN, FEB),
        (3, "c", "Riga", None, JAN, MAR),
        (4, "a", "Rome", None, FEB, MAR),
        (5, "b", "Bern", 1, MAR, OPEN_END),
        (6, "a", "Oslo", None, MAR, OPEN_END),
        (7, "c", "Riga", 0, MAR, OPEN_END),
    ]
    assert run_merge(spark, third, snapshot, APR) == third


def test_merge_with_two_open_versions_closes_only_the_outdated_one(spark):
    stored_rows = [
        (1, "a", "Oslo", 1, JAN, OPEN_END),
        (9, "a", "Rome", 1, FEB, OPEN_END),
    ]
    assert run_merge(spark, stored_rows, [("a", "Oslo", 1)], MAR) == [
        stored_rows[0],
        (*stored_rows[1][:-1], MAR),
    ]


def test_ignore_case_affects_change_detection_but_not_written_values(spark):
    stored_rows = [
        (1, "a", "Oslo", 1, JAN, OPEN_END),
        (2, "b", "Bern", 1, JAN, OPEN_END),
    ]
    case_insensitive_dim = replace(SHOP_DIMENSION, ignore_case=("town",))
    assert run_merge(
        spark,
        stored_rows,
        [("a", "OSLO ", 1), ("b", "BERN ", 2)],
        FEB,
        case_insensitive_dim,
    ) == [
        stored_rows[0],
        (2, "b", "Bern", 1, JAN, FEB),
        (3, "b", "BERN ", 2, FEB, OPEN_END),
    ]


@pytest.mark.parametrize("snapshot", [[("a", "Oslo", 1)] * 2, [(None, "Oslo", 1)]])
def test_duplicate_or_null_business_key_raises(spark, snapshot):
    with pytest.raises(ConstraintError, match="business key"):
        run_merge(spark, [], snapshot, FEB)
    with pytest.raises(ConstraintError, match="business key"):
        scd2.build_initial_versions(
            create_df(spark, SNAPSHOT_SCHEMA, snapshot), SHOP_DIMENSION
        )


def random_snapshot_series(spark, stored_rows, count):
    """Return a series of `count` random snapshots and the expected dimension states.

    The series includes duplicate rows and one empty snapshot. The states are `stored_rows`
    followed by the result of each successive merge.
    """
    rng = random.Random(2)
    days = [FEB + timedelta(days=n) for n in range(count)]
    rows, states = [], [stored_rows]
    for effective_date, day in zip([JAN, *days], days):
        snapshot = {
            code: ("Oslo", rng.choice([1, 1, 1, None])) for code in rng.sample(CODES, 9)
        }
        snapshot = {} if day == days[3] else {**snapshot, "steady": ("Bern", 2)}
        rows += [(day, code, *values) for code, values in snapshot.items()]
        states.append(brute_force.merge_scd2(states[-1], snapshot, effective_date))
    snapshots_df = create_df(
        spark, f"snapshot_date date, {SNAPSHOT_SCHEMA}", rows + rows[::3]
    )
    return series.SnapshotSeries(snapshots_df, days), states


@pytest.mark.parametrize("count", [7, 2 * series.SNAPSHOTS_PER_WORD + 5])
def test_history_from_series_matches_sequential_merges(spark, count):
    snapshots, states = random_snapshot_series(spark, [], count)
    assert row_multiset(
        TABLE.conform(series.history_from_series(snapshots, SHOP_DIMENSION))
    ) == row_multiset(states[-1])


@pytest.mark.parametrize("count", [4, series.SNAPSHOTS_PER_WORD + 1])
def test_merge_series_handles_unchanged_outdated_and_duplicate_versions(spark, count):
    rng = random.Random(count)
    stored_rows = [
        (
            3 * key,
            rng.choice([*CODES, "gone"]),
            "Oslo",
            rng.choice([1, 7, None]),
            JAN,
            end,
        )
        for key, end in enumerate([OPEN_END] * 20 + [JAN, None] * 3)
    ]
    snapshots, states = random_snapshot_series(spark, stored_rows, count)
    merged_df = series.merge_series(
        create_df(spark, TABLE.ddl, stored_rows), snapshots, SHOP_DIMENSION, JAN
    )
    assert row_multiset(merged_df) == row_multiset(states[-1])


def test_turnover_counts_match_sequential_merges_for_long_series(spark):
    snapshots, states = random_snapshot_series(spark, [], series.SNAPSHOTS_PER_WORD + 5)
    expected = []
    for day, before, after in zip(snapshots.days, states, states[1:]):
        old_keys, new_keys = (
            {row[1] for row in rows if row[-1] == OPEN_END} for rows in (before, after)
        )
        reinserted_keys = (new_keys - old_keys) & {row[1] for row in before}
        changed_count = len(after) - len(before) - len(new_keys - old_keys)
        expected.append(
            (
                day,
                len(new_keys),
                len(new_keys - old_keys),
                len(reinserted_keys),
                len(old_keys - new_keys),
                changed_count,
            )
        )
    assert row_multiset(
        series.compute_turnover(snapshots, SHOP_DIMENSION)
    ) == row_multiset(expected)


def test_as_of_lookup_picks_older_version_on_boundary_and_larger_key_on_overlap(spark):
    stored_rows = [
        (1, "a", "Oslo", 1, JAN, FEB),
        (2, "a", "Rome", 1, FEB, OPEN_END),
        (3, "a", None, 1, MAR, APR),
        (4, "a", "Bern", 1, None, OPEN_END),
    ]
    one_day = timedelta(days=1)
    expected = [
        (JAN - one_day, None, None),
        (JAN, 1, "Oslo"),
        (FEB, 1, "Oslo"),
        (FEB + one_day, 2, "Rome"),
        (MAR, 2, "Rome"),
        (APR, 3, None),
        (APR + one_day, 2, "Rome"),
    ]
    visits_df = create_df(
        spark, "code string, day date", [("a", row[0]) for row in expected]
    )
    versions_df = create_df(spark, TABLE.ddl, stored_rows)
    result_df = lookups.with_key_in_force(
        visits_df, versions_df, SHOP_DIMENSION, "day", ["town"]
    )
    assert row_multiset(result_df.select("day", "key", "town")) == row_multiset(
        expected
    )


def test_as_of_lookup_picks_largest_key_among_many_overlapping_versions(spark):
    rng = random.Random(6)
    days = [date(1969, 6, 1) + timedelta(days=n) for n in range(400)]
    starts = [(key, rng.choice("abc"), rng.randrange(400)) for key in range(300)]
    ends = (min(start + rng.choice([0, 1, 2, 5, 30, 70]), 399) for *_, start in starts)
    stored_rows = [
        (key, code, days[start], days[end])
        for (key, code, start), end in zip(starts, ends)
    ]
    versions_df = create_df(
        spark, "key bigint, code string, valid_from date, valid_to date", stored_rows
    )
    visits = [(code, day) for code in "abcd" for day in days]
    keys_per_visit = (
        [v[0] for v in stored_rows if v[1] == code and v[2] < day <= v[3]]
        for code, day in visits
    )
    expected = [
        (*visit, max(matching_keys, default=None))
        for visit, matching_keys in zip(visits, keys_per_visit)
    ]
    visits_df = create_df(spark, "code string, day date", visits)
    assert row_multiset(
        lookups.with_key_in_force(visits_df, versions_df, SHOP_DIMENSION, "day")
    ) == row_multiset(expected)


def test_strict_lookup_raises_only_when_ambiguous_member_is_referenced(spark):
    versions_df = create_df(spark, TABLE.ddl, [(1, "a"), (2, "twice"), (3, "twice")])
    unambiguous_df = create_df(spark, "code string", [("a",), ("z",), (None,)])
    result_df = lookups.with_unambiguous_key(
        unambiguous_df, versions_df, SHOP_DIMENSION, strict=True
    )
    assert row_multiset(result_df) == row_multiset(
        [("a", 1, 1), ("z", None, 0), (None, None, 0)]
    )
    with pytest.raises(ConstraintError, match="twice"):
        lookups.with_unambiguous_key(
            create_df(spark, "code string", [("twice",)]),
            versions_df,
            SHOP_DIMENSION,
            True,
        )


def test_rollback_undoes_later_merges_and_is_idempotent(spark):
    first = run_merge(spark, [], [("a", "Oslo", 1), ("b", "Bern", 1)], JAN)
    second = run_merge(spark, first, [("a", "Rome", 1), ("c", "Riga", 1)], FEB)
    rolled_back_df = history.roll_back_to(
        create_df(spark, TABLE.ddl, second), SHOP_DIMENSION, FEB
    )
    assert (
        row_multiset(rolled_back_df)
        == row_multiset(first)
        == row_multiset(history.roll_back_to(rolled_back_df, SHOP_DIMENSION, FEB))
    )
