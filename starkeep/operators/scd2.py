"""Type 2 slowly changing dimensions (SCD2), maintained by snapshot comparison.

A snapshot has one row per member, with the dimension's business key and tracked columns.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starkeep.errors import ConstraintError
from starkeep.functions.money import total
from starkeep.functions.text import first_matching_label
from starkeep.operators.constraints import find_key_violations, require_no_violations
from starkeep.operators.history import latest_versions
from starkeep.operators.joins import look_up
from starkeep.operators.keys import assign_surrogate_keys, get_max_key
from starkeep.operators.presence import has_small_key_set, having_match, lacking_match
from starkeep.operators.rows import union_all, update_where
from starkeep.schema import Dimension
from starkeep.session import run_concurrently
from starkeep.sources.scratch import stage

# Below this number of outdated versions, Spark broadcasts their states automatically.
MANY_VERSIONS = 2**16


class MergeResult(NamedTuple):
    """The full dimension after a merge, with the counts of opened and closed versions.

    `added` holds only the opened versions, and `delta` is the output of `compute_delta`.
    """

    versions: DataFrame
    opened: int
    closed: int
    added: DataFrame
    delta: DataFrame


def count_members(snapshot: DataFrame, dimension: Dimension) -> int:
    """Count the members in `snapshot`.

    Raises on null or duplicate business keys, since their history would be ambiguous.
    """
    row_count, member_count = snapshot.agg(
        count("*"), count_distinct(dimension.member)
    ).first()
    if row_count != member_count:
        violations = find_key_violations(snapshot, [dimension.member])
        require_no_violations(
            f"{dimension.name} snapshot", {"business key broken": violations}
        )
    return member_count


def opened(members: DataFrame, dimension: Dimension, start: date) -> DataFrame:
    """Return `members` as open versions valid from `start`."""
    return members.withColumns(
        {"valid_from": lit(start), "valid_to": lit(dimension.open_end)}
    )


def build_initial_versions(
    snapshot: DataFrame, dimension: Dimension, seed: int = 1
) -> DataFrame:
    """Build one open version per member, valid from the dimension's first day.

    Surrogate keys start at `seed`.
    """
    _, keyed = run_concurrently(
        snapshot.sparkSession,
        lambda: count_members(snapshot, dimension),
        lambda: assign_surrogate_keys(
            snapshot, dimension.key, [dimension.member], seed - 1
        ),
    )
    return opened(keyed, dimension, dimension.first_day)


def merge_snapshot(
    versions: DataFrame, snapshot: DataFrame, dimension: Dimension, effective_date: date
) -> MergeResult:
    """Merge `snapshot` into the dimension as of `effective_date`.

    Closes the open versions of deleted or changed members, then opens a version for each snapshot
    member without one. Closed versions are immutable, so returning members and reverted values
    get new versions. The merge is idempotent.
    """
    last_key, delta = run_concurrently(
        versions.sparkSession,
        lambda: get_max_key(versions, dimension.key),
        lambda: stage(compute_delta(versions, snapshot, dimension, check_keys=True)),
    )
    counts = count_if(col("held") == 0), total("held"), count_if(isnull("held"))
    (num_to_open, num_to_close, num_invalid), added = run_concurrently(
        versions.sparkSession,
        lambda: delta.agg(*counts).first(),
        lambda: build_new_versions(
            delta, snapshot, dimension, effective_date, last_key
        ),
    )
    if num_invalid:
        # Expected to raise, reporting the invalid business keys and their row counts.
        count_members(snapshot, dimension)
        raise ConstraintError(
            f"{dimension.name} snapshot: business key broken when it was read"
        )
    existing = close_outdated_versions(
        versions, delta, dimension, effective_date, num_to_close
    )
    return MergeResult(
        existing.unionByName(added), num_to_open, num_to_close, added, delta
    )


def compute_delta(
    versions: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    check_keys: bool = False,
) -> DataFrame:
    """Return each (member, `state`) pair found only in the snapshot or only in open versions.

    `held` counts the open versions with that state, so it is 0 for snapshot-only states. This
    aggregation is the only merge step that must shuffle the whole dimension; its output grows
    with the number of changes. A snapshot already partitioned by business key is not reshuffled.

    With `check_keys`, business keys that are null or duplicated in the snapshot are always
    included, with `held` set to null.
    """
    business_key = dimension.member
    columns = [dimension.member, *dimension.compared()]
    current = (
        versions.filter(dimension.is_open()).select(*columns).repartition(business_key)
    )
    incoming = snapshot.select(*columns).repartition(business_key)
    states = union_all([current.withColumn("held", lit(1)), incoming])
    counts = states.groupBy(business_key, *dimension.tracked).agg(
        count("held").alias("held"), count("*").alias("seen")
    )
    if check_keys:
        incoming_count = F.sum(col("seen") - col("held")).over(
            Window.partitionBy(business_key)
        )
        max_allowed = isnotnull(business_key).cast("int")
        counts = counts.withColumn(
            "held", when(incoming_count <= max_allowed, col("held"))
        )
    unmatched = counts.filter("held IN (0, seen) OR held IS NULL")
    return unmatched.select(
        business_key, struct(*dimension.tracked).alias("state"), "held"
    )


def close_outdated_versions(
    versions: DataFrame,
    delta: DataFrame,
    dimension: Dimension,
    effective_date: date,
    num_to_close: int = 0,
) -> DataFrame:
    """Return all `versions`, closing the open ones listed in `delta` on `effective_date`.

    `num_to_close` is their count, if known. When it is large enough that the join may need a
    shuffle, versions of unchanged members bypass the join.
    """
    business_key = dimension.member
    outdated = delta.filter("held > 0")
    unchanged = versions.filter(~dimension.is_open())
    current = versions.filter(dimension.is_open())
    if num_to_close >= MANY_VERSIONS and has_small_key_set(outdated, business_key):
        unchanged = unchanged.unionByName(
            lacking_match(current, outdated, business_key, small=True)
        )
        current = having_match(current, outdated, business_key, small=True)
    joined = look_up(
        current.withColumn("state", dimension.state()),
        outdated,
        [business_key, "state"],
    )
    updated = update_where(joined, isnotnull("held"), {"valid_to": lit(effective_date)})
    return unchanged.unionByName(updated.drop("state", "held"))


def build_new_versions(
    delta: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    effective_date: date,
    last_key: int,
) -> DataFrame:
    """Build the versions to insert for `delta`. New members get keys before changed ones."""
    business_key = dimension.member
    new_state = F.max(when(col("held") == 0, col("state"))).alias("state")
    members = delta.groupBy(business_key).agg(
        new_state, bool_or(col("held") > 0).alias("changed")
    )
    classified = members.filter(isnotnull("state")).select(
        business_key, "changed", "state.*"
    )
    if dimension.ignore_case:
        # The compared state is case-normalized, so take the original values from the snapshot.
        classified = snapshot.join(
            classified.select(business_key, "changed"), business_key
        )
    keyed = assign_surrogate_keys(
        classified, dimension.key, ["changed", business_key], last_key
    )
    return opened(
        keyed.select(dimension.key, business_key, *dimension.tracked),
        dimension,
        effective_date,
    )


def snapshot_diff(
    versions: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per `new`, `deleted` or `changed` member, labeled in `change_kind`.

    The struct `old` is the member's open version with the largest key; `new` is its snapshot row.
    """
    state = dimension.state().alias("state")
    current = latest_versions(versions.filter(dimension.is_open()), dimension)
    old = current.select(dimension.member, struct("*", state).alias("old"))
    new = snapshot.select(dimension.member, struct("*", state).alias("new"))
    conditions = {
        "new": isnull("old"),
        "deleted": isnull("new"),
        "changed": col("old.state") != col("new.state"),
    }
    joined = old.join(new, dimension.member, "full")
    return joined.withColumn("change_kind", first_matching_label(conditions)).filter(
        isnotnull("change_kind")
    )


def changed_versions(
    versions: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return open versions that differ from the snapshot, with its values in the struct `new`."""
    values = struct(*dimension.tracked)
    incoming = snapshot.select(dimension.member, values.alias("new"))
    joined = look_up(
        versions.filter(dimension.is_open()), incoming, dimension.member, "inner"
    )
    # The exact comparison is much cheaper than case normalization and filters out nearly all rows.
    return joined.filter(
        (values != col("new")) & (dimension.state() != dimension.state("new"))
    )


def compare_with_history(
    versions: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify existing members that need a new version by whether their values occurred before.

    `change_kind` is `unseen` if no version matches, `reverted` if a closed version matches and
    the member has an open version, and `returned` otherwise. `matching_key` is the surrogate key
    of the latest matching version.
    """
    incoming = snapshot.select(dimension.member, dimension.state().alias("state"))
    state_matches = dimension.state() == col("state")
    members = (
        look_up(versions, incoming, dimension.member, "inner")
        .groupBy(dimension.member)
        .agg(
            F.max(when(state_matches, col(dimension.key))).alias("matching_key"),
            bool_or(dimension.is_open()).alias("is_open"),
            bool_or(dimension.is_open() & state_matches).alias("up_to_date"),
        )
    )
    conditions = {"unseen": isnull("matching_key"), "reverted": col("is_open")}
    change_kind = first_matching_label(conditions, "returned").alias("change_kind")
    return members.filter(~col("up_to_date")).select(
        dimension.member, change_kind, "matching_key"
    )
