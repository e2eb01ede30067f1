"""Apply change data capture (CDC) logs and build SCD Type 2 history from them.

A change log has `change_id`, `changed_at`, `change_type`, a key, and the values after the change.
Changes are ordered by timestamp, then id. A `delete` removes the row; any other type is an upsert
that overwrites the values, including with nulls. Rows with the same id are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    date_sub,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from starkeep.operators.ordered import OrderedGroups
from starkeep.operators.rows import delete_where, union_all, update_where
from starkeep.schema import Dimension

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
INSERT = "insert"
DELETE = "delete"


def is_delete() -> Column:
    """Return true for deletes and false otherwise, including when `change_type` is null."""
    return col("change_type").eqNullSafe(DELETE)


def latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each value of `keys`. Null timestamps sort first."""
    latest = max_by(struct(*changes.columns), struct(*CHANGE_ORDER_COLUMNS))
    return changes.groupBy(*keys).agg(latest.alias("change")).select("change.*")


def first_inserts(changes: DataFrame, key: str) -> DataFrame:
    """Return the earliest insert for each `key`."""
    earliest = min_by(struct(*changes.columns), struct(*CHANGE_ORDER_COLUMNS))
    inserts = changes.filter(col("change_type") == INSERT)
    return inserts.groupBy(key).agg(earliest.alias("change")).select("change.*")


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Merge `changes` into `target`, recording the `last_change_id` applied to each row.

    Columns outside `value_columns` are preserved, and are null in inserted rows. Only the latest
    change matters, so the log is deduplicated to one row per key before the join.
    """
    updates = changes.select(
        key, "change_type", *CHANGE_ORDER_COLUMNS, struct(*value_columns).alias("new")
    )
    joined = target.join(latest_changes(updates, key), key, "full")
    new_values = {name: col("new")[name] for name in value_columns}
    merged = update_where(
        delete_where(joined, is_delete()), isnotnull("change_id"), new_values
    )
    return merged.select(*target.columns, col("change_id").alias("last_change_id"))


def build_nightly_history(
    snapshot: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build the SCD Type 2 history that nightly loads would produce, starting from `snapshot`.

    Each load sees only a member's last change of the day and backdates it by one day.
    Deduplicating to those changes also limits each window partition to one row per day.
    """
    natural_key = dimension.member
    change_date = to_date("changed_at").alias("day")
    dated_changes = changes.select(
        natural_key,
        *dimension.tracked,
        "change_type",
        *CHANGE_ORDER_COLUMNS,
        change_date,
    )
    events = union_all([snapshot, latest_changes(dated_changes, natural_key, "day")])
    window = Window.partitionBy(natural_key).orderBy(asc_nulls_first("day"))
    state = when(~is_delete(), dimension.state())
    flagged = events.withColumn("differs", ~state.eqNullSafe(lag(state).over(window)))
    valid_from = coalesce(date_sub("day", 1), lit(dimension.first_day))
    valid_to = coalesce(lead(valid_from).over(window), lit(dimension.open_end))
    versions = flagged.filter("differs").withColumns(
        {"valid_from": valid_from, "valid_to": valid_to}
    )
    return versions.filter(~is_delete()).select(
        natural_key,
        row_number().over(window).alias("version_number"),
        *dimension.tracked,
        "valid_from",
        "valid_to",
    )


def build_full_history(
    changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return one version per change that modified `value_columns`.

    Each version is valid from `started_at` to `ended_at`, which is null for current versions.
    """
    groups = OrderedGroups(key, CHANGE_ORDER_COLUMNS)
    state = when(~is_delete(), struct(*value_columns)).alias("state")
    events = groups.split(changes.select(key, *CHANGE_ORDER_COLUMNS, state).distinct())
    with_previous = groups.with_previous(events, "previous", "state")
    state_changes = with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    )
    versions = groups.with_next(state_changes, "next").filter(isnotnull("state"))
    return versions.select(
        "change_id",
        key,
        "state.*",
        col("changed_at").alias("started_at"),
        col("next.changed_at").alias("ended_at"),
    )
