"""Process a series of dated full snapshots in one pass instead of one merge per snapshot.

Most members rarely change between snapshots, so a single aggregation first reduces the series to
runs of consecutive snapshots with the same values (gaps and islands). All later steps operate on
those runs.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from starkeep.functions.text import first_matching_label
from starkeep.operators.joins import look_up
from starkeep.operators.keys import assign_surrogate_keys, get_max_key
from starkeep.schema import Dimension
from starkeep.sources.scratch import stage

# Number of snapshots encoded in each 64-bit word of a member's presence bitmap.
SNAPSHOTS_PER_WORD = 60


class SnapshotSeries(NamedTuple):
    """Snapshots taken on `days`, oldest first. A snapshot may be empty.

    `rows` has the dimension's business key and tracked columns, plus a `snapshot_date` from
    `days`. Rows with the same business key and date are assumed to be exact duplicates.
    """

    rows: DataFrame
    days: Sequence[date]


def history_from_series(series: SnapshotSeries, dimension: Dimension) -> DataFrame:
    """Build SCD2 history, equivalent to merging each snapshot in order into an empty dimension."""
    return _assign_version_keys(
        _build_versions(series, dimension, dimension.first_day), dimension, last_key=0
    )


def merge_series(
    versions: DataFrame,
    series: SnapshotSeries,
    dimension: Dimension,
    effective_date: date,
) -> DataFrame:
    """Merge `series` into the dimension, producing the same rows and keys as sequential merges.

    The first snapshot takes effect on `effective_date` and each later one on the previous
    snapshot's date, just as a load uses the watermark as the effective date of its changes.
    """
    if not series.days:
        return versions
    business_key = dimension.member
    is_initial = col("first") == 0
    incoming = stage(_build_versions(series, dimension, effective_date))
    initial = incoming.filter(is_initial).select(
        business_key, dimension.state().alias("state"), col("valid_to").alias("until")
    )
    current = look_up(versions.filter(dimension.is_open()), initial, business_key)
    state_matches = dimension.state().eqNullSafe(col("state"))
    updated = current.withColumn(
        "valid_to", when(state_matches, col("until")).otherwise(effective_date)
    )

    match_flags = current.groupBy(business_key).agg(
        bool_or(state_matches).alias("goes_on")
    )
    added = (
        incoming.join(match_flags, business_key, "left")
        .filter(~(is_initial & col("goes_on").eqNullSafe(True)))
        .withColumn("changed", col("changed") | (is_initial & isnotnull("goes_on")))
    )
    added = _assign_version_keys(added, dimension, get_max_key(versions, dimension.key))
    closed = versions.filter(~dimension.is_open())
    return closed.union(updated.select(*versions.columns)).union(
        added.select(*versions.columns)
    )


def compute_turnover(series: SnapshotSeries, dimension: Dimension) -> DataFrame:
    """Count each snapshot's `members`, and those `added`, `returned`, `removed` and `changed`."""

    def count_transitions(*transitions: str) -> Column:
        is_transition = (col("number") == col("first")) & col("move").isin(*transitions)
        return F.sum(when(is_transition, col("count")))

    runs = _with_transitions(_find_runs(series, dimension), dimension)
    run_counts = runs.groupBy("first", "last", "move").count()
    counts = (
        run_counts.withColumn("number", explode(sequence("first", "last")))
        .groupBy("number")
        .agg(
            F.sum("count").alias("members"),
            count_transitions("entered", "returned").alias("added"),
            count_transitions("returned").alias("returned"),
            count_transitions("changed").alias("changed"),
        )
    )
    indices = series.rows.sparkSession.range(len(series.days), numPartitions=1).toDF(
        "number"
    )
    # An unpartitioned window is safe here: there is only one row per snapshot.
    previous_count = lag("members", default=0).over(Window.orderBy("number"))
    filled_counts = indices.join(counts, "number", "left").fillna(0)
    return filled_counts.select(
        _date_array(series.days)[col("number")].alias("snapshot_date"),
        "members",
        "added",
        "returned",
        (previous_count + col("added") - col("members")).alias("removed"),
        "changed",
    )


def _find_runs(series: SnapshotSeries, dimension: Dimension) -> DataFrame:
    """Return each member's runs of unchanged values, with `first` and `last` snapshot indices.

    Runs are split at bitmap word boundaries, even if the values continue into the next word.
    """
    index = (
        array_position(_date_array(series.days), col("snapshot_date")).cast("int") - 1
    )
    indexed = series.rows.withColumn("bit", index % SNAPSHOTS_PER_WORD)
    bitmaps = indexed.groupBy(
        dimension.member, *dimension.tracked, (index - col("bit")).alias("offset")
    ).agg(
        expr("bit_or(shiftleft(1L, bit)) AS seen"),
        expr("sequence(min(bit), max(bit)) bits"),
    )
    # A run starts at a set bit whose next lower bit is clear, and spans consecutive set bits.
    run_starts = bitmaps.withColumn("bit", explode("bits")).filter(
        "(seen << 1 >> bit) & 3 = 2"
    )
    run_length = expr("bit_count((seen >> bit) ^ ((seen >> bit) + 1)) - 1")
    first_index = col("offset") + col("bit")
    return run_starts.select(
        dimension.member,
        *dimension.tracked,
        first_index.alias("first"),
        (first_index + run_length - 1).alias("last"),
    )


def _with_transitions(runs: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the previous run's last snapshot index (`last_seen`) and the transition type (`move`)."""
    window = _member_window(dimension)
    transitions = {
        "entered": isnull("last_seen"),
        "returned": col("last_seen") < col("first") - 1,
        "changed": col("last_state") != dimension.state(),
    }
    lag_columns = {
        "last_seen": lag("last").over(window),
        "last_state": lag(dimension.state()).over(window),
    }
    return runs.withColumns(lag_columns).withColumn(
        "move", first_matching_label(transitions, "stayed")
    )


def _build_versions(
    series: SnapshotSeries, dimension: Dimension, effective_date: date
) -> DataFrame:
    """Build versions without surrogate keys.

    `first` is the index of the snapshot that opens the version, and `changed` marks versions
    that directly supersede another.
    """
    window = _member_window(dimension)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    runs = _with_transitions(_find_runs(series, dimension), dimension)
    starts = runs.withColumn("final", F.max("last").over(full_window)).filter(
        "move <> 'stayed'"
    )
    last_index = coalesce(lead("last_seen").over(window), "final")
    boundary_dates = _date_array(
        [effective_date, *series.days[:-1], dimension.open_end]
    )
    return starts.select(
        dimension.member,
        *dimension.tracked,
        boundary_dates[col("first")].alias("valid_from"),
        boundary_dates[last_index + 1].alias("valid_to"),
        "first",
        (col("move") == "changed").alias("changed"),
    )


def _assign_version_keys(
    versions: DataFrame, dimension: Dimension, last_key: int
) -> DataFrame:
    order_by = ["first", "changed", dimension.member]
    return assign_surrogate_keys(versions, dimension.key, order_by, last_key).drop(
        "first", "changed"
    )


def _member_window(dimension: Dimension) -> WindowSpec:
    """Return a window over each member's runs in order, at most one row per snapshot."""
    return Window.partitionBy(dimension.member).orderBy("first")


def _date_array(dates: Sequence[date]) -> Column:
    return lit(list(dates)).cast("array<date>")
