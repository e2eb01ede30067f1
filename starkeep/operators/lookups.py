"""Surrogate key lookups against dimension tables.

Every lookup adds the dimension's key column (null when unmatched) without dropping or duplicating
rows. The dimension is reduced to one row per member (or per member and day) before the join, so
duplicate join keys cannot cause fan-out.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    isnull,
    length,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from starkeep.operators.constraints import find_duplicate_values, require_no_violations
from starkeep.operators.joins import look_up
from starkeep.operators.presence import having_match, look_up_integer_keys
from starkeep.operators.rows import union_all
from starkeep.schema import Dimension

Lookup = Callable[[DataFrame, DataFrame, Dimension], DataFrame]
# Offset added to days since the epoch so that day numbers are always positive.
DAY_OFFSET = 2**32


def match_count_column(dimension: Dimension) -> str:
    """Return the name of the match count column added by `get_unambiguous_keys`."""
    return f"{dimension.name}_matches"


def get_unambiguous_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's version count and key; the key is null unless the count is 1."""
    return versions.groupBy(dimension.member).agg(
        when(count("*") == 1, F.min(dimension.key)).alias(dimension.key),
        count("*").alias(match_count_column(dimension)),
    )


def with_key(rows: DataFrame, members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the surrogate key from a table with one row per member.

    `members` is an unversioned dimension or the output of `get_unambiguous_keys`.
    """
    lookup_cols = (dimension.member, dimension.key, match_count_column(dimension))
    lookup_df = members.select(
        *(name for name in lookup_cols if name in members.columns)
    )
    return look_up_integer_keys(rows, lookup_df, dimension.member)


def with_first_key(
    rows: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the member's lowest surrogate key, ignoring validity dates."""
    first_keys = versions.groupBy(dimension.member).agg(
        F.min(dimension.key).alias(dimension.key)
    )
    return with_key(rows, first_keys, dimension)


def with_unambiguous_key(
    rows: DataFrame, versions: DataFrame, dimension: Dimension, strict: bool = False
) -> DataFrame:
    """Add the key if exactly one version matches, and the match count in `match_count_column`.

    With `strict`, fail fast and report the member if `rows` references one with multiple versions.
    """
    if strict:
        ambiguous = having_match(
            find_duplicate_values(versions, dimension.member), rows, dimension.member
        )
        require_no_violations(
            f"{dimension.name} lookup", {"ambiguous match": ambiguous}
        )
    count_col = match_count_column(dimension)
    members = get_unambiguous_keys(versions, dimension).withColumn(
        count_col, col(count_col).cast("int")
    )
    keyed = with_key(rows, members, dimension)
    return keyed.withColumn(count_col, zeroifnull(count_col).cast("bigint"))


def with_current_key(
    rows: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the key of the member's open version, if there is exactly one."""
    return with_unambiguous_key(rows, versions.filter(dimension.is_open()), dimension)


def with_key_in_force(
    rows: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    day: str,
    attributes: Sequence[str] = (),
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Add the key and `attributes` of the version in effect on each row's `day`.

    Overlapping versions resolve to the highest key. The point-in-time lookup runs once per
    distinct (member, day) pair and is joined back on those columns. If `rows` is expensive to
    compute, pass a cheaper DataFrame containing all of its (member, day) pairs as `pairs`.
    """
    join_keys = [dimension.member, day]
    queries = (rows if pairs is None else pairs).select(*join_keys).dropna()
    lookup_df = _lookup_keys_as_of(queries, versions, dimension, day)
    if attributes:
        lookup_df = look_up(
            lookup_df, versions.select(dimension.key, *attributes), dimension.key
        )
    return look_up(rows, lookup_df, join_keys).select(
        *rows.columns, dimension.key, *attributes
    )


def exclusive_start_date(dimension: Dimension) -> Column:
    """Return the last day before a version takes effect."""
    start = col("valid_from")
    return when(start == lit(dimension.first_day), date_sub(start, 1)).otherwise(start)


def _lookup_keys_as_of(
    queries: DataFrame, versions: DataFrame, dimension: Dimension, day: str
) -> DataFrame:
    """Find the highest key in effect for each (member, day) in `queries` without a range join.

    As in an interval tree, a version's `level` is the highest bit at which its first and last
    day numbers differ. The version then spans a suffix of one aligned block of days and a prefix
    of the next. Within each block, a running maximum sorted towards the shared boundary includes
    exactly the versions that cover a given day. Each day is therefore processed once per level
    used by its member, regardless of the number of versions.
    """
    member, key = dimension.member, dimension.key
    first_day = date_add(exclusive_start_date(dimension), 1)
    last_day = col("valid_to")
    level = length(F.bin(_day_number(first_day).bitwiseXOR(_day_number(last_day)))) - 1
    endpoints = versions.filter(first_day <= last_day).select(
        member,
        key,
        level.alias("level"),
        explode(array(first_day, last_day)).alias(day),
    )
    events = (
        union_all([endpoints, queries])
        .groupBy(member, day, "level")
        .agg(F.max(key).alias(key))
    )
    member_levels = collect_set("level").over(Window.partitionBy(member))
    events = events.withColumns({"is_asked": isnull("level"), "levels": member_levels})
    event_levels = when(col("is_asked"), col("levels")).otherwise(array("level"))
    events = events.withColumn("level", explode(event_levels))
    events = events.withColumn("number", _day_number(col(day)))
    events = events.withColumn("block", expr("shiftright(number, level)"))
    sweep_order = expr("IF(block % 2 = 0, number, -number)")
    window = Window.partitionBy(member, "level", "block").orderBy(
        sweep_order, "is_asked"
    )
    running_max = F.max(key).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidates = events.withColumn(key, running_max).filter("is_asked")
    return candidates.groupBy(member, day).agg(F.max(key).alias(key))


def _day_number(day: Column) -> Column:
    return unix_date(day).cast("bigint") + DAY_OFFSET
