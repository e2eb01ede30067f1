"""Query, audit and repair the history of a type 2 slowly changing dimension (SCD2)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, max_by, struct, when

from starkeep.functions.text import first_matching_label
from starkeep.operators.constraints import any_null, find_duplicate_values
from starkeep.operators.joins import look_up
from starkeep.operators.lookups import exclusive_start_date
from starkeep.operators.ordered import OrderedGroups
from starkeep.operators.rows import delete_where, union_all, update_where
from starkeep.schema import Dimension

VALIDITY_COLUMNS = ("valid_from", "valid_to")


def format_validity_dates(versions: DataFrame) -> DataFrame:
    """Format validity dates as `yyyy-MM-dd`, since many clients cannot represent the year 9999."""
    return versions.withColumns(
        {name: col(name).cast("string") for name in VALIDITY_COLUMNS}
    )


def latest_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the version with the highest surrogate key for each member."""
    value_cols = [name for name in versions.columns if name != dimension.member]
    latest_values = [max_by(name, dimension.key).alias(name) for name in value_cols]
    return (
        versions.groupBy(dimension.member).agg(*latest_values).select(*versions.columns)
    )


def as_of(versions: DataFrame, dimension: Dimension, day: date) -> DataFrame:
    """Return each member's version in effect on `day`, breaking ties by highest key."""
    in_effect = (exclusive_start_date(dimension) < lit(day)) & (
        col("valid_to") >= lit(day)
    )
    return latest_versions(versions.filter(in_effect), dimension)


def version_ordering(dimension: Dimension) -> OrderedGroups:
    """Return an ordering of each member's versions by start date, then surrogate key."""
    return OrderedGroups(dimension.member, ("valid_from", dimension.key))


def audit(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Check the version history and return one row per version and `finding`.

    A version is `undated` if a validity date is null, `inverted` if its dates are reversed, and
    `several_open` if it is one of multiple open versions of a member. It is an `overlap` if it
    starts before the latest end date of the member's earlier versions, or a `gap` if after.
    """
    date_finding = first_matching_label(
        {"undated": any_null(VALIDITY_COLUMNS), "inverted": ~_has_valid_date_range()}
    )
    open_versions = versions.filter(dimension.is_open())
    duplicate_members = find_duplicate_values(open_versions, dimension.member)
    several_open = look_up(
        open_versions, duplicate_members, dimension.member, "left_semi"
    )

    ordering = version_ordering(dimension)
    valid = versions.filter(_has_valid_date_range()).select(
        dimension.key, dimension.member, *VALIDITY_COLUMNS
    )
    with_max_end = ordering.with_earlier_max(
        ordering.split(valid), "reach", col("valid_to")
    )
    start = col("valid_from")
    max_end = col("reach")
    continuity_finding = first_matching_label(
        {"overlap": start < max_end, "gap": start > max_end}
    )

    checks = [
        (versions, date_finding),
        (several_open, lit("several_open")),
        (with_max_end, continuity_finding),
    ]
    return union_all(
        df.select(dimension.key, finding.alias("finding"), dimension.member)
        for df, finding in checks
    ).filter(isnotnull("finding"))


def trim_overlaps(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Cap `valid_to` at the next version's start date and flag updated rows in `repaired`.

    Gaps are preserved. Versions with null or inverted dates pass through unchanged and are
    ignored when finding the next version.
    """
    ordering = version_ordering(dimension)
    valid = ordering.with_next(
        ordering.split(versions.filter(_has_valid_date_range())), "next"
    )
    next_start = col("next.valid_from")
    overlaps_next = col("valid_to") > next_start
    trimmed = update_where(
        valid, overlaps_next, {"valid_to": next_start}, flag="repaired"
    )
    invalid = versions.filter(~_has_valid_date_range()).withColumn(
        "repaired", lit(False)
    )
    return invalid.unionByName(trimmed.select(*invalid.columns))


def with_run_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Add `new_key`, the first key in each run of contiguous versions with identical state."""
    ordering = version_ordering(dimension)
    valid = ordering.split(versions.filter(_has_valid_date_range()))
    valid = ordering.with_previous(
        valid, "previous", "valid_to", dimension.state().alias("state")
    )
    is_adjacent = col("previous.valid_to") == col("valid_from")
    same_run = (is_adjacent & (col("previous.state") == dimension.state())).eqNullSafe(
        True
    )
    valid = ordering.with_earlier_max(
        valid, "run", when(~same_run, struct(*ordering.order))
    )
    run_key = when(same_run, col("run")[dimension.key]).otherwise(col(dimension.key))
    invalid = versions.filter(~_has_valid_date_range()).withColumn(
        "new_key", col(dimension.key)
    )
    return invalid.unionByName(
        valid.select(*versions.columns, run_key.alias("new_key"))
    )


def collapse_runs(runs: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge each run from `with_run_keys` into one version, with its row count in `versions`."""
    run_stats = runs.groupBy(col("new_key").alias(dimension.key)).agg(
        F.max("valid_to").alias("valid_to"), count("*").alias("versions")
    )
    return runs.drop("new_key", "valid_to").join(run_stats, dimension.key)


def roll_back_to(versions: DataFrame, dimension: Dimension, day: date) -> DataFrame:
    """Restore the dimension to its state after loading data through `day`.

    Changes from later loads are dated on or after `day`. Versions opened by those loads are
    deleted, and each member's latest version still in effect on `day` is reopened.
    """
    retained = delete_where(versions, col("valid_from") >= lit(day))
    active_by_member = retained.filter(col("valid_to") >= lit(day)).groupBy(
        dimension.member
    )
    latest = active_by_member.agg(
        F.max(dimension.key).alias(dimension.key),
        max_by(~dimension.is_open(), dimension.key).alias("reopen"),
    )
    flagged = retained.join(
        latest.filter("reopen").drop(dimension.member), dimension.key, "left"
    )
    reopened = update_where(
        flagged, col("reopen"), {"valid_to": lit(dimension.open_end)}
    )
    return reopened.select(*versions.columns)


def _has_valid_date_range() -> Column:
    return (col("valid_from") <= col("valid_to")).eqNullSafe(True)
