"""Aggregate line items to a fact table's grain and merge the results with stored facts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct

from starkeep.functions.money import total
from starkeep.operators.joins import look_up


class AggregationResult(NamedTuple):
    """Facts aggregated from accepted lines, along with the unmodified rejected lines."""

    facts: DataFrame
    rejected: DataFrame


def sum_to_grain(
    lines: DataFrame, grain: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Group by `grain` and sum `measures`, treating nulls as zero."""
    return lines.groupBy(*grain).agg(*map(total, measures))


def sum_or_reject(
    lines: DataFrame, grain: Sequence[str], measures: Sequence[str], reject_col: str
) -> AggregationResult:
    """Sum lines where the `reject_col` struct is null and return its fields for the other lines.

    Materialize `lines` first, since both outputs read it. The aggregation uses a single shuffle
    and is range-partitioned and sorted by `grain`, so a table laid out by the first grain column
    needs no further shuffle.
    """
    accepted = lines.filter(isnull(reject_col)).select(*grain, *measures)
    facts = sum_to_grain(accepted.repartitionByRange(*grain), grain, measures)
    rejected = lines.filter(isnotnull(reject_col)).select(f"{reject_col}.*")
    return AggregationResult(facts.sortWithinPartitions(*grain), rejected)


def find_matching_facts(
    stored_facts: DataFrame,
    new_facts: DataFrame,
    grain: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return the stored facts that match `new_facts` on `grain`, aggregated to that grain."""
    return sum_to_grain(
        look_up(stored_facts, new_facts, grain, "left_semi"), grain, measures
    )


def add_stored_measures(
    new_facts: DataFrame,
    matched_facts: DataFrame,
    grain: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add the measures of `matched_facts` to `new_facts` and flag matches in `was_stored`."""
    stored = matched_facts.select(*grain, struct(*measures).alias("stored"))
    sums = (
        coalesce(col(name) + col("stored")[name], name).alias(name) for name in measures
    )
    joined = new_facts.join(stored, list(grain), "left")
    return joined.select(*grain, *sums, isnotnull("stored").alias("was_stored"))
