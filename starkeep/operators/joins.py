"""Skew-tolerant joins and key range filters for predicate pushdown.

No broadcast hints are used: Spark broadcasts a side that is below its size threshold and shuffles
otherwise. In a shuffle join, adaptive query execution (AQE) splits a hot key across tasks, as long
as the skewed side is not the nullable side of an outer join.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, shiftright

MAX_RANGES = 16
# Maximum number of key buckets. Buckets start 2^10 values wide and grow until they fit this limit.
MAX_CELLS = 4_096


class KeyRange(NamedTuple):
    """An inclusive key range and its row count."""

    low: int
    high: int
    rows: int


def look_up(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key.

    Spark only splits a skewed key when it shuffles both sides, and it skips the shuffle for a
    table just grouped by that key. Coalescing discards that partitioning without moving data.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(
        lookup_df.coalesce(num_partitions),
        [on] if isinstance(on, str) else list(on),
        how,
    )


def filter_by_key_ranges(df: DataFrame, other_df: DataFrame, on: str) -> DataFrame:
    """Filter `df` to rows whose integer join key is within the `covering_ranges` of `other_df`.

    All rows that could match are kept. The bounds are pushed down to the scan, so when keys
    increase over time, joining a few days of data reads only a few days of the other table.
    """
    return df.filter(in_ranges(on, covering_ranges(other_df, on)))


def covering_ranges(df: DataFrame, key: str) -> list[KeyRange]:
    """Return up to `MAX_RANGES` ranges covering all values of `key`, split at the widest gaps.

    Outliers, such as a few old keys among many recent ones, therefore get their own ranges.
    """
    for bits in range(10, 64, 7):
        grouped = df.dropna(subset=key).groupBy(
            shiftright(col(key).cast("bigint"), bits)
        )
        bucket_stats = grouped.agg(F.min(key).alias("low"), F.max(key), count("*"))
        buckets = [
            KeyRange(*row[1:])
            for row in bucket_stats.orderBy("low").take(MAX_CELLS + 1)
        ]
        if len(buckets) <= MAX_CELLS:
            break
    gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    split_points = [0, *sorted(gap_indices[: MAX_RANGES - 1]), len(buckets)]
    runs = (buckets[start:end] for start, end in pairwise(split_points) if start < end)
    return [
        KeyRange(run[0].low, run[-1].high, sum(bucket.rows for bucket in run))
        for run in runs
    ]


def in_ranges(key: str, ranges: Sequence[KeyRange]) -> Column:
    """Build a pushdown-compatible predicate that checks whether `key` is in any of `ranges`."""
    predicates = (f"`{key}` >= {low} AND `{key}` <= {high}" for low, high, _ in ranges)
    return expr(" OR ".join(predicates) or "false")
