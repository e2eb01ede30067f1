"""Generate consecutive, deterministic surrogate keys without a single-partition bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from starkeep.operators.joins import look_up
from starkeep.operators.rows import largest
from starkeep.sources.scratch import stage


def assign_surrogate_keys(
    rows: DataFrame, key: str, order: Sequence[str | Column], after: int = 0
) -> DataFrame:
    """Add a `key` column of consecutive integers in the given `order`, starting at `after + 1`.

    Rows are range-partitioned, sorted and numbered within each partition. The result is staged
    because Spark resamples the range boundaries on every evaluation. Partition row counts then
    determine each partition's key offset. Keys are deterministic if `order` is unique.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stage(
        ordered.withColumns(
            {"_range": spark_partition_id(), key: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min(key), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - min_id
        after += row_count
    key_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return numbered.withColumn(key, col(key) + key_offset).drop("_range")


def get_max_key(rows: DataFrame, key: str) -> int:
    """Return the highest existing key, or 0 for an empty table."""
    return largest(rows, key) or 0


def translate_keys(
    rows: DataFrame, key: str, mapping: DataFrame, keep_unmapped: bool = False
) -> DataFrame:
    """Replace `key` in `rows` with the corresponding `new_key` from `mapping`.

    Unmapped keys become null unless `keep_unmapped` is set.
    """
    new_key = coalesce("new_key", key) if keep_unmapped else col("new_key")
    mapped = look_up(rows, mapping.select(key, "new_key"), key)
    return mapped.withColumn(key, new_key).select(*rows.columns)
