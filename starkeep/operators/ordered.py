"""Skew-tolerant lag, lead and running maximum for groups that may be too large for one task.

A regular window sorts each group in a single task. If any group is too large for that, the table
is range-partitioned into blocks and the window is evaluated per block. Only the group at a block
boundary continues into the next block, so one summary row per block is enough to propagate values
across boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    spark_partition_id,
    struct,
    when,
)

from starkeep.sources.scratch import stage

MAX_GROUP_ROWS = 100_000
BLOCK = "_block"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by `group` and sorted by the unique, non-null `order` columns.

    Call `split` once before using the other methods; rows may be filtered between calls.
    Drop the `BLOCK` column when done.
    """

    group: str
    order: tuple[str, ...]

    def split(self, rows: DataFrame) -> DataFrame:
        """Range-partition `rows` into blocks if any group exceeds `MAX_GROUP_ROWS` rows."""
        group_sizes = rows.groupBy(self.group).count()
        if (group_sizes.agg(F.max("count")).first()[0] or 0) <= MAX_GROUP_ROWS:
            return rows
        num_blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = rows.repartitionByRange(num_blocks, self.group, *self.order)
        return stage(partitioned.withColumn(BLOCK, spark_partition_id()))

    def with_previous(
        self, rows: DataFrame, name: str, *columns: str | Column
    ) -> DataFrame:
        """Add struct `name` with the previous row's sort keys and `columns`, or null if none."""
        value = struct(*self.order, *columns)
        return self._add(
            rows, name, value, lag(value).over(self._window(rows)), earlier=True
        )

    def with_next(
        self, rows: DataFrame, name: str, *columns: str | Column
    ) -> DataFrame:
        """Add struct `name` with the next row's sort keys and `columns`, or null if none."""
        value = struct(*self.order, *columns)
        return self._add(
            rows, name, value, lead(value).over(self._window(rows)), earlier=False
        )

    def with_earlier_max(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column `name` with the maximum `value` over all preceding rows in the group."""
        preceding = self._window(rows).rowsBetween(Window.unboundedPreceding, -1)
        return self._add(rows, name, value, F.max(value).over(preceding), earlier=True)

    def _window(self, rows: DataFrame) -> WindowSpec:
        partition_cols = [self.group, BLOCK] if BLOCK in rows.columns else [self.group]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _add(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        window_expr: Column,
        earlier: bool,
    ) -> DataFrame:
        """Combine `window_expr` with the max `value` of earlier blocks or the min of later ones."""
        result = rows.withColumn(name, window_expr)
        if BLOCK not in rows.columns:
            return result
        agg_fn, combine_fn, sort_fn = (
            (F.max, greatest, asc) if earlier else (F.min, least, desc)
        )
        boundary = agg_fn(struct(col(self.group).alias("group"), value.alias("value")))
        block_window = Window.orderBy(sort_fn(BLOCK)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # One row per shuffle partition, regardless of table size.
        boundaries = rows.groupBy(BLOCK).agg(boundary.alias("_edge"))
        propagated = boundaries.select(
            BLOCK, agg_fn("_edge").over(block_window).alias("_edge")
        )
        boundary_value = when(col("_edge.group") == col(self.group), col("_edge.value"))
        joined = result.join(broadcast(propagated), BLOCK)
        return joined.withColumn(name, combine_fn(col(name), boundary_value)).drop(
            "_edge"
        )
