"""Inserts, updates and deletes as DataFrame transformations, since data files are immutable."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, least, lit, sequence, when

COPIES_PER_CHUNK = 10_000


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all `parts` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def with_literal_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns to `df` to identify its rows in a union."""
    return df.select(*(lit(label).alias(name) for name, label in labels.items()), "*")


def largest(df: DataFrame, column: str) -> Any:
    """Return the maximum of `column`, or None. Each task returns one row, avoiding a shuffle."""
    top_row = df.select(column).orderBy(desc(column)).first()
    return top_row and top_row[0]


def update_where(
    df: DataFrame,
    condition: Column,
    values: Mapping[str, Column],
    flag: str | None = None,
) -> DataFrame:
    """Set `values` where `condition` is true, evaluating all expressions against the original row.

    If `flag` is given, add a boolean column of that name marking the updated rows.
    """
    is_match = condition.eqNullSafe(True)
    updates = {
        name: when(is_match, value).otherwise(col(name))
        for name, value in values.items()
    }
    return df.withColumns({**updates, flag: is_match} if flag else updates)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where `condition` is true, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def with_defaults(
    df: DataFrame, columns: Iterable[str], defaults: Mapping[str, Column]
) -> DataFrame:
    """Add any `columns` missing from `df`, using their `defaults` or null.

    Existing columns are left unchanged, including their null values.
    """
    missing_cols = [name for name in columns if name not in df.columns]
    return df.withColumns(
        {name: defaults.get(name, lit(None)) for name in missing_cols}
    )


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Repeat each row `count_col` times, optionally adding a 1-based index column named `number`.

    Large counts are first split into chunks and repartitioned to spread the work over the cluster.
    """
    count, start = col(count_col), col("_start")
    chunk_starts = explode(sequence(lit(1), count, lit(COPIES_PER_CHUNK)))
    chunks = df.filter(count > COPIES_PER_CHUNK).withColumn("_start", chunk_starts)
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    unchunked = df.filter(count.between(1, COPIES_PER_CHUNK)).withColumn(
        "_start", lit(1)
    )
    copy_index = explode(sequence(start, least(start + (COPIES_PER_CHUNK - 1), count)))
    repeated = unchunked.unionByName(repartitioned).withColumn(
        number or "_number", copy_index
    )
    return repeated.drop(count_col, "_start", "_number")
