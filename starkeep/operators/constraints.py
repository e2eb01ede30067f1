"""Queries that find primary key, foreign key, not-null and length constraint violations.

A database enforces these constraints on insert, but Parquet does not. Every check aggregates
before it shuffles or joins, so hot keys do not cause skew.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    struct,
    to_json,
)

from starkeep.errors import ConstraintError
from starkeep.functions.text import first_matching_label
from starkeep.operators.presence import find_missing_keys
from starkeep.operators.rows import with_literal_columns, union_all
from starkeep.schema import Table

MAX_EXAMPLES = 5


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of `columns` is null."""
    return reduce(or_, (isnull(column) for column in columns), lit(False))


def exceeds_type(column: str, data_type: str) -> Column:
    """Check whether `column` is non-null and cannot be cast to the SQL type `data_type`."""
    return isnotnull(column) & col(column).try_cast(data_type).isNull()


def exceeds_max_length(table: Table) -> Column:
    """Check whether any string column exceeds its maximum length in `table`, in code points."""
    return reduce(
        or_, (length(name) > limit for name, limit in table.max_lengths.items())
    )


def find_key_violations(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column, weight: str | None = None
) -> DataFrame:
    """Return primary key values that contain a null (`null_key`) or are not unique (`duplicate`).

    The result includes `row_count`, `violation` and `extra_aggs`. If `df` is pre-aggregated,
    `weight` names the column that holds its row counts.
    """
    row_count = F.sum(weight) if weight else count("*")
    key_counts = df.groupBy(*key).agg(row_count.alias("row_count"), *extra_aggs)
    violation = first_matching_label(
        {"null_key": any_null(key), "duplicate": col("row_count") > 1}
    )
    return key_counts.withColumn("violation", violation).filter(isnotnull("violation"))


def find_duplicate_values(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return the duplicated non-null values of `column`, with `row_count` and `extra_aggs`."""
    return find_key_violations(
        df.filter(isnotnull(column)), [column], *extra_aggs
    ).drop("violation")


def find_missing_references(
    df: DataFrame,
    column: str,
    parent_keys: DataFrame,
    *extra_aggs: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the non-null values of `column` missing from the last column of `parent_keys`.

    Each value is returned as `missing`, with `row_count` and `extra_aggs`. A union and aggregation
    replace the join, so either side may contain duplicates. If `within` is given, values are
    compared within groups of those columns, which must be the leading columns of `parent_keys`.
    """
    child_rows = df.filter(isnotnull(column)).withColumn("missing", col(column))
    combined = union_all(
        [
            child_rows,
            parent_keys.toDF(*within, "missing").withColumn("_known", lit(True)),
        ]
    )
    key_counts = combined.groupBy(*within, "missing").agg(
        count("*").alias("row_count"), *extra_aggs, bool_or("_known").alias("_known")
    )
    return key_counts.filter(isnull("_known")).drop("_known")


def find_length_violations(df: DataFrame, table: Table) -> DataFrame:
    """Report each string that exceeds its code point limit in `table`, with its truncated value."""
    column_structs = [
        struct(
            lit(column).alias("column_name"),
            lit(limit).alias("max_length"),
            col(column).alias("text"),
        )
        for column, limit in table.max_lengths.items()
    ]
    candidates = df.filter(exceeds_max_length(table)).select(
        table.key[0], inline(array(*column_structs))
    )
    return candidates.filter(length("text") > col("max_length")).select(
        lit(table.name).alias("table_name"),
        "column_name",
        col(table.key[0]).alias("row_id"),
        "max_length",
        length("text").alias("actual_length"),
        left("text", "max_length").alias("fitting_text"),
    )


def require_no_violations(subject: str, violations: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintError` with example rows if any DataFrame in `violations` is non-empty."""
    messages = union_all(
        df.select(concat(lit(f"{rule} "), to_json(struct("*"))).alias("example"))
        for rule, df in violations.items()
    )
    examples = [row.example for row in messages.orderBy("example").take(MAX_EXAMPLES)]
    if examples:
        raise ConstraintError(f"{subject}: {'; '.join(examples)}")


def validate_constraints(
    df: DataFrame, table: Table, references: Mapping[str, DataFrame]
) -> None:
    """Validate the primary key, not-null and foreign key constraints of `table` in one action.

    `references` maps each foreign key column to its parent table, where the column has the same
    name. All foreign keys are checked in one pass over `df`.
    """
    violations = {"required value missing": df.filter(any_null(table.required))}
    if table.key:
        violations["primary key broken"] = find_key_violations(df, table.key)
    if references:
        foreign_keys = df.unpivot([], list(references), "reference", "missing")
        parent_keys = union_all(
            with_literal_columns(
                parent.select(col(column).alias("missing")), reference=column
            )
            for column, parent in references.items()
        )
        violations["unknown key"] = find_missing_keys(
            foreign_keys, parent_keys, "missing", "reference"
        )
    require_no_violations(table.name, violations)
