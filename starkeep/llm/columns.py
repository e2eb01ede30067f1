"""Column expression helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    transform,
)


def sanitized_text(column: str | Column = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    value = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(value.cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if array functions reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so a downstream filter on one of its fields reuses the
    computed value instead of re-evaluating it. The trade-off is that it is evaluated even if unused.
    """
    field_names = df.select(inline(array(struct))).columns
    replaced_columns = {name.lower() for name in field_names}
    other_columns = [
        quoted(name) for name in df.columns if name.lower() not in replaced_columns
    ]
    return df.select(*other_columns, inline(array(struct)))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
