"""Table and dimension definitions used by the readers, writers and operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from starkeep.functions.text import fold_case

OPEN_END = date(9999, 12, 31)


@dataclass(frozen=True)
class Partitioning:
    """A specification for partitioning a table into `name=value` directories.

    `expression` is SQL that maps each row to one of a bounded set of integers. With more than a
    few partitions, set `rebalanced` to rebalance rows before writing, so that small partitions
    produce few files and large ones are spread across many tasks.
    """

    name: str
    expression: str
    rebalanced: bool = True

    def value(self) -> Column:
        """Return the column expression for a row's partition value."""
        return expr(self.expression)

    def values_in(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition values in `df`, in sorted order."""
        return sorted(
            value for (value,) in df.select(self.value()).distinct().collect()
        )


# Partition open and closed versions separately, so a merge only appends to the closed partition.
OPEN_FLAG_PARTITIONING = Partitioning(
    "open", f"int(valid_to <=> DATE '{OPEN_END}')", rebalanced=False
)


@dataclass(frozen=True)
class Table:
    """A table definition: columns with their SQL types, constraints and partitioning.

    The storage layer does not enforce constraints. `operators.constraints` validates `key`,
    `required` and `max_lengths`.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    partitioning: Partitioning | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def plus(self, **columns: str) -> Table:
        """Return a copy of this definition with the given columns added or their types replaced."""
        return replace(self, columns={**self.columns, **columns})

    def only(self, *names: str) -> Table:
        """Return a copy of this definition with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def without(self, *names: str) -> Table:
        """Return a copy of this definition without the given columns."""
        remaining_columns = {
            name: dtype for name, dtype in self.columns.items() if name not in names
        }
        return replace(self, columns=remaining_columns)


@dataclass(frozen=True)
class Dimension:
    """A type 2 slowly changing dimension (SCD2), with one row per version of each member.

    `member` is the business key, and a change in a `tracked` column creates a new version.
    Columns in `ignore_case` are compared ignoring case and trailing spaces.

    A version is effective from `valid_from` (exclusive) to `valid_to` (inclusive), so a boundary
    date shared by two versions belongs to the older one. Versions starting on `first_day` also
    include that date. A version is open (current) while its `valid_to` equals `open_end`.
    """

    name: str
    table: Table
    member: str
    tracked: tuple[str, ...]
    first_day: date
    open_end: date = OPEN_END
    ignore_case: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return self.table.key[0]

    def is_open(self) -> Column:
        """Return a predicate matching current versions; a null `valid_to` evaluates to false."""
        return col("valid_to").eqNullSafe(lit(self.open_end))

    def compared(self, struct: str | None = None) -> list[Column | str]:
        """Return the tracked columns, or those fields of `struct`, normalized for comparison."""
        paths = {name: f"{struct}.{name}" if struct else name for name in self.tracked}
        normalized = {
            name: fold_case(paths[name]).alias(name) for name in self.ignore_case
        }
        return list({**paths, **normalized}.values())

    def state(self, struct: str | None = None) -> Column:
        """Return the `compared` values as a single struct for null-safe comparison."""
        return F.struct(*self.compared(struct))


class TableSource(Protocol):
    """An interface for reading declared tables from a directory, catalog or database."""

    def read(self, table: Table) -> DataFrame:
        """Read `table` with its declared columns and types."""
