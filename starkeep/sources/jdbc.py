"""Parallel JDBC reads from an operational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starkeep.schema import Table

INTEGER_TYPES = ("smallint", "int", "bigint")


@dataclass(frozen=True)
class JdbcTables:
    """Table source for the database at the JDBC `url`.

    `names` maps a declared table to its qualified name in the database, where the two differ.
    `properties` are JDBC connection properties, and `true` is the dialect's literal for true.
    Tables with an integer column are range-partitioned on it and read over up to `connections`
    parallel connections. Spark pushes filters and column pruning down to the database.

    `timestamp_ntz` columns are transferred as strings, since JDBC would shift them by the reader's
    time zone. Spark cannot push down filters on those columns, so pass them in `condition`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    true: str = "TRUE"

    def name_of(self, table: Table) -> str:
        """Return the name of `table` in the source database."""
        return self.names.get(table.name, table.name)

    def read(self, table: Table, condition: str | None = None) -> DataFrame:
        """Read `table` with its declared types, filtered by `condition` in the source's dialect."""
        from_clause = self.name_of(table) + (f" WHERE {condition}" if condition else "")
        ntz_overrides = {
            c: "string"
            for c, dtype in table.columns.items()
            if dtype == "timestamp_ntz"
        }
        columns = (
            f"CAST({c} AS CHAR(29)) AS {c}" if c in ntz_overrides else c
            for c in table.columns
        )
        raw_df = self.spark.read.jdbc(
            self.url,
            f"(SELECT {', '.join(columns)} FROM {from_clause}) source_rows",
            predicates=self._key_ranges(table, from_clause),
            properties={
                **self.properties,
                "customSchema": table.plus(**ntz_overrides).ddl,
            },
        )
        return table.conform(raw_df)

    def _key_ranges(self, table: Table, from_clause: str) -> list[str] | None:
        int_columns = (
            c for c in (*table.key, *table.columns) if table.columns[c] in INTEGER_TYPES
        )
        column = next(int_columns, None)
        if column is None:
            return None
        query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {from_clause}) bounds"
        low, high = self.spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()
        return (
            None
            if low is None
            else build_partition_predicates(
                column, int(low), int(high), self.connections
            )
        )


def build_partition_predicates(
    column: str, low: int, high: int, count: int
) -> list[str] | None:
    """Return up to `count` disjoint predicates covering all rows, or None for a single partition.

    The outer ranges are unbounded to include rows inserted after `low` and `high` were read.
    """
    bounds = sorted(
        {low + (high - low + 1) * i // count for i in range(1, count)} - {low}
    )
    if not bounds:
        return None
    inner = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(bounds)
    ]
    return [
        f"({column} < {bounds[0]} OR {column} IS NULL)",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]
