"""Read tables and register views in the Spark catalog."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from starkeep.schema import Table, TableSource
from starkeep.sources.store import Release


@dataclass(frozen=True)
class CatalogTables:
    """Table source for a `namespace` (`database` or `catalog.database`) or the session default."""

    spark: SparkSession
    namespace: str | None = None

    def read(self, table: Table) -> DataFrame:
        """Read `table` and conform it to its declared schema."""
        name = f"{self.namespace}.{table.name}" if self.namespace else table.name
        return table.conform(self.spark.table(name))


def register_views(source: TableSource, *tables: Table) -> None:
    """Register the current state of each table as a temporary view of the same name."""
    for table in tables:
        source.read(table).createOrReplaceTempView(table.name)


def publish_views(release: Release, namespace: str, *tables: Table) -> None:
    """Create or replace persistent views in `namespace` over each table's files in `release`."""
    for table in tables:
        scans = [
            _parquet_select_sql(release.spark, table, pattern)
            for pattern in _build_glob_patterns(release, table)
        ]
        query = (
            " UNION ALL ".join(scans)
            or f"SELECT {_select_list_sql(table, stored=())} WHERE false"
        )
        release.spark.sql(
            f"CREATE OR REPLACE VIEW {namespace}.`{table.name}` AS {query}"
        )


def describe_files(release: Release, *tables: Table) -> DataFrame:
    """Return the stored position and type of each declared column, with its table's `row_count`."""

    def describe_table(table: Table) -> DataFrame:
        stored_df = release.spark.read.parquet(*release.paths(table))
        types = dict(stored_df.dtypes)
        names = [name for name in stored_df.columns if name in table.columns]
        columns = (struct(*map(lit, (c, n, types[c]))) for n, c in enumerate(names, 1))
        metadata = inline(array(*columns)).alias(
            "column_name", "column_position", "data_type"
        )
        count_df = stored_df.agg(count("*").alias("row_count"))
        return count_df.select(
            lit(table.name).alias("table_name"), metadata, "row_count"
        )

    return reduce(DataFrame.union, map(describe_table, tables))


def _build_glob_patterns(release: Release, table: Table) -> list[str]:
    """Return external paths plus one glob for all internal ones, to avoid a scan per directory."""
    root = f"{release.store.location}/"
    paths = release.paths(table)
    internal = ",".join(
        path.removeprefix(root) for path in paths if path.startswith(root)
    )
    external = [path for path in paths if not path.startswith(root)]
    return [*external, f"{root}{{{internal}}}"] if internal else external


def _parquet_select_sql(spark: SparkSession, table: Table, pattern: str) -> str:
    return f"SELECT {_select_list_sql(table, spark.read.parquet(pattern).columns)} FROM parquet.`{pattern}`"


def _select_list_sql(table: Table, stored: Collection[str]) -> str:
    """Build a SELECT list cast to the declared schema, using NULL for columns not in `stored`."""
    exprs = {name: f"`{name}`" if name in stored else "NULL" for name in table.columns}
    return ", ".join(
        f"CAST({exprs[c]} AS {dtype}) AS `{c}`" for c, dtype in table.columns.items()
    )
