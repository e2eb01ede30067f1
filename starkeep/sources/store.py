"""A Parquet table store with atomic multi-table commits.

Every write goes to a new directory through Spark's standard writer, so files in use by readers
are never overwritten. A job commits by publishing a release: a small JSON manifest listing each
table's directories. Readers use the latest release and never see partial writes.

Directories follow Spark's partition layout, `<table>/write_id=.../<partitioning>=...`, which
supports partition pruning. Tables not in the manifest are read from `<name>.parquet`, so a plain
directory of Parquet tables can be used as a store without conversion or copying.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from itertools import groupby
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starkeep.errors import StoreError
from starkeep.schema import Table
from starkeep.session import job_settings, run_concurrently
from starkeep.sources.files import HadoopFileSystem
from starkeep.sources.scratch import new_scratch_path, staging_scope

RELEASES_DIR = "_releases"
WRITE_ID = "write_id"
WRITE_OPTIONS = {
    "compression": "zstd",
    # The release manifest marks a directory as complete, so _SUCCESS files are unnecessary.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

log = logging.getLogger(__name__)


class Store:
    """A table store at `location` that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.location = self.files.absolute(location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the scratch directory, deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "store"))

    def latest(self) -> Release:
        """Return the latest release. Use a single release for consistent reads across tables."""
        manifest_name = self.files.last_match(f"{self.location}/{RELEASES_DIR}/*.json")
        if manifest_name is None:
            return Release(self, 0, base=None, tables={}, notes={})
        number = int(manifest_name.removesuffix(".json"))
        return Release(
            self, number, **json.loads(self.files.read_text(self.release_file(number)))
        )

    def read(self, table: Table) -> DataFrame:
        """Read `table` from the latest release."""
        return self.latest().read(table)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and publish its changes only if the block exits without error."""
        latest = self.latest()
        draft = Draft(self, latest.number + 1, latest.base, latest.tables, latest.notes)
        with job_settings(self.spark), staging_scope():
            yield draft
            if (draft.tables, draft.notes) != (latest.tables, latest.notes):
                draft.publish()

    def working_copy(self, location: str | None = None) -> Store:
        """Create a shallow clone of this store at `location`, or in scratch storage by default.

        The clone references the existing data files without copying them.
        """
        latest = self.latest()
        clone = Store(self.spark, location) if location else Store.scratch(self.spark)
        tables = {name: self.resolve(dirs) for name, dirs in latest.tables.items()}
        Draft(clone, 1, latest.base or self.location, tables, latest.notes).publish()
        return clone

    def release_file(self, number: int) -> str:
        """Return the manifest path for release `number`."""
        return f"{self.location}/{RELEASES_DIR}/{number:08d}.json"

    def resolve(self, dirs: Collection[str]) -> list[str]:
        """Return full paths for `dirs`. Internal paths are relative so the store can be moved."""
        return [
            path if urlparse(path).scheme else f"{self.location}/{path}"
            for path in dirs
        ]


class Release:
    """A consistent snapshot of a store. `notes` holds small metadata values committed with it."""

    def __init__(
        self,
        store: Store,
        number: int,
        base: str | None,
        tables: dict[str, list[str]],
        notes: dict,
    ):
        self.store = store
        self.spark = store.spark
        self.number = number
        self.base = base
        self.tables = dict(tables)
        self.notes = dict(notes)

    def has(self, table: Table) -> bool:
        """Return whether `table` exists, even if it is empty."""
        return table.name in self.tables or bool(self._folders(table))

    def paths(self, table: Table) -> list[str]:
        """Return the data paths of `table`, for tools that read Parquet directly."""
        return self.store.resolve(self._folders(table))

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read `table`, optionally restricted to `partitions`."""
        paths = self.paths(table)
        if not paths and not self.has(table):
            raise StoreError(f"there is no table {table.name} in {self.store.location}")
        if partitions is None:
            return self._scan(table, paths)
        unpartitioned = [
            path for path in paths if _parse_partition_value(table, path) is None
        ]
        df = self._scan(table, unpartitioned).filter(
            table.partitioning.value().isin(*partitions)
        )
        for root, dirs in groupby(
            sorted(set(paths) - set(unpartitioned)), _table_folder
        ):
            reader = self.spark.read.schema(table.plus(**{WRITE_ID: "string"}).ddl)
            partitioned_df = reader.option("basePath", root).parquet(*dirs)
            pruned_df = partitioned_df.filter(
                col(table.partitioning.name).isin(*partitions)
            )
            df = df.union(pruned_df.select(*table.columns))
        return df

    def read_marked(self, table: Table, since: Release, flag: str) -> DataFrame:
        """Read `table` with a boolean `flag` column marking rows written after release `since`."""
        paths = self.paths(table)
        previous_paths = set(since.paths(table))
        old_df, new_df = (
            self._scan(
                table,
                [path for path in paths if (path not in previous_paths) == is_new],
            )
            for is_new in (False, True)
        )
        return old_df.withColumn(flag, lit(False)).union(
            new_df.withColumn(flag, lit(True))
        )

    def _folders(self, table: Table) -> list[str]:
        if table.name in self.tables:
            return self.tables[table.name]
        fallback = (
            f"{self.base}/{table.name}.parquet"
            if self.base
            else f"{table.name}.parquet"
        )
        return (
            [fallback]
            if self.store.files.exists(*self.store.resolve([fallback]))
            else []
        )

    def _scan(self, table: Table, dirs: list[str]) -> DataFrame:
        if not dirs:
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(*self.store.resolve(dirs))


class Draft(Release):
    """An uncommitted release whose changes are visible only to the job writing it."""

    def create(self, *tables: Table) -> None:
        """Register any missing `tables` as empty, without writing files."""
        self.clear(*(table for table in tables if not self.has(table)))

    def clear(self, *tables: Table) -> None:
        """Truncate `tables` by clearing their paths in the manifest."""
        self.tables.update({table.name: [] for table in tables})

    def write_empty(self, *tables: Table) -> None:
        """Overwrite each table with an empty Parquet file so that any tool can read its schema."""
        unpartitioned = (replace(table, partitioning=None) for table in tables)
        run_concurrently(
            self.spark,
            *(partial(self.replace, t, t.empty(self.spark)) for t in unpartitioned),
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite `table` with `df` and return the written rows."""
        self.tables[table.name] = self._write(table, df)
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` without modifying existing files and return the written rows."""
        existing_dirs = self._folders(table)
        new_dirs = self._write(table, df)
        written_df = self._scan(table, new_dirs)
        skip_append = (
            existing_dirs and table.partitioning is None and written_df.isEmpty()
        )
        self.tables[table.name] = (
            existing_dirs if skip_append else existing_dirs + new_dirs
        )
        return written_df

    def rewrite(
        self,
        table: Table,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` using `transform`, which may also add rows to other partitions.

        Any unpartitioned files are included in the first rewrite, so `transform` must preserve
        unrelated rows.
        """
        self.create(table)
        if partitions:
            dirs = self._folders(table)
            affected_partitions = {None, *partitions}
            old_dirs = [
                d
                for d in dirs
                if _parse_partition_value(table, d) in affected_partitions
            ]
            new_dirs = self._write(table, transform(self._scan(table, old_dirs)))
            self.tables[table.name] = sorted(set(dirs) - set(old_dirs)) + new_dirs

    def publish(self) -> None:
        """Commit the draft atomically, making all of its writes visible to readers."""
        manifest = {"base": self.base, "tables": self.tables, "notes": self.notes}
        path = self.store.release_file(self.number)
        if not self.store.files.create(path, json.dumps(manifest, indent=1).encode()):
            raise StoreError(f"another job published {path} first; run this one again")
        log.info("published release %d of %s", self.number, self.store.location)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        write_dir = f"{table.name}/{WRITE_ID}={self.number:08d}-{uuid4().hex[:12]}"
        path = f"{self.store.location}/{write_dir}"
        df = table.conform(df)
        partitioning = table.partitioning
        log.info("writing %s", path)
        if partitioning is None:
            df.write.options(**WRITE_OPTIONS).parquet(path)
            return [write_dir]
        df = df.withColumn(partitioning.name, partitioning.value())
        df = df.hint("rebalance", partitioning.name) if partitioning.rebalanced else df
        df.write.options(**WRITE_OPTIONS).partitionBy(partitioning.name).parquet(path)
        return [
            f"{write_dir}/{name}"
            for name in self.store.files.names_in(path)
            if "=" in name
        ]


def open_tables(spark: SparkSession, location: str) -> Release:
    """Open the latest release of the store at `location` for reading."""
    return Store(spark, location).latest()


def working_copy(spark: SparkSession, location: str) -> Store:
    """Create a temporary shallow clone of the store at `location`, leaving it unmodified."""
    return Store(spark, location).working_copy()


def _parse_partition_value(table: Table, path: str) -> int | None:
    name, _, value = path.rpartition("/")[2].partition("=")
    return (
        int(value) if table.partitioning and name == table.partitioning.name else None
    )


def _table_folder(partition: str) -> str:
    return partition.rsplit("/", 2)[0]
