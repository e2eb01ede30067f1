"""Stage intermediate results in shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import StoreError
from starkeep.sources.files import TemporaryFolder

# Staging tables are read a few times by one job, so skip dictionary encoding and _SUCCESS files.
QUICK_WRITE = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Dictionary encoding and stronger compression pay off for tables as large as the job's input.
COMPACT_WRITE = {
    **QUICK_WRITE,
    "parquet.enable.dictionary": "true",
    "compression": "zstd",
}

_staged_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "staged", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise StoreError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starkeep-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is deleted when the application exits."""
    temp_dir = TemporaryFolder(spark, get_scratch_dir(spark), "scratch")
    temp_dir.remove_at_exit()
    return f"{temp_dir.path}/{label}"


def stage(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize `rows` as a Parquet staging table and read it back.

    Unlike caching, this truncates lineage, survives executor loss and gives the planner accurate
    size statistics. The table is deleted when the enclosing `staging_scope` exits, or on
    application exit if there is none. Set `compact` for smaller files but a slower write.
    """
    spark = rows.sparkSession
    temp_dir = TemporaryFolder(spark, get_scratch_dir(spark), "staging")
    scope = _staged_folders.get()
    if scope is not None:
        scope.append(temp_dir)
    rows.write.options(**(COMPACT_WRITE if compact else QUICK_WRITE)).parquet(
        temp_dir.path
    )
    if scope is None:
        temp_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(temp_dir.path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the staging tables created in the block when it exits, even on error."""
    temp_dirs: list[TemporaryFolder] = []
    token = _staged_folders.set(temp_dirs)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
