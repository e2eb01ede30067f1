"""Read file streams and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starkeep.errors import StoreError
from starkeep.schema import Table
from starkeep.sources.store import Draft, Store


@dataclass(frozen=True)
class FileSource:
    """A streaming Parquet source. `path` is a single file or a directory searched recursively.

    Each micro-batch reads all unprocessed files, or the oldest `files_per_batch` of them.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Return a streaming DataFrame with the declared schema of `table`."""
        reader = spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so the path can be a single file or a directory that does not exist yet.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")


def run_stream(
    stream_df: DataFrame,
    target: Store,
    name: str,
    process_batch: Callable[[DataFrame, Draft], None],
    trigger_interval: str | None = None,
) -> None:
    """Write each micro-batch to `target` with `process_batch`, resuming from the checkpoint.

    The query stops after processing all available files, unless a `trigger_interval` such as
    `5 minutes` is set. Spark replays a batch if it stopped before checkpointing it, so the batch
    ID is committed atomically with its writes and already committed batches are skipped.
    """
    checkpoint = f"{target.location}/_streams/{name}"
    last_batch_key = f"last batch of {name}"
    if last_batch_key in target.latest().notes and not target.files.exists(checkpoint):
        raise StoreError(
            f"{checkpoint} is missing, so files already applied cannot be told apart"
        )

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        with target.update() as draft:
            if batch_id > draft.notes.get(last_batch_key, -1):
                process_batch(batch_df, draft)
                draft.notes[last_batch_key] = batch_id

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(apply_once).option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
