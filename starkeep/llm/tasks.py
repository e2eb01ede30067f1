"""Helpers for running NumPy code in Spark tasks on size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.llm.arrays import lengths_to_offsets
from starkeep.llm.columns import with_struct_fields
from starkeep.sources.files import HadoopFileSystem
from starkeep.sources.scratch import new_scratch_path

# Intermediate NumPy arrays take tens of times more memory than the input text.
SLICE_BYTES = 2 << 20

Arrays = Sequence[np.ndarray | pa.Array | list]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    package = resources.files("starkeep")
    # A package imported from an archive was already distributed with --py-files.
    if spark.sparkContext in _shipped_contexts or not isinstance(package, Path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    fs = HadoopFileSystem(spark)
    path = fs.absolute(new_scratch_path(spark, f"starkeep-{uuid4().hex}.zip"))
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def slice_by_size(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about `target_size` bytes or elements, never splitting a string or list."""
    is_nested = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_nested else pc.binary_length(values)
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + 1)
    num_slices = max(-(-offsets[-1] // target_size), 1)
    bounds = np.unique(
        np.searchsorted(offsets, np.arange(num_slices + 1) * offsets[-1] // num_slices)
    )
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Arrays],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute` to chunks of `input_column`.

    Only `input_column` is serialized to Python; the other columns stay in the JVM.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk in slice_by_size(values):
                yield pa.record_batch(
                    list(compute(values[chunk])), schema=arrow_schema
                ).to_struct_array()

    return with_struct_fields(
        df, arrow_udf(compute_batches, spark_schema)(input_column)
    )


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches, with output schema `schema_ddl`."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in compute(batches):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def map_text_batches(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Arrays],
    schema_ddl: str,
    target_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to batches of rows containing about `target_size` bytes of `text` each."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for chunk in slice_by_size(batch["text"], target_size):
                yield compute(batch[chunk])

    return map_partitions(df, map_chunks, schema_ddl)
