"""Best-fit packing of documents into training sequences, with source and cluster constraints.

Only documents longer than a sequence are split. Pieces are placed in descending length order,
starting with those from a dominant source or cluster. Open bins are sorted by remaining capacity,
and each tracks two bitmaps: the sources that have reached their limit and the duplicate clusters
it contains. The search starts at the tightest bin that fits and scans forward until it finds a
compatible one.

Pieces are hashed into bounded-size shards that are packed independently. The hash excludes source
and cluster, so a skewed source or cluster is spread across all shards and mixed with the others.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starkeep.llm.tasks import ship_package
from starkeep.sources.scratch import stage

# A bin id holds the shard id in its high bits and the bin's index in this many low bits.
BIN_BITS = 24
PIECE_COLUMNS = ("doc_id", "source", "cluster_id", "token_start", "n_tokens")


def pack_documents(
    docs: DataFrame,
    capacity: int = 2_048,
    max_per_source: int = 2,
    shard_rows: int = 8_192,
) -> DataFrame:
    """Pack `docs`, with columns `doc_id`, `source`, `cluster_id` and `n_tokens`, into bins.

    Returns one row per piece with those columns (`n_tokens` is now the piece length), plus its
    `token_start` in the document, `bin_id` and `bin_offset`. Every token is placed exactly once.
    Each bin holds at most `capacity` tokens, `max_per_source` pieces per source and one piece per
    cluster.

    A null source or cluster is unconstrained. A document with a null or non-positive token count
    yields one row with zero tokens and a null bin. Duplicate rows and rows with a null id are
    packed individually, length ties are broken by id, and other columns are ignored.
    """
    if min(capacity, max_per_source, shard_rows) < 1:
        raise ValueError("capacity, max_per_source and shard_rows must be at least 1")
    ship_package(docs.sparkSession)
    length = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("length")
    row_id = monotonically_increasing_id().alias("row")
    doc_lengths = stage(docs.select("doc_id", "source", "cluster_id", length, row_id))
    starts = sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(capacity))
    num_shards = max(
        -(-(doc_lengths.agg(F.sum(size(starts))).first()[0] or 0) // shard_rows), 1
    )
    pieces = _with_salt(doc_lengths).withColumn("token_start", explode(starts))
    shard_id = pmod(xxhash64("doc_id", "token_start", "salt"), lit(num_shards))
    n_tokens = least(col("length") - col("token_start"), lit(capacity))
    pieces = pieces.withColumn("n_tokens", n_tokens).select(
        shard_id.alias("shard"), *PIECE_COLUMNS
    )
    output_schema = (
        StructType(pieces.schema.fields[1:])
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return _pack_shard(
            key[0].as_py(), rows.select(PIECE_COLUMNS), capacity, max_per_source
        )

    # Shards are compute-heavy for their size, so their partitions must not be coalesced by size.
    num_partitions = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pieces.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
    )


class Piece(NamedTuple):
    """The attributes of a document piece that determine its bin assignment."""

    length: int
    source: Hashable
    cluster: Hashable


@dataclass
class _Bin:
    """A bin's conflict bitmaps and per-source piece counts."""

    full_sources: int = 0
    clusters: int = 0
    pieces: dict[int, int] = field(default_factory=dict)


def best_fit(
    pieces: Sequence[Piece], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each piece, breaking ties in favour of the oldest bin."""
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_masks = _bits([piece.source for piece in pieces], max_per_source)
    cluster_masks = _bits([piece.cluster for piece in pieces], 1)
    for (length, _, _), source_mask, cluster_mask in zip(
        pieces, source_masks, cluster_masks
    ):
        for position in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[position][1]]
            if not (
                target_bin.full_sources & source_mask
                or target_bin.clusters & cluster_mask
            ):
                remaining, bin_index = open_bins.pop(position)
                break
        else:
            remaining = capacity
            bin_index = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.clusters |= cluster_mask
        target_bin.pieces[source_mask] = target_bin.pieces.get(source_mask, 0) + 1
        if target_bin.pieces[source_mask] == max_per_source:
            target_bin.full_sources |= source_mask
        if remaining > length:
            insort(open_bins, (remaining - length, bin_index))
        yield bin_index, capacity - remaining


def _bits(values: Sequence[Hashable], max_count: int) -> list[int]:
    """Map each non-null value occurring more than `max_count` times to a unique bit, others to 0."""
    counts = Counter(value for value in values if value is not None)
    frequent = (value for value, count in counts.items() if count > max_count)
    mask_by_value = {value: 1 << index for index, value in enumerate(frequent)}
    return [mask_by_value.get(value, 0) for value in values]


def _with_salt(docs: DataFrame) -> DataFrame:
    """Add a `salt` to spread duplicate or null ids across shards; it is null for unique ids."""
    duplicate_ids = stage(docs.groupBy("doc_id").count().filter("count > 1"))
    needs_salt = col("count").isNotNull() | col("doc_id").isNull()
    return docs.join(duplicate_ids, "doc_id", "left").withColumn(
        "salt", when(needs_salt, col("row"))
    )


def _pack_shard(
    shard_id: int, pieces: pa.Table, capacity: int, max_per_source: int
) -> pa.Table:
    tie_breakers = [
        (name, "ascending")
        for name in PIECE_COLUMNS[:-1]
        if pieces[name].null_count < len(pieces)
    ]
    pieces = pieces.sort_by([("n_tokens", "descending"), *tie_breakers])
    columns = (
        pieces[name].to_pylist() for name in ("n_tokens", "source", "cluster_id")
    )
    non_empty_pieces = [Piece(*values) for values in zip(*columns) if values[0]]
    order = _order_most_constrained_first(non_empty_pieces, capacity, max_per_source)
    placements = best_fit(
        [non_empty_pieces[row] for row in order], capacity, max_per_source
    )
    bin_ids = [None] * len(pieces)
    offsets = [None] * len(pieces)
    for row, (bin_index, offset) in zip(order, placements):
        bin_ids[row], offsets[row] = shard_id << BIN_BITS | bin_index, offset
    pieces = pieces.append_column("bin_id", pa.array(bin_ids, pa.int64()))
    return pieces.append_column("bin_offset", pa.array(offsets, pa.int64()))


def _order_most_constrained_first(
    pieces: Sequence[Piece], capacity: int, max_per_source: int
) -> list[int]:
    """Return piece indices, starting with any source or cluster that needs over half of the bins.

    If placed late, its short pieces would each open a new bin, as compatible bins would be full.
    """
    half_bin_count = sum(piece.length for piece in pieces) / capacity / 2
    source_counts = Counter(
        piece.source for piece in pieces if piece.source is not None
    )
    cluster_counts = Counter(
        piece.cluster for piece in pieces if piece.cluster is not None
    )
    bins_needed = [
        max(source_counts[p.source] / max_per_source, cluster_counts[p.cluster])
        for p in pieces
    ]
    return sorted(
        range(len(pieces)), key=lambda row: bins_needed[row] <= max(half_bin_count, 1)
    )
