"""Compute corpus-wide counts of hashed keys and return them to the text blocks containing them.

The full count table is never materialized in one place. Each block sorts its distinct keys and
range-partitions them across shards, along with its local counts. Each shard sums the counts and
responds to each block with the totals in request order, so responses can omit the keys.
A key is sent once per block regardless of its frequency, and hashing distributes the keys evenly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starkeep.llm.arrays import lengths_to_offsets
from starkeep.llm.integers import encode_varint_lists, decode_varint_lists
from starkeep.llm.tasks import Arrays

REQUEST_SCHEMA = "block bigint, shard int, keys binary, counts binary"
# The lowest bit of a key flags it for inclusion in the distinct key count.
TALLY_FLAG = np.uint64(1)


def build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> Arrays:
    """Build the `REQUEST_SCHEMA` rows that report a block's `counts` and request the totals.

    Keys are delta-encoded within each row, with the first key stored in full.
    """
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    shard_ids, sizes = np.unique(
        (keys >> 32) * np.uint64(shards) >> 32, return_counts=True
    )
    offsets = lengths_to_offsets(sizes)
    deltas = np.diff(keys, prepend=np.uint64(0))
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    block_ids = np.full(len(shard_ids), block_id)
    return (
        block_ids,
        shard_ids.astype(np.int32),
        encode_varint_lists(deltas, offsets),
        encode_varint_lists(counts, offsets),
    )


def aggregate_requests(asked: DataFrame, shards: int) -> DataFrame:
    """Sum the counts by key and return one row of `block`, `shard` and `totals` per request.

    The `tally` column sums to the number of distinct keys with `TALLY_FLAG` and a positive total.
    """
    by_shard = asked.repartitionById(shards, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        _sum_shard_counts, "block bigint, shard int, totals binary, tally bigint"
    )


def unpack_totals(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Decode all of a block's responses into the corpus-wide total for each of its `keys`."""
    totals = np.empty(len(keys), np.int64)
    totals[np.argsort(keys)] = decode_varint_lists(
        responses.sort_by("shard")["totals"]
    )[0]
    return totals


def _sum_shard_counts(asked: pa.Table) -> pa.Table:
    keys, offsets = decode_varint_lists(asked["keys"])
    keys[offsets[1:-1]] -= np.add.reduceat(keys, offsets[:-1])[:-1]
    np.cumsum(keys, out=keys)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    totals = decode_varint_lists(asked["counts"])[0]
    sums = np.add.reduceat(totals[order], starts)
    totals[order] = np.repeat(sums, np.diff(starts, append=len(keys)))
    distinct_counts = np.zeros(len(asked), np.int64)
    distinct_counts[0] = np.count_nonzero(keys[starts[sums > 0]] & TALLY_FLAG)
    encoded = encode_varint_lists(totals, offsets)
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "totals": encoded,
            "tally": distinct_counts,
        }
    )
