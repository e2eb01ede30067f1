"""Near-duplicate detection using SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints are deduplicated, assigned bucket keys by `golay.fuzzy_keys`, and self-joined on those
keys. A candidate pair becomes an edge if its Hamming distance is within the threshold. The join is
a sort-merge within each task, so tasks can emit a spanning forest instead of every pair in a
group. There are no false negatives within the threshold.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct, xxhash64

from starkeep.llm import golay
from starkeep.llm.arrays import hash_pairs
from starkeep.llm.columns import quoted, unique_column_name, sanitized_text
from starkeep.llm.decisions import broadcast_if_small
from starkeep.llm.tasks import Arrays, map_partitions, with_computed_columns
from starkeep.operators.components import connected_components
from starkeep.sources.scratch import stage

SEED = 42
SHINGLES_PER_BATCH = 65_535
# `free` is a mask of the fingerprint bits that bucket splitting has not yet added to the key.
BUCKET_SCHEMA = "key bigint, fingerprint bigint, free bigint"


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a signed 64-bit `fingerprint`: the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank text gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> Arrays:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return [[_fingerprint(text, shingle_words) for text in encoded]]

    return with_computed_columns(
        docs, sanitized_text(), compute_fingerprints, "fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_rows: int = 1024,
) -> DataFrame:
    """Replace `text` with `fingerprint` and `component_id`, the component's minimum `doc_id`.

    Fingerprints are connected if they differ in at most `max_distance` bits, so all blank texts
    share a component. Rows with null ids are matched normally; `component_id` is null only if all
    ids in the component are null. `max_bucket_rows` caps bucket size without affecting the result.
    """
    fingerprints = stage(
        with_fingerprint(docs, shingle_words).drop("text", "component_id")
    )
    groups = min_per_component(fingerprints, "doc_id", max_distance, max_bucket_rows)
    joined = fingerprints.join(
        groups.withColumnRenamed("minimum", "component_id"), "fingerprint", "left"
    )
    return joined.select(*map(quoted, fingerprints.columns), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest `doc_id` is kept, with nulls last. Ties are broken by a hash of the
    text, then by the values of the remaining columns.
    """
    id_is_null = isnull("doc_id").alias("unnamed")
    text_hash = xxhash64(sanitized_text()).alias("digest")
    row_key = struct(id_is_null, "doc_id", text_hash)
    fingerprints = with_fingerprint(docs, shingle_words).select(
        "fingerprint", row_key.alias("row")
    )
    fingerprints = stage(fingerprints)
    min_keys = (
        min_per_component(fingerprints, "row", max_distance, max_bucket_rows)
        .select("minimum")
        .distinct()
    )
    retained_keys = min_keys.select(
        col("minimum").alias("row"), lit(True).alias("stays")
    )
    key_counts = fingerprints.groupBy("row").count().join(retained_keys, "row", "left")
    duplicate_keys = stage(key_counts.filter("stays IS NULL OR count > 1"))
    key_column = unique_column_name(docs, "row")

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        lookup = broadcast_if_small(keys.select(col("row").alias(key_column)))
        return docs.withColumn(key_column, row_key).join(lookup, key_column, how)

    unique_docs = join_on_row_key(duplicate_keys, "left_anti").drop(key_column)
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    columns = [quoted(name) for name in docs.columns]
    first_row = min_by(struct(*columns), struct(*columns).cast("string")).alias("first")
    deduplicated = (
        join_on_row_key(tied_keys, "left_semi").groupBy(key_column).agg(first_row)
    )
    return unique_docs.unionByName(deduplicated.select("first.*"))


def min_per_component(
    fingerprints: DataFrame, value_column: str, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return each distinct `fingerprint` with the `minimum` of `value_column` in its component."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_DISTANCE}")
    if max_bucket_rows < 2**max_distance:
        raise ValueError(
            "bucket_rows must hold the fingerprints that no split can part"
        )
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(value_column).alias("minimum"))
    )
    roots = connected_components(
        _find_edges(distinct.select("fingerprint"), max_distance, max_bucket_rows)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    minima = stage(with_roots.groupBy("root").agg(F.min("minimum").alias("minimum")))
    return stage(with_roots.drop("minimum").join(minima, "root").drop("root"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(digests, SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _find_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges that yield the same components as all pairs within `max_distance`.

    Hot keys, those with more than `max_bucket_rows` fingerprints, are split as many times as
    needed before their rows are repartitioned for comparison.
    """

    def build_spanning_forest(bucketed: DataFrame) -> DataFrame:
        ordered = (
            bucketed.select("key", "fingerprint")
            .repartition("key")
            .sortWithinPartitions("key")
        )
        join = partial(_join_buckets, max_distance=max_distance)
        return map_partitions(ordered, join, "one bigint, other bigint")

    bucketed, forests = (
        map_partitions(fingerprints, _generate_bucket_keys, BUCKET_SCHEMA),
        [],
    )
    while True:
        hot_keys = stage(
            bucketed.groupBy("key").count().filter(col("count") > max_bucket_rows)
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.union, forests, build_spanning_forest(bucketed))
        flagged = stage(bucketed.join(hot_keys, "key", "left"))
        forests.append(build_spanning_forest(flagged.filter("count IS NULL")))
        split = partial(_split_bucket_keys, parts=max_distance + 1)
        bucketed = map_partitions(
            flagged.filter("count IS NOT NULL").drop("count"), split, BUCKET_SCHEMA
        )


def _generate_bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        keys, fingerprints = golay.fuzzy_keys(batch["fingerprint"].to_numpy())
        yield keys, fingerprints, np.full(len(keys), -1)


def _split_bucket_keys(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[Arrays]:
    """Split each key's free bits into `parts` bands and emit one extended key per band.

    Fingerprints that differ in fewer than `parts` bits match in at least one band.
    """
    for batch in batches:
        keys, fingerprints, free_masks = (
            column.to_numpy().view(np.uint64) for column in batch.columns
        )
        for mask in np.unique(free_masks):
            rows = free_masks == mask
            bits = [1 << bit for bit in range(64) if int(mask) >> bit & 1]
            for band in range(parts):
                band_mask = np.uint64(sum(bits[band::parts]))
                remaining_bits = free_masks[rows] ^ band_mask
                extended_keys = hash_pairs(
                    hash_pairs(keys[rows], remaining_bits),
                    fingerprints[rows] & band_mask,
                )
                yield [
                    column.view(np.int64)
                    for column in (extended_keys, fingerprints[rows], remaining_bits)
                ]


def _join_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Arrays]:
    """Self-join rows sorted by key, buffering the last bucket because it may span batches."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _spanning_edges(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _spanning_edges(keys, fingerprints, max_distance)


def _spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Arrays:
    """Verify each bucket's candidate pairs and return edges from fingerprints to their roots."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    offset = 1
    candidates = np.flatnonzero(keys[1:] == keys[:-1])
    while len(candidates):
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        offset += 1
        candidates = candidates[candidates + offset < len(keys)]
        candidates = candidates[keys[candidates + offset] == keys[candidates]]
    has_parent = roots != np.arange(len(roots))
    return distinct[has_parent], distinct[roots[has_parent]]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges from `src` to `dst` and return each node's root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
