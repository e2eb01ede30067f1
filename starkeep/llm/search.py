"""Exact top-k inner-product search, pruned by segment statistics at several resolutions.

When two vectors are split into the same segments, a segment of length n contributes at least
n * ((mean - mean')^2 + (std - std')^2) to their squared distance, and more segments give a tighter
lower bound. Since 2 * score = |q|^2 + |x|^2 - distance^2, a candidate whose bound is too large
cannot reach a query's k-th best score. Bounds are applied from coarse to fine, and only the pairs
that pass all of them are scored, using exact integer arithmetic.

Neither side is broadcast. Both are hash-partitioned into blocks, each task searches one tile (a
query block paired with a candidate block), and the per-tile top-k results are merged.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from starkeep.llm.tasks import ship_package
from starkeep.sources.scratch import stage

# Components per segment, from coarse to fine; each divides the first.
SEGMENT_LENGTHS = (32, 8, 2)
# Number of candidates a task processes between pruning threshold updates.
STEP_ROWS = 256
# Unpruned pairs are scored in batches that fit in the CPU cache.
COMPONENTS_PER_BATCH = 1 << 16
# Bounds are doubles; this fraction of the squared norms comfortably covers their rounding error.
ROUNDING_TOLERANCE = 1e-9
INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x); return null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(
        doubles, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block_rows: int = 4_096,
    candidate_block_rows: int = 8_192,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` candidates of each query.

    Both inputs have a `vec_id` and an integer `vector`. The score is the inner product, clamped to
    the int64 range, and ties go to the smaller id. A query never matches its own id, and returns
    all other candidates if there are fewer than `k`. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are dropped, and ids are deduplicated by keeping the smallest
    vector. Block sizes do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    queries, num_query_blocks = _assign_blocks(queries, "query_block", query_block_rows)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block_rows
    )
    # Tiles are compute-heavy for their size, so their partitions must not be coalesced by size.
    shuffle_partitions = int(
        queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(num_query_blocks * num_candidate_blocks, shuffle_partitions)

    def replicate_to_tiles(
        df: DataFrame, other_block_col: str, num_blocks: int
    ) -> DataFrame:
        replicated = df.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        tile_id = col("query_block").cast("bigint") * num_candidate_blocks + col(
            "candidate_block"
        )
        return replicated.select(tile_id.alias("tile"), "vec_id", "vector").repartition(
            num_partitions, "tile"
        )

    query_tiles = replicate_to_tiles(
        queries, "candidate_block", num_candidate_blocks
    ).groupBy("tile")
    candidate_tiles = replicate_to_tiles(
        candidates, "query_block", num_query_blocks
    ).groupBy("tile")
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return per-segment means and stds, scaled so their distance lower-bounds vector distance."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length).astype(
        float
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


@dataclass(frozen=True)
class _Block:
    """Vectors with their squared norms and segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "_Block":
        list_array = rows["vector"].combine_chunks()
        vectors = np.zeros((len(list_array), width), np.int64)
        vectors[np.arange(width) < list_array.value_lengths().to_numpy()[:, None]] = (
            list_array.flatten()
        )
        levels = [segment_statistics(vectors, length) for length in SEGMENT_LENGTHS]
        norms = np.square(vectors, dtype=float).sum(axis=1)
        # No partial sum of an inner product exceeds the larger of the two squared norms.
        if norms.max(initial=0) < 2**31:
            vectors = vectors.astype(np.int32)
        return cls(rows["vec_id"].to_numpy(), vectors, norms, levels)


def _assign_blocks(
    df: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows with a block id in `block_col`, and the block count."""
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    deduped_df = stage(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    num_blocks = max(-(-deduped_df.count() // block_rows), 1)
    return (
        deduped_df.withColumn(block_col, pmod(xxhash64("vec_id"), lit(num_blocks))),
        num_blocks,
    )


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    max_length = max(
        rows["vector"].combine_chunks().value_lengths().to_numpy().max(initial=1)
        for rows in (query_rows, candidate_rows)
    )
    width = -(-max_length // SEGMENT_LENGTHS[0]) * SEGMENT_LENGTHS[0]
    queries = _Block.of(query_rows, width)
    thresholds = np.full(len(queries.ids), INT64_INFO.min)
    match_queries = match_ids = scores = np.empty(0, np.int64)
    for start in range(0, len(candidate_rows), STEP_ROWS):
        candidates = _Block.of(candidate_rows.slice(start, STEP_ROWS), width)
        query_indices, candidate_indices = _prune_candidates(
            queries, candidates, thresholds
        )
        exact_scores = _inner_products(
            queries, candidates, query_indices, candidate_indices
        )
        meets_threshold = exact_scores >= thresholds[query_indices]
        match_queries = np.concatenate([match_queries, query_indices[meets_threshold]])
        match_ids = np.concatenate(
            [match_ids, candidates.ids[candidate_indices[meets_threshold]]]
        )
        scores = np.concatenate([scores, exact_scores[meets_threshold]])
        order = np.lexsort((match_ids, ~scores, match_queries))
        ranks = np.arange(len(order)) - np.searchsorted(
            match_queries[order], match_queries[order]
        )
        kth_indices = order[ranks == k - 1]
        thresholds[match_queries[kth_indices]] = scores[kth_indices]
        match_queries, match_ids, scores = (
            column[order[ranks < k]] for column in (match_queries, match_ids, scores)
        )
    return pa.table(
        {"query_id": queries.ids[match_queries], "vec_id": match_ids, "score": scores}
    )


def _prune_candidates(
    queries: _Block, candidates: _Block, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may reach `thresholds` under all bounds.

    The segment statistics have the same norms as their vectors, so the norms cancel between the
    bound and the maximum allowed distance, leaving only the statistics' inner product to compare.
    """
    tolerance = ROUNDING_TOLERANCE * (queries.norms + candidates.norms.max(initial=0))
    min_scores = np.where(thresholds == INT64_INFO.min, -np.inf, thresholds - tolerance)
    pair_mask = candidates.ids[:, None] != queries.ids
    for query_values, candidate_values in zip(queries.levels, candidates.levels):
        active_rows = np.flatnonzero(pair_mask.any(axis=1))
        pair_mask[active_rows] &= (
            candidate_values[active_rows] @ query_values.T >= min_scores
        )
    candidate_values, query_values = np.nonzero(pair_mask)
    return query_values, candidate_values


def _inner_products(
    queries: _Block,
    candidates: _Block,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
) -> np.ndarray:
    """Compute the exact inner products of the given pairs, clamped to the int64 range."""
    scores = np.empty(len(query_indices), np.int64)
    batch_size = max(COMPONENTS_PER_BATCH // queries.vectors.shape[1], 1)
    for start in range(0, len(query_indices), batch_size):
        batch = slice(start, start + batch_size)
        pairs = queries.vectors.take(query_indices[batch], 0), candidates.vectors.take(
            candidate_indices[batch], 0
        )
        scores[batch] = np.einsum("ij,ij->i", *pairs)
    for pair in np.flatnonzero(
        queries.norms[query_indices] * candidates.norms[candidate_indices] >= 2.0**124
    ):
        unclamped = (
            queries.vectors[query_indices[pair]].astype(object)
            @ candidates.vectors[candidate_indices[pair]]
        )
        scores[pair] = min(max(unclamped, INT64_INFO.min), INT64_INFO.max)
    return scores
