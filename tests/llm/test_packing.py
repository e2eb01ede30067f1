"""Tests that packing assigns every token exactly once, to the best-fit bin without conflicts."""

import random
from collections import Counter, defaultdict

import pytest

from starkeep.llm.packing import Piece, best_fit, pack_documents
from starkeep.llm.queries import packed_sequences, token_round_trip
from tests.support import row_multiset, create_df

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, cluster_id bigint, n_tokens bigint"


def brute_force_best_fit(pieces, capacity, max_per_source):
    bins = []
    for length, source, cluster in pieces:
        candidates = [
            (-sum(piece[0] for piece in bin_pieces), bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if sum(piece[0] for piece in bin_pieces) + length <= capacity
            and (
                source is None
                or [piece[1] for piece in bin_pieces].count(source) < max_per_source
            )
            and (cluster is None or cluster not in [piece[2] for piece in bin_pieces])
        ]
        if not candidates:
            bins.append([])
        neg_offset, bin_id = min(candidates, default=(0, len(bins) - 1))
        bins[bin_id].append((length, source, cluster))
        yield bin_id, -neg_offset


def validate_and_measure_packing(packed, doc_lengths, capacity, max_per_source):
    """Assert that `packed` is a valid packing of (id, length) pairs and return bin utilization."""
    expected = [
        (doc_id, start, min(capacity, length - start))
        for doc_id, length in doc_lengths
        for start in range(0, max(length, 1), capacity)
    ]
    assert row_multiset(
        (row.doc_id, row.token_start, row.n_tokens) for row in packed
    ) == row_multiset(expected)
    bins = defaultdict(list)
    for row in packed:
        assert (row.bin_id is None) == (row.n_tokens == 0)
        bins[row.bin_id].append(row)
    bins.pop(None, None)
    for bin_rows in bins.values():
        offset = 0
        for row in sorted(bin_rows, key=lambda row: row.bin_offset):
            assert row.bin_offset == offset
            offset += row.n_tokens
        assert offset <= capacity
        for column, limit in (("source", max_per_source), ("cluster_id", 1)):
            counts = Counter(row[column] for row in bin_rows if row[column] is not None)
            assert max(counts.values(), default=0) <= limit
    return sum(row.n_tokens for row in packed) / (capacity * len(bins))


@pytest.mark.parametrize("per_source", [1, 3])
def test_best_fit_matches_brute_force(per_source):
    rng = random.Random(per_source)
    sources = [*"aaabcd", None]
    clusters = [None, 0, 0, 0, *range(30)]
    pieces = [
        Piece(*map(rng.choice, (range(1, 61), sources, clusters))) for _ in range(400)
    ]
    actual = best_fit(pieces, capacity=100, max_per_source=per_source)
    assert list(actual) == list(brute_force_best_fit(pieces, 100, per_source))


def test_sharded_packing_keeps_high_utilization_with_source_and_cluster_skew(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else f"s{n % 17}",
            0 if n % 10 < 3 else n,
            rng.randint(1, 100),
        )
        for n in range(1, 6_000)
    ]
    docs = create_df(spark, TOKEN_COUNTS_SCHEMA, rows)
    packed = pack_documents(docs, capacity=128, shard_rows=1_000).collect()
    assert (
        validate_and_measure_packing(packed, [(row[0], row[3]) for row in rows], 128, 2)
        > 0.93
    )
    assert row_multiset(
        pack_documents(docs.repartition(5), capacity=128, shard_rows=1_000)
    ) == row_multiset(packed)


def test_packing_preserves_all_edge_case_rows(spark):
    rows = [
        (1, "a", 1, 10),
        (1, "a", 1, 10),
        (None, None, None, 7),
        (2, "a", None, 100_001),
    ]
    rows += [(3, None, 3, None), (4, "b", 4, 0), (5, "b", 5, -2), (6, "c", 6, 100)]
    rows += [(None, None, None, 1)] * 500
    packed = pack_documents(
        create_df(spark, TOKEN_COUNTS_SCHEMA, rows), capacity=50, shard_rows=400
    ).collect()
    validate_and_measure_packing(
        packed, [(row[0], max(row[3] or 0, 0)) for row in rows], 50, 2
    )


def test_query_packs_every_token_and_separates_duplicates(spark, sample_dir):
    doc_lengths = (
        token_round_trip(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    packed = packed_sequences(spark, sample_dir).collect()
    assert validate_and_measure_packing(packed, doc_lengths, 2_048, 2) > 0.95
    assert any(row.cluster_id != row.doc_id for row in packed)
