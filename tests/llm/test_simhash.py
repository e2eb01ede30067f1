"""Test SimHash fingerprints, Golay keys and near-duplicate clusters against their definitions."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starkeep.llm import golay
from starkeep.llm.queries import near_duplicates
from starkeep.llm.simhash import (
    drop_near_duplicates,
    min_per_component,
    with_fingerprint,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    make_edge_case_tables,
    prose,
)
from tests.support import row_multiset, create_df


def fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=3):
    """Map each fingerprint to its connected component using pairwise Hamming distances."""
    clusters = []
    for fp in set(fingerprints):
        adjacent = [
            c
            for c in clusters
            if any((fp ^ other).bit_count() <= max_distance for other in c)
        ]
        clusters = [c for c in clusters if c not in adjacent] + [{fp}.union(*adjacent)]
    return {member: cluster for cluster in clusters for member in cluster}


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_simhash(spark, size):
    texts = [*EDGE_CASE_TEXTS, "four words tie here", prose(1), prose(2, 70_000)]
    fingerprints = column_values(
        with_fingerprint(documents(spark, texts), size), "fingerprint"
    )
    assert fingerprints == [signed(fingerprint(text, size)) for text in texts]


def test_words_decode_uniformly_to_golay_codewords():
    batch_starts = range(0, 1 << golay.WORD_BITS, 1 << 18)
    nearest_codewords = [
        golay.nearby_codewords(np.arange(n, n + (1 << 18)))[:, 0] for n in batch_starts
    ]
    assert set(np.bincount(np.concatenate(nearest_codewords))) == {
        1 << golay.CHECK_BITS
    }


@pytest.mark.parametrize(
    "start", [0, 2**64 - 1, *map(random.Random(1).getrandbits, [64] * 8)]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(start):
    bit_flips = (bits for count in range(4) for bits in combinations(range(64), count))
    neighbors = np.array(
        [signed(start ^ sum(1 << bit for bit in bits)) for bits in bit_flips]
    )
    keys, key_fingerprints = golay.fuzzy_keys(neighbors)
    assert set(
        key_fingerprints[np.isin(keys, keys[key_fingerprints == neighbors[0]])]
    ) == set(neighbors)


@pytest.mark.parametrize(
    "distance, bucket_rows", [(3, 1024), (3, 24), (1, 8), (0, 1024)]
)
def test_clusters_match_brute_force(spark, distance, bucket_rows):
    rng, fingerprints = random.Random(5), []
    for _ in range(25):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(rng.randint(0, 12)):
            bit_flips = rng.sample(range(64), rng.randint(1, 5))
            fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in bit_flips))
    dense_cluster_flips = (rng.sample(range(64), rng.randint(1, 4)) for _ in range(250))
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in bits) for bits in dense_cluster_flips
    ]
    df = create_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        list(enumerate(map(signed, fingerprints))),
    )
    clusters = brute_force_clusters(fingerprints, distance).items()
    expected = [
        (signed(fp), min(map(fingerprints.index, cluster))) for fp, cluster in clusters
    ]
    assert row_multiset(
        min_per_component(df, "doc_id", distance, bucket_rows)
    ) == row_multiset(expected)


def test_unsupported_max_distance_raises(spark):
    with pytest.raises(ValueError, match="max_distance"):
        drop_near_duplicates(documents(spark, ["text"]), max_distance=4)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = prose(1, 3_000)
    variants = (f"{long_text} {prose(seed, 10)}" for seed in range(100))
    similar_text = next(
        t
        for t in variants
        if 0 < (fingerprint(long_text) ^ fingerprint(t)).bit_count() <= 3
    )
    retained_rows = [
        (2, similar_text, "aa", None),
        (5, prose(2), "aa", "a"),
        (5, prose(3), None, "a"),
        (None, prose(4), "aa", "a"),
        (8, None, "aa", "a"),
    ]
    near_duplicate_rows = [
        (3, long_text, "aa", "a"),
        (None, long_text.upper(), "aa", "a"),
        (9, " ", "aa", "a"),
    ]
    duplicate_rows = [retained_rows[1], (5, prose(2), "aa", "b"), retained_rows[3]]
    docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, near_duplicate_rows + duplicate_rows + retained_rows
    )
    assert row_multiset(drop_near_duplicates(docs_df)) == row_multiset(retained_rows)


def test_component_id_is_min_doc_id_in_cluster(spark, odd_corpus):
    doc_fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text, *_ in make_edge_case_tables()["documents"]
    ]
    clusters = brute_force_clusters(fp for _, fp in doc_fingerprints)
    docs_with_ids = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in clusters[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    assert row_multiset(near_duplicates(spark, odd_corpus)) == row_multiset(expected)
