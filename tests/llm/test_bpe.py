"""Tests that byte-pair encoding matches tiktoken and that decoding restores the text."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken

from starkeep.llm import bpe
from starkeep.llm.pieces import SPLIT_PATTERN, split_pieces
from starkeep.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    make_edge_case_tables,
    prose,
)
from tests.support import row_multiset, create_df


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def assert_same_ids(spark, vocabulary, texts):
    reference_encode = tiktoken_encoder(vocabulary)
    encoded = column_values(
        bpe.encode(documents(spark, texts), vocabulary), "token_ids"
    )
    assert encoded == [reference_encode(text or "") for text in texts]


def test_split_pieces_matches_regex():
    rng = random.Random(3)
    alphabet = "  \n\u2003\x1c'''stlvermdS1².é🙂"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(50_000)
    ]
    pieces, offsets = split_pieces(pa.array(texts))
    actual = pieces.cast(pa.string()).to_pylist()
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [actual[start:end] for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize(
    "member, kind", [("a", r"\p{L}"), ("1", r"\p{N}"), ("\n", r"\s")]
)
def test_unicode_character_classes_match_tiktoken(member, kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    _, offsets = split_pieces(pa.array([member + character for character in all_chars]))
    class_chars = (
        c for c, (start, end) in zip(all_chars, pairwise(offsets)) if end - start == 1
    )
    assert "".join(class_chars) == bytes(matcher.encode_ordinary(all_chars)).decode()


def test_encodes_typical_and_edge_case_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *(prose(1, 300, lang) for lang in ("aa", "bb", "cc"))]
    assert_same_ids(spark, vocabulary, texts)


def test_encodes_mixed_whitespace_and_scripts(spark, vocabulary):
    rng = random.Random(1)
    alphabet = "   \n\t\r\x1c\x85  　'stdelAZ019.,-é¿—あ語🙂"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(3000)]
    assert_same_ids(spark, vocabulary, texts)


def test_encodes_short_and_very_long_pieces(spark, vocabulary):
    rng = random.Random(2)
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 20_000]
    texts = ["".join(rng.choices("etaoinsh", k=length)) for length in lengths]
    assert_same_ids(
        spark, vocabulary, [*texts, "a" * 200_001, "=-" * 5_000, " " * 3_000 + "x"]
    )


@pytest.mark.parametrize("seed", range(3))
def test_handles_merges_that_create_lower_rank_pairs(spark, seed):
    rng = random.Random(seed)
    random_tokens = (bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40))
    tokens = [*(bytes([byte]) for byte in range(256)), *dict.fromkeys(random_tokens)]
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(1, 40), 600, 2_000]
    ]
    assert_same_ids(
        spark, bpe.Vocabulary({t: rank for rank, t in enumerate(tokens)}), texts
    )


def test_decoding_and_counting_agree_with_encoding(spark, vocabulary):
    encoded = bpe.encode(documents(spark, EDGE_CASE_TEXTS), vocabulary)
    for row in bpe.count_tokens(bpe.decode(encoded, vocabulary), vocabulary).collect():
        assert row.decoded == (row.text or "").encode()
        assert row.n_tokens == len(row.token_ids)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids = [[64, 65], None, [], [64, None], [-1], [64, 10**6]]
    df = create_df(spark, "doc_id bigint, token_ids array<int>", list(enumerate(ids)))
    assert column_values(bpe.decode(df, vocabulary), "decoded") == [
        b"ab",
        None,
        b"",
        None,
        None,
        None,
    ]


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert column_values(bpe.round_trip(invalid_df, vocabulary), "decoded") == [
        "a�b".encode()
    ]


def test_round_trip_query_returns_digests_for_every_row(spark, vocabulary, odd_corpus):
    encode = tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text, *_ in make_edge_case_tables()["documents"]:
        ids = encode(text or "")
        digests = (
            sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert row_multiset(token_round_trip(spark, odd_corpus)) == row_multiset(expected)
