"""Tests that the n-gram automaton matches the smoothing formula applied to the full counts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starkeep.llm.automaton import END, NgramAutomaton, NGrams
from starkeep.llm.integers import (
    compress,
    decompress,
    encode_varint_lists,
    decode_varint_lists,
)
from starkeep.llm.language_model import SMOOTHING, score_texts
from starkeep.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    in_fold,
    make_edge_case_tables,
    prose,
)

BOUNDARY = "\n"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), BOUNDARY]


def highest_order_ngrams(text, order):
    tokens = (BOUNDARY, *tokenize(text))
    return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]


def brute_force_scores(rows, order, smoothing):
    train_ngrams = [
        ngram
        for _, text, is_train in rows
        if is_train
        for ngram in highest_order_ngrams(text, order)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (len(train_ngrams) + 0.1 * (vocab_size + 1))
        context_count = counts[ngram[:-1]]
        backoff = probability(ngram[1:])
        weight = smoothing * math.sqrt(context_count)
        return (
            (counts[ngram] + weight * backoff) / (context_count + weight)
            if context_count
            else backoff
        )

    for doc_id, text, is_train in rows:
        tokens = tokenize(text)
        in_vocab_count = sum((token,) in counts for token in tokens)
        log_probs = (
            sum(math.log10(probability(g)) for g in highest_order_ngrams(text, n))
            for n in (1, order)
        )
        yield doc_id, is_train, len(tokens), in_vocab_count, len(
            train_ngrams
        ), *log_probs


def assert_same_scores(actual, expected):
    sorted_rows = (
        sorted(map(tuple, rows), key=lambda r: str(r[:4]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize(
    "values", [[], [0], [0, 127, 128, 255, 256], [2**64 - 1, 7] * 100_000]
)
def test_integer_encodings_round_trip(values):
    array = np.array(values, np.uint64)
    offsets = [0, 0, len(values) // 2, len(values)]
    assert decompress(compress(array)).tolist() == values
    decoded = decode_varint_lists(
        pa.chunked_array([encode_varint_lists(array, np.array(offsets))])
    )
    assert [part.tolist() for part in decoded] == [values, offsets]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_brute_force_across_blocks_and_shards(spark, order):
    rng = random.Random(order)
    repetitive = (
        " ".join(rng.choices("aAbcd", k=rng.randint(0, 400))) for _ in range(40)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        *(prose(n % 25) for n in range(30)),
        "</s> <s>",
    ]
    docs = documents(spark, texts)
    is_train = col("doc_id") % 4 > 0
    scored = score_texts(
        docs, is_train, order, smoothing=2.0, block_bytes=900, shard_keys=3_000
    )
    rows = [(n, text, n % 4 > 0) for n, text in enumerate(texts)]
    assert_same_scores(scored.collect(), brute_force_scores(rows, order, 2.0))


@pytest.mark.parametrize("history", [[], [1], [2, 1], [4], [3, 3]])
def test_next_token_probabilities_sum_to_one(history):
    train_tokens = [1, 2, 1, 3, END, 2, 1, 1, END, END]
    unknown_id = 4
    total = 0
    for token in range(unknown_id + 1):
        stream = np.array([*train_tokens, *history, token, END], np.int32)
        ngrams = NGrams.of(
            stream, np.arange(len(stream)) < len(train_tokens), unknown_id + 1, order=3
        )
        automaton = NgramAutomaton(
            ngrams, ngrams.counts, len(train_tokens), unknown_id, smoothing=1.5
        )
        total += 10 ** automaton.traverse(stream)[-2]
    assert total == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored = score_texts(documents(spark, ["a b", None]), lit(None).cast("boolean"))
    assert_same_scores(
        scored.collect(), [(0, False, 3, 0, 0, 0, 0), (1, False, 1, 0, 0, 0, 0)]
    )


def test_query_scores_every_edge_case_row(spark, odd_corpus):
    rows = [
        (n, text, not in_fold(n, 0, 10))
        for n, text, *_ in make_edge_case_tables()["documents"]
    ]
    scored = language_model_scores(spark, odd_corpus).withColumn(
        "held_out", ~col("held_out")
    )
    assert_same_scores(scored.collect(), brute_force_scores(rows, 2, SMOOTHING))


def test_ngram_model_beats_unigram_baseline_on_held_out_texts(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    assert held_out.agg(F.sum("score") > F.sum("base_score")).first()[0]
