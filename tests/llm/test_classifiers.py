"""Tests for the language, toxicity and quality classifiers, evaluated on held-out texts."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from starkeep.llm import queries
from starkeep.llm.boosting import BoostingParams, fit_forest
from starkeep.llm.kneser_ney import (
    SUFFIX_MASK,
    ClassModels,
    SharedBackoff,
    word_byte_ngrams,
)
from starkeep.llm.language import (
    fit_language_profiles,
    identify_language,
    filter_by_language_score,
)
from starkeep.llm.quality_model import (
    FEATURE_COLUMNS,
    fit_quality_model,
    score_quality,
    with_quality_features,
)
from starkeep.llm.sampling import SampleLimits, sample_by_column
from starkeep.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    column_values,
    documents,
    prose,
)
from tests.support import row_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_toxic_text(seed, suffix):
    """Generate text with a synthetic insult after every 40th word."""
    words = prose(seed, 120).split()
    return " ".join(
        word + f" zorg{suffix}" * (n % 40 == 0) for n, word in enumerate(words)
    )


def test_sampling_respects_limits_keeps_rare_labels_and_is_deterministic(spark):
    rows = [(n, f"text {n}", "rare" if n < 5 else "common", "s") for n in range(2_005)]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        rows + [rows[9]] * 1_000 + [(1, "unlabelled", None, "s")],
    )
    sample = sample_by_column(
        docs, "lang", SampleLimits(rows=200, text_bytes=10**6)
    ).collect()
    label_counts = Counter(row.label for row in sample)
    assert (
        label_counts["rare"] == 5
        and 90 <= label_counts["common"] <= 100
        and len(label_counts) == 2
    )
    assert sum(row.weight for row in sample) == pytest.approx(2_005)
    small_sample = sample_by_column(
        docs.repartition(7), "lang", SampleLimits(200, 600)
    ).collect()
    assert sum(len(row.text) for row in small_sample) <= 600
    assert {row.text for row in small_sample} < {row.text for row in sample}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(n, prose(n, 50, lang), lang, "s") for n in range(5) for lang in SYLLABLES]
    return fit_language_profiles(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, (9, "kalomitu " * 9, "bb", "s")])
    )


def test_language_id_prefers_known_words_and_backs_off_for_unseen_words(
    spark, profiles
):
    texts = [
        "KALOMITU!",
        "vipedusorena",
        "pfkeitschberungau",
        "жужужутытыты",
        "ж",
        "qqq",
    ]
    predictions = identify_language(documents(spark, texts), profiles)
    assert column_values(predictions, "lang_pred") == [
        "bb",
        "aa",
        "bb",
        "cc",
        "cc",
        "aa",
    ]
    assert column_values(predictions, "score")[-1] == 0


def test_texts_without_letters_are_undetermined(spark, profiles):
    for row in identify_language(documents(spark, EDGE_CASE_TEXTS), profiles).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_language_filter_keeps_only_known_languages(spark, profiles):
    texts = [
        prose(50),
        f"{prose(51)} {prose(52, lang='cc')}",
        "東京 タワー",
        "12 34",
        None,
    ]
    docs = documents(spark, texts, lang=None).withColumn("score", lit("own"))
    assert row_multiset(filter_by_language_score(docs, profiles)) == row_multiset(
        docs.filter("doc_id < 2")
    )
    assert row_multiset(
        filter_by_language_score(docs, fit_language_profiles(docs))
    ) == row_multiset(docs.filter("doc_id < 3"))
    assert set(
        column_values(identify_language(docs, fit_language_profiles(docs)), "lang_pred")
    ) == {"und"}


def test_class_model_probabilities_sum_to_one_in_every_context():
    non_toxic, toxic = (
        word_byte_ngrams(pa.array(t.split()))[0]
        for t in (prose(1), make_toxic_text(2, "a"))
    )
    ngrams = np.union1d(non_toxic, toxic)
    counts = np.array(
        [
            [np.sum(observed == ngram) for ngram in ngrams]
            for observed in (non_toxic, toxic)
        ]
    )
    backoff = SharedBackoff(*np.unique(ngrams & SUFFIX_MASK, return_counts=True))
    models = ClassModels(backoff, ngrams, counts, counts[1] > 2 * counts[0])
    contexts = np.append(np.unique(ngrams >> 8), np.uint64(12_345))
    continuations = (contexts[:, None] << 8 | np.arange(256, dtype=np.uint64)).ravel()
    probabilities = np.exp(models.log_probabilities(continuations))
    assert not np.allclose(*probabilities)
    assert probabilities.reshape(2, -1, 256).sum(axis=2) == pytest.approx(1)


def test_toxicity_model_generalizes_to_unseen_word_forms(spark):
    texts = [
        make_toxic_text(n, "aeiou"[n % 5]) if n < 30 else prose(n, 120)
        for n in range(200)
    ]
    labels = create_df(spark, LABELS_SCHEMA, [(n, 1, int(n < 30)) for n in range(200)])
    model = fit_toxicity_model(documents(spark, texts), labels)
    held_out = [
        make_toxic_text(300, "ish"),
        make_toxic_text(301, "s").upper(),
        prose(302),
        *EDGE_CASE_TEXTS,
    ]
    scores = column_values(score_toxicity(documents(spark, held_out), model), "score")
    assert min(scores[:2]) > 0.7 and 0 <= min(scores) and max(scores[2:]) < 0.3


@pytest.mark.parametrize("rows", [[], [(0, 1, 1), (1, 1, 1)], [(0, 0, 0)]])
def test_single_class_or_empty_labels_give_constant_scores(spark, rows):
    docs = documents(spark, [prose(1), prose(2), None])
    labels = create_df(spark, LABELS_SCHEMA, rows)
    assert (
        column_values(score_toxicity(docs, fit_toxicity_model(docs, labels)), "score")
        == [0.5] * 3
    )
    for score in column_values(
        score_quality(docs, fit_quality_model(docs, labels)), "score"
    ):
        assert np.sign(score - 0.5) == (2 * rows[0][1] - 1 if rows else 0)


def test_quality_features_match_expected_text_statistics(spark):
    features_df = with_quality_features(
        documents(spark, ["Go go go 42!\nGo go go 42!", "", None])
    )
    row, empty_row, null_row = (
        features_df.orderBy("doc_id").select(*FEATURE_COLUMNS).collect()
    )
    assert not any(empty_row) and not any(null_row)
    assert (row.characters, row.words, row.lines, row.words_per_line) == (25, 8, 2, 4)
    assert (row.upper_share, row.digit_share, row.exclamation_share) == (
        2 / 25,
        4 / 25,
        2 / 25,
    )
    assert (row.top_word_share, row.stutter_share) == (4 / 8, 2 / 8)
    assert (row.letterless_word_share, row.word_length_mean) == (2 / 8, 18 / 8)
    assert (row.repeated_1_share, row.repeated_3_share) == (5 / 8, 2 / 6)
    assert (row.finished_line_share, row.repeated_line_share) == (1, 0.5)


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(1).normal(size=(4_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(int)
    forest = fit_forest(
        features[:3_000], labels[:3_000], np.ones(3_000), BoostingParams(trees=30)
    )
    scores = forest.predict(features[3_000:])
    assert np.mean((scores > 0.5) == labels[3_000:]) > 0.97

    def traverse(row, tree, node=0):
        if node >= forest.feature.shape[1]:
            return forest.leaves[tree, node - forest.feature.shape[1]]
        go_right = row[forest.feature[tree, node]] > forest.threshold[tree, node]
        return traverse(row, tree, 2 * node + 1 + go_right)

    for index in random.Random(1).sample(range(1_000), 20):
        log_odds = forest.base + sum(
            traverse(features[3_000 + index], tree) for tree in range(30)
        )
        assert scores[index] == pytest.approx(1 / (1 + np.exp(-log_odds)))


@pytest.mark.parametrize(
    "query, answer, table, truth",
    [
        (queries.toxicity_scores, "predicted", "labels", "toxic"),
        (queries.quality_scores, "predicted", "labels", "quality"),
        (queries.document_languages, "lang_pred", "documents", "lang"),
    ],
)
def test_per_class_recall_is_high_on_held_out_documents(
    spark, sample_dir, query, answer, table, truth
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = spark.read.parquet(f"{data_dir}/{table}.parquet")
    if truth == "toxic":
        # Corrupted documents keep their toxic label even if the corruption removed every insult.
        labels = labels.filter("quality = 1 OR toxic = 0")
    eval_df = query(spark, data_dir).filter("held_out").join(labels, "doc_id")
    recalls = eval_df.groupBy(truth).agg(avg((col(answer) == col(truth)).cast("int")))
    assert min(recall for _, recall in recalls.collect()) > 0.95
