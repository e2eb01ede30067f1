"""Toxicity scoring with class-conditional Kneser-Ney models.

Each text's log-likelihood ratio is its per-word log-likelihood under the toxic model minus that
under the non-toxic model (see `kneser_ney`). Logistic regression calibrates this ratio into a
score. The regression is fitted on out-of-fold ratios with balanced class weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    log,
    pmod,
    shiftright,
    when,
)

from starkeep.llm.arrays import (
    logistic,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from starkeep.llm.columns import sanitized_text
from starkeep.llm.kneser_ney import (
    SUFFIX_MASK,
    ClassModels,
    SharedBackoff,
    word_byte_ngrams,
)
from starkeep.llm.sampling import SampleLimits, sample_by_labels
from starkeep.llm.tasks import Arrays, map_text_batches, with_computed_columns
from starkeep.llm.words import tokenize_letters
from starkeep.sources.scratch import stage

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=100_000, text_bytes=48 << 20)
NUM_FOLDS = 3
# An n-gram is toxic if its relative document frequency in the toxic class is at least this many
# times that in the non-toxic class, and the difference is significant by a G-test (p < 0.001).
MIN_LIFT = 4
MIN_G_STATISTIC = 10.8
# Ratios beyond this many nats per word are log-scaled, since very short texts give extreme values.
EVIDENCE_SCALE = 0.02
# L2 regularization keeps the slope finite when the classes are perfectly separable.
L2_PENALTY = 2e-4
NEWTON_STEPS = 50
COUNT_COLUMNS = [
    f"{measure}_{fold}_{label}"
    for measure in ("count", "spread")
    for fold in range(NUM_FOLDS)
    for label in (0, 1)
]


@dataclass(frozen=True)
class ToxicityModel:
    """Class models and the coefficients that map their scaled log-likelihood ratio to log odds."""

    classes: ClassModels
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> ToxicityModel:
    """Fit a model on a sample, capped by `limits`, of the documents labeled 0 or 1 in `labels`.

    All n-grams in the sample are counted, so `limits` also bounds the model size.
    If either class has no examples, the model scores every text as 0.5.
    """
    fold = pmod(F.hash("text"), lit(NUM_FOLDS)).alias("fold")
    sample = stage(
        sample_by_labels(docs, labels, label, limits).select("text", "label", fold)
    )
    partial_counts = map_text_batches(
        sample, _count_ngrams, f"gram bigint, {' int, '.join(COUNT_COLUMNS)} int"
    )
    counts = stage(
        partial_counts.groupBy("gram").agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))
    )
    doc_counts = np.zeros((NUM_FOLDS, 2), int)
    for row in sample.groupBy("fold", "label").count().collect():
        doc_counts[row["fold"], row["label"]] = row["count"]
    *fold_models, full_model = _fit_class_models(counts, doc_counts)
    return ToxicityModel(full_model, *_calibrate(sample, fold_models))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and the per-word log-likelihood under each class.

    Text that is null, empty or has no letters gets log-likelihoods of 0, so its score depends
    only on the intercept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Arrays:
        non_toxic, toxic = _log_likelihoods(texts, broadcast_model.value.classes)
        log_odds = (
            broadcast_model.value.slope * _scaled_log_ratio(non_toxic, toxic)
            + broadcast_model.value.intercept
        )
        return logistic(log_odds), toxic, non_toxic

    schema_ddl = (
        "score double, toxic_log_likelihood double, ordinary_log_likelihood double"
    )
    return with_computed_columns(docs, sanitized_text(), score_batch, schema_ddl)


def _log_likelihoods(texts: pa.Array, class_models: ClassModels) -> list[np.ndarray]:
    words = tokenize_letters(texts)
    ngrams, offsets = word_byte_ngrams(words.distinct)
    encoded = pa.array(ngrams).dictionary_encode()
    ngram_log_probs = class_models.log_probabilities(encoded.dictionary.to_numpy())
    word_log_probs = (
        segment_sums(row[encoded.indices.to_numpy()], offsets)
        for row in ngram_log_probs
    )
    return [words.total(row) / np.maximum(words.counts, 1) for row in word_log_probs]


def _scaled_log_ratio(non_toxic: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    return np.arcsinh((toxic - non_toxic) / EVIDENCE_SCALE)


def _count_ngrams(batch: pa.RecordBatch) -> Arrays:
    """Return each distinct n-gram in `batch` with its `COUNT_COLUMNS` values."""
    words = tokenize_letters(batch["text"])
    ngrams, offsets = word_byte_ngrams(words.distinct)
    vocab, ngram_ids = np.unique(ngrams, return_inverse=True)
    ngrams_per_word = np.diff(offsets)[words.ids]
    stride = max(len(vocab), 1)
    doc_indices = np.repeat(offsets_to_parent_indices(words.offsets), ngrams_per_word)
    occurrences = (
        doc_indices * stride
        + ngram_ids[concat_ranges(offsets[words.ids], ngrams_per_word)]
    )
    pairs, pair_counts = np.unique(occurrences, return_counts=True)
    group_ids = 2 * batch["fold"].to_numpy().astype(int) + batch["label"].to_numpy()
    bins = group_ids[pairs // stride] * stride + pairs % stride
    sums = [
        np.bincount(bins, weights, 2 * NUM_FOLDS * len(vocab))
        for weights in (pair_counts, None)
    ]
    columns = (
        np.concatenate(sums).astype(np.int32).reshape(len(COUNT_COLUMNS), len(vocab))
    )
    return [vocab.view(np.int64), *columns]


def _fit_class_models(counts: DataFrame, doc_counts: np.ndarray) -> list[ClassModels]:
    """Fit class models with each fold held out in turn, then once more on all folds."""
    train_splits = [
        [fold for fold in range(NUM_FOLDS) if fold != held_out]
        for held_out in range(NUM_FOLDS + 1)
    ]
    toxic_flags = array(
        *(_is_significantly_toxic(folds, doc_counts) for folds in train_splits)
    )
    flagged = counts.withColumns(
        {"marks": toxic_flags, "context": shiftright("gram", 8)}
    )
    toxic_contexts = flagged.filter(array_contains("marks", True)).select("context")
    table = (
        flagged.join(toxic_contexts, "context", "left_semi").toArrow().sort_by("gram")
    )
    ngrams = table["gram"].to_numpy().view(np.uint64)
    fold_counts = np.array(
        [table[name] for name in COUNT_COLUMNS[: 2 * NUM_FOLDS]]
    ).reshape(NUM_FOLDS, 2, -1)
    toxic_masks = np.array(table["marks"].to_pylist(), bool).reshape(
        -1, len(train_splits)
    )

    suffix = col("gram").bitwiseAND(SUFFIX_MASK).alias("suffix")
    suffix_counts = counts.groupBy(suffix).count().toArrow().sort_by("suffix")
    backoff = SharedBackoff(
        suffix_counts["suffix"].to_numpy().view(np.uint64),
        suffix_counts["count"].to_numpy(),
    )
    return [
        ClassModels(backoff, ngrams, fold_counts[folds].sum(axis=0), is_toxic)
        for folds, is_toxic in zip(train_splits, toxic_masks.T)
    ]


def _is_significantly_toxic(folds: list[int], doc_counts: np.ndarray) -> Column:
    """Test lift and significance on document frequency, so one repetitive text cannot dominate."""
    class_sizes = np.maximum(doc_counts[folds].sum(axis=0), 1)
    priors = (class_sizes / class_sizes.sum()).tolist()
    non_toxic, toxic = (
        sum(col(f"spread_{fold}_{label}") for fold in folds) for label in (0, 1)
    )
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (non_toxic + toxic) / prior)
        ).otherwise(0)
        for observed, prior in zip((non_toxic, toxic), priors)
    )
    return (toxic * priors[0] >= MIN_LIFT * non_toxic * priors[1]) & (
        g_statistic >= MIN_G_STATISTIC
    )


def _calibrate(sample: DataFrame, models: Sequence[ClassModels]) -> tuple[float, float]:
    """Fit the slope and intercept on out-of-fold ratios, scoring each fold with `models[fold]`."""
    broadcast_models = sample.sparkSession.sparkContext.broadcast(models)

    def score_out_of_fold(batch: pa.RecordBatch) -> Arrays:
        log_ratios = np.zeros(len(batch))
        for fold, class_models in enumerate(broadcast_models.value):
            in_fold = batch["fold"].to_numpy() == fold
            log_ratios[in_fold] = _scaled_log_ratio(
                *_log_likelihoods(batch["text"].filter(in_fold), class_models)
            )
        return log_ratios, batch["label"]

    table = map_text_batches(
        sample, score_out_of_fold, "evidence double, label int"
    ).toArrow()
    broadcast_models.unpersist()
    table = table.sort_by([("evidence", "ascending"), ("label", "ascending")])
    return _fit_logistic_regression(
        table["evidence"].to_numpy(), table["label"].to_numpy()
    )


def _fit_logistic_regression(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit logistic regression by Newton's method, scaling inputs by the gap between class means."""
    class_sizes = np.bincount(labels, minlength=2)
    class_means = np.bincount(labels, log_ratios, 2) / np.maximum(class_sizes, 1)
    scale = class_means[1] - class_means[0]
    if class_sizes.min() == 0 or scale <= 0:
        return 0.0, 0.0
    features = np.column_stack([log_ratios / scale, np.ones(len(log_ratios))])
    weights = 0.5 / class_sizes[labels]
    penalty = np.diag([L2_PENALTY, 0])
    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = logistic(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + penalty @ coefs
        hessian = (features.T * weights * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    return float(coefs[0] / scale), float(coefs[1])
