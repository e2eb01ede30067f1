"""Word-based language identification with backoff to progressively shorter character n-grams.

A word found in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known n-grams, at the longest
length that has a match. A word or n-gram unseen in a language gets a floor value below every
observed frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from starkeep.llm.arrays import (
    HashIndex,
    hash_pairs,
    hash_strings,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from starkeep.llm.columns import sanitized_text
from starkeep.llm.sampling import SampleLimits, sample_by_column
from starkeep.llm.tasks import Arrays, map_text_batches, with_computed_columns
from starkeep.llm.words import (
    SPACE,
    code_points,
    add_boundary_markers,
    tokenize_letters,
)

UNDETERMINED = "und"
WHOLE_WORD = 0
# Feature kinds in backoff order: the whole word, then n-grams by decreasing length.
BACKOFF_ORDER = (WHOLE_WORD, 5, 4, 3, 2, 1)
# Pseudocount for unseen features. The floor is its frequency in the language with the most text.
UNSEEN_COUNT = 0.1
DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=100_000, text_bytes=16 << 20)


@dataclass(frozen=True)
class LanguageProfiles:
    """A sparse feature-by-language matrix of log frequencies relative to the floor.

    Feature `i` has `sizes[i]` entries in `language` and `gain`, beginning at `starts[i]`.
    """

    languages: list[str]
    features: HashIndex
    starts: np.ndarray
    sizes: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Return each word's log frequency above the floor per language; 0 if nothing matches."""
        num_languages = len(self.languages)
        scores = np.zeros((len(words), num_languages))
        unmatched = np.arange(len(words))
        for kind in BACKOFF_ORDER:
            keys, word_indices = _extract_features(words.take(unmatched), kind)
            feature_ids = self.features.find(keys)
            word_indices = word_indices[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            entries = concat_ranges(self.starts[feature_ids], self.sizes[feature_ids])
            flat_indices = (
                np.repeat(word_indices, self.sizes[feature_ids]) * num_languages
                + self.language[entries]
            )
            sums = np.bincount(
                flat_indices, self.gain[entries], len(unmatched) * num_languages
            )
            match_counts = np.bincount(word_indices, minlength=len(unmatched))
            scores[unmatched] = (
                sums.reshape(len(unmatched), num_languages)
                / np.maximum(match_counts, 1)[:, None]
            )
            unmatched = unmatched[match_counts == 0]
        return scores


def fit_language_profiles(
    docs: DataFrame,
    label_column: str = "lang",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> LanguageProfiles:
    """Fit profiles from word and n-gram counts per non-null label, on a sample within `limits`.

    No features are pruned from the sample, so `limits` also bounds the size of the profiles.
    """
    sample = sample_by_column(docs, label_column, limits).withColumn(
        "label", col("label").cast("string")
    )
    batch_counts = map_text_batches(
        sample, _count_features, "label string, kind tinyint, key bigint, count bigint"
    )
    counts = batch_counts.groupBy("label", "kind", "key").agg(
        F.sum("count").alias("count")
    )
    table = counts.toArrow().sort_by("key")
    languages = sorted(table["label"].unique().to_pylist())
    language_ids = pc.index_in(
        table["label"], pa.array(languages, pa.string())
    ).to_numpy()
    kind, key, count = (table[name].to_numpy() for name in ("kind", "key", "count"))
    totals = np.zeros((len(BACKOFF_ORDER), len(languages)))
    np.add.at(totals, (kind, language_ids), count)
    floor = UNSEEN_COUNT / totals.max(axis=1, initial=1)
    gain = np.log(count / totals[kind, language_ids] / floor[kind]).astype(np.float32)
    keys, sizes = np.unique(key, return_counts=True)
    starts = lengths_to_offsets(sizes).astype(np.int32)
    sizes = sizes.astype(np.int32)
    index = HashIndex(keys.view(np.uint64))
    return LanguageProfiles(languages, index, starts, sizes, language_ids, gain)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language as `lang_pred`, and a confidence `score` from 0 to 1.

    The score is that language's softmax probability, with the square root of the word count as
    temperature, multiplied by the fraction of words with a known feature. Ties go to the language
    that sorts first. Texts that are null or contain no letters get `und` and a score of 0, as do
    all texts if the profiles are empty.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    return with_computed_columns(
        docs,
        sanitized_text(),
        lambda texts: _predict_languages(texts, broadcast_profiles.value),
        schema,
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `min_score` for a known language.

    The default threshold keeps texts split evenly between two languages. If the profiles are
    empty, texts cannot be scored and only those without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(sanitized_text().rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select("text", struct("*").alias("row")), profiles
    )
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _predict_languages(texts: pa.Array, profiles: LanguageProfiles) -> Arrays:
    if not profiles.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    words = tokenize_letters(texts)
    word_scores = profiles.score_words(words.distinct)
    totals = np.column_stack([words.total(column) for column in word_scores.T.copy()])
    word_counts = np.maximum(words.counts, 1)
    logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(word_counts)[
        :, None
    ]
    score = (
        words.total(word_scores.any(axis=1)) / word_counts / np.exp(logits).sum(axis=1)
    )
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    return (
        labels.take(np.where(has_letters, totals.argmax(axis=1), len(labels) - 1)),
        score * has_letters,
    )


def _extract_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of the given kind, and the index of each feature's source word."""
    if kind == WHOLE_WORD:
        return hash_strings(words), np.arange(len(words))
    chars, offsets = code_points(add_boundary_markers(words, " ", " "))
    word_indices = offsets_to_parent_indices(offsets)
    in_bounds = np.arange(len(chars)) + kind <= offsets[word_indices + 1]
    starts = np.flatnonzero(in_bounds if kind > 1 else chars != SPACE)
    keys = np.zeros(len(starts), np.uint64)
    for step in range(kind):
        keys = hash_pairs(keys, chars[starts + step])
    return keys, word_indices[starts]


def _count_features(batch: pa.RecordBatch) -> Arrays:
    parts = []
    for label in batch["label"].unique():
        words = tokenize_letters(batch["text"].filter(pc.equal(batch["label"], label)))
        frequency = np.bincount(words.ids, minlength=len(words.distinct))
        for kind in BACKOFF_ORDER:
            keys, word_indices = _extract_features(words.distinct, kind)
            keys, inverse = np.unique(keys, return_inverse=True)
            counts = np.bincount(inverse, frequency[word_indices]).astype(np.int64)
            labels = np.full(len(keys), label.as_py(), object)
            parts.append(
                (labels, np.full(len(keys), kind, np.int8), keys.view(np.int64), counts)
            )
    return [np.concatenate(column) for column in zip(*parts)]
