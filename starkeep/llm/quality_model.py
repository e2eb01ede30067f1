"""Quality scoring with gradient-boosted trees over document-level features.

The features describe text structure rather than topic or language: length, character class
distribution, word and line lengths, and repetition.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starkeep.llm.arrays import hash_pairs, offsets_to_parent_indices
from starkeep.llm.boosting import BoostingParams, Forest, fit_forest
from starkeep.llm.columns import sanitized_text
from starkeep.llm.sampling import SampleLimits, sample_by_labels
from starkeep.llm.tasks import Arrays, with_computed_columns
from starkeep.llm.words import Words, code_points, tokenize_whitespace

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=40_000, text_bytes=128 << 20)
SENTENCE_MARKS = ".,;:"
CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "sentence_mark",
    "exclamation",
    "symbol",
)
NGRAM_SIZES = (1, 2, 3, 5)
FEATURE_COLUMNS = (
    "characters",
    "words",
    "lines",
    *(f"{char_class}_share" for char_class in CHARACTER_CLASSES),
    "word_length_mean",
    "word_length_deviation",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "top_word_share",
    "stutter_share",
    *(f"repeated_{n}_share" for n in NGRAM_SIZES),
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
)


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add the `FEATURE_COLUMNS` as doubles; all are 0 for null or empty text."""
    schema = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    return with_computed_columns(
        docs, sanitized_text(), lambda texts: list(_extract_features(texts).T), schema
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the model on a sample, capped by `limits`, of the documents labelled 0 or 1.

    The sample is reweighted to the original label distribution. Only its features are collected
    to the driver, not its text.
    """
    sample = (
        with_quality_features(sample_by_labels(docs, labels, label_col, limits))
        .drop("text")
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    features = np.column_stack([sample[name].to_numpy() for name in FEATURE_COLUMNS])
    return fit_forest(
        features, sample["label"].to_numpy(), sample["weight"].to_numpy(), params
    )


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add `score`, the predicted probability of label 1. Null text is scored as empty text."""
    broadcast_forest = docs.sparkSession.sparkContext.broadcast(forest)

    def score_batch(texts: pa.Array) -> Arrays:
        return [broadcast_forest.value.predict(_extract_features(texts))]

    return with_computed_columns(docs, sanitized_text(), score_batch, "score double")


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURE_COLUMNS` order."""
    words = tokenize_whitespace(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    line_counts = np.maximum(lines.counts, 1)
    features = {
        **_character_features(texts),
        **_word_features(words),
        "lines": lines.counts,
        "words_per_line": words.counts / line_counts,
        "finished_line_share": lines.total(_matches(lines, r"[.!?]\s*$")) / line_counts,
        "repeated_line_share": _repeated_ngram_ratio(lines, 1),
    }
    return np.column_stack([features[name] for name in FEATURE_COLUMNS])


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    codepoints, offsets = code_points(texts)
    num_classes = len(CHARACTER_CLASSES)
    lengths = np.diff(offsets)
    flat_indices = (
        offsets_to_parent_indices(offsets) * num_classes
        + _character_class_table()[codepoints]
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        len(texts), num_classes
    )
    ratios = counts.T / np.maximum(lengths, 1)
    return {"characters": lengths} | {
        f"{k}_share": v for k, v in zip(CHARACTER_CLASSES, ratios)
    }


def _word_features(words: Words) -> dict[str, np.ndarray]:
    word_counts = np.maximum(words.counts, 1)
    text_indices = offsets_to_parent_indices(words.offsets)
    lengths = pc.utf8_length(words.distinct).to_numpy().astype(float)
    mean = words.total(lengths) / word_counts
    text_word_keys, frequencies = np.unique(
        text_indices << 32 | words.ids, return_counts=True
    )
    top_word_counts = np.zeros(len(word_counts), int)
    np.maximum.at(top_word_counts, text_word_keys >> 32, frequencies)
    adjacent_repeats = text_indices[1:][
        (np.diff(words.ids) == 0) & (np.diff(text_indices) == 0)
    ]
    return {
        "words": words.counts,
        "word_length_mean": mean,
        "word_length_deviation": np.sqrt(
            np.maximum(words.total(lengths**2) / word_counts - mean**2, 0)
        ),
        "short_word_share": words.total(lengths <= 3) / word_counts,
        "long_word_share": words.total(lengths > 15) / word_counts,
        "letterless_word_share": words.total(~_matches(words, r"\pL")) / word_counts,
        "top_word_share": top_word_counts / word_counts,
        "stutter_share": np.bincount(adjacent_repeats, minlength=len(word_counts))
        / word_counts,
        **{f"repeated_{n}_share": _repeated_ngram_ratio(words, n) for n in NGRAM_SIZES},
    }


def _repeated_ngram_ratio(words: Words, n: int) -> np.ndarray:
    """Return the fraction of each text's word n-grams that duplicate an earlier one."""
    text_indices = offsets_to_parent_indices(words.offsets)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + n <= words.offsets[text_indices + 1]
    )
    keys = text_indices[starts].astype(np.uint64)
    for step in range(n):
        keys = hash_pairs(keys, words.ids[starts + step].astype(np.uint64))
    order = np.argsort(keys)
    repeated_starts = starts[order[1:][np.diff(keys[order]) == 0]]
    ngram_counts = np.maximum(words.counts - n + 1, 1)
    return (
        np.bincount(text_indices[repeated_starts], minlength=len(ngram_counts))
        / ngram_counts
    )


def _matches(words: Words, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(words.distinct, pattern).to_numpy(
        zero_copy_only=False
    )


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to index in `CHARACTER_CLASSES`."""

    def classify(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return "upper" if category == "Lu" else "lower"
        if category[0] == "N":
            return "digit"
        if character.isspace():
            return "space"
        if character in SENTENCE_MARKS:
            return "sentence_mark"
        return "exclamation" if character in "!?" else "symbol"

    char_classes = map(classify, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(map(CHARACTER_CLASSES.index, char_classes), np.uint8)
