"""Byte-level Kneser-Ney models of the words in two text classes, with shared backoff counts.

Each byte of a word, including its trailing space, is predicted from all preceding bytes. The
models therefore cover whole words, as well as the stems of forms unseen in the training sample.

Class-specific estimates are used only for n-grams clearly associated with the toxic class. All
other n-grams are too rare or too evenly distributed to discriminate between the classes. They back
off to counts pooled across both classes, rescaled so that each model still sums to one. The shared
lower orders use continuation counts: the number of longer n-grams that end in each n-gram.

An n-gram is packed into one integer. The low bits hold its last `SUFFIX_BYTES` bytes, most recent
byte lowest and zero-padded before the start of the word. The high bits hold a hash of any earlier
bytes. Shifting out the lowest byte gives the n-gram's context.
"""

import numpy as np
import pyarrow as pa

from starkeep.llm.arrays import HashIndex, hash_pairs, offsets_to_parent_indices
from starkeep.llm.words import add_boundary_markers, utf8_bytes

SUFFIX_BYTES = 4
SUFFIX_MASK = (1 << 8 * SUFFIX_BYTES) - 1
DISCOUNT = 0.75


def word_byte_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of each word, as ragged array values and offsets."""
    content, offsets = utf8_bytes(add_boundary_markers(words, "", " "))
    starts = offsets[offsets_to_parent_indices(offsets)]
    positions = np.arange(len(content)) - starts
    hash_sums = np.append(
        np.uint64(0), np.cumsum(hash_pairs(positions.astype(np.uint64), content))
    )
    prefix_hashes = (
        hash_sums[starts + np.maximum(positions + 1 - SUFFIX_BYTES, 0)]
        - hash_sums[starts]
    )
    ngrams = prefix_hashes << 8 * SUFFIX_BYTES
    for lookback in range(SUFFIX_BYTES):
        ngrams |= (np.roll(content, lookback) * (positions >= lookback)).astype(
            np.uint64
        ) << 8 * lookback
    return ngrams, offsets


class _NgramLevel:
    """Absolute-discounting probabilities for one n-gram order, with per-context backoff weights."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        contexts, context_ids = np.unique(ngrams >> 8, return_inverse=True)
        totals = np.bincount(context_ids, counts)
        self._grams = HashIndex(ngrams)
        self._contexts = HashIndex(contexts)
        self._own = np.append((counts - DISCOUNT) / totals[context_ids], 0)
        self._left_over = np.append(DISCOUNT * np.bincount(context_ids) / totals, 1)

    def interpolate(self, ngrams: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        """Return each n-gram's last-byte probability, interpolated with the next lower order."""
        backoff_weights = self._left_over[self._contexts.find(ngrams >> 8)]
        return self._own[self._grams.find(ngrams)] + backoff_weights * lower_probs


class SharedBackoff:
    """The lower-order models, built from distinct `suffixes` and their `continuation_counts`."""

    def __init__(self, suffixes: np.ndarray, continuation_counts: np.ndarray):
        self._orders: list[tuple[int, _NgramLevel]] = []
        for dropped_bytes in range(SUFFIX_BYTES):
            mask = SUFFIX_MASK >> 8 * dropped_bytes
            self._orders.insert(0, (mask, _NgramLevel(suffixes, continuation_counts)))
            suffixes, continuation_counts = np.unique(
                suffixes & (mask >> 8), return_counts=True
            )

    def probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte, given the rest of its suffix."""
        probs = np.full(len(ngrams), 1 / 256)
        for mask, level in self._orders:
            probs = level.interpolate(ngrams & mask, probs)
        return probs


class ClassModels:
    """The non-toxic and toxic class models. All two-row arrays use that class order.

    `counts` holds the per-class counts of the distinct `ngrams`, and `toxic` selects the toxic
    ones. `ngrams` must include every n-gram that shares a context with a toxic n-gram.
    """

    def __init__(
        self,
        backoff: SharedBackoff,
        ngrams: np.ndarray,
        counts: np.ndarray,
        toxic: np.ndarray,
    ):
        self._backoff = backoff
        self._pooled = _NgramLevel(ngrams, counts.sum(axis=0))
        toxic_ngrams = ngrams[toxic]
        lower_probs = backoff.probability(toxic_ngrams)
        class_probs = np.array(
            [
                _NgramLevel(ngrams, row).interpolate(toxic_ngrams, lower_probs)
                for row in counts
            ]
        )
        contexts, context_ids = np.unique(toxic_ngrams >> 8, return_inverse=True)
        remaining_mass = 1 - np.bincount(
            context_ids, self._pooled.interpolate(toxic_ngrams, lower_probs)
        )
        scale = np.array(
            [
                (1 - np.bincount(context_ids, row)) / remaining_mass
                for row in class_probs
            ]
        )
        self._marked = HashIndex(toxic_ngrams)
        self._contexts = HashIndex(contexts)
        self._own, self._scale = (
            np.hstack([rows, np.ones((2, 1))]) for rows in (class_probs, scale)
        )

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each n-gram's last byte under each class."""
        pooled_probs = self._pooled.interpolate(
            ngrams, self._backoff.probability(ngrams)
        )
        backoff_probs = self._scale[:, self._contexts.find(ngrams >> 8)] * pooled_probs
        toxic_indices = self._marked.find(ngrams)
        return np.log(
            np.where(toxic_indices >= 0, self._own[:, toxic_indices], backoff_probs)
        )
