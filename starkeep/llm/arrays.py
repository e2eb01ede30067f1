"""NumPy utilities: ragged arrays, 64-bit hashing and a vectorized hash table."""

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 constants (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array as float64; empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    return _mix(_mix(first + GOLDEN_RATIO_64) ^ second)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class HashIndex:
    """An open-addressing hash table over distinct uint64 keys, with vectorized lookups.

    Missing keys return -1, so lookup results can directly index a value array that has a
    default appended.
    """

    def __init__(self, keys: np.ndarray):
        bits = max(len(keys), 1).bit_length() + 1
        self._shift = 64 - bits
        self._last = (1 << bits) - 1
        self._keys = np.append(keys, np.uint64(0))
        self._slots = np.full(1 << bits, -1, np.int32)
        pending = np.arange(len(keys), dtype=np.int32)
        slot = self._home(keys)
        while len(pending):
            is_free = self._slots[slot] < 0
            self._slots[slot[is_free]] = pending[is_free]
            collided = self._slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) & self._last

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is missing."""
        slot = self._home(keys)
        indices = self._slots[slot]
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        slot = slot[pending]
        while len(pending):
            slot = (slot + 1) & self._last
            indices[pending] = entry = self._slots[slot]
            collided = (entry >= 0) & (self._keys[entry] != keys[pending])
            pending, slot = pending[collided], slot[collided]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> self._shift).view(np.int64)
