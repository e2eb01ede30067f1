"""Generate join keys such that any two 64-bit fingerprints within Hamming distance 3 share one.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its
4,096 codewords, the word's *nearest* codeword. Decoding a word and its 23 one-bit neighbours gives
at most six *nearby* codewords. For words at distance 1, each word's nearby codewords include the
other's nearest codeword. Words at distance 2 share the nearest codeword of the word between them.

A fingerprint is split into three segments. Three differing bits fall into one of two cases:

- One segment is identical and the next one, cyclically, differs in at most two bits. The former's
  bits combined with a nearby codeword of the latter then form a shared key.
- Each segment differs in exactly one bit, so the first segments differ in parity. The even
  fingerprint combines the nearby codewords of two segments with the nearest codeword of the third.
  The odd one combines two nearest codewords with the nearby codewords of the third. One of these
  triples is shared.

This yields about 33 keys of 33 to 36 bits per fingerprint.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 3
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
NUM_NEARBY_CODEWORDS = 6
# The bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return six codeword indices per 23-bit word, nearest first, padded with repeats if needed."""
    check_bits, corrections = _build_lookup_tables()
    index = words >> CHECK_BITS
    syndrome = check_bits[index] ^ (words & ((1 << CHECK_BITS) - 1))
    return index[:, None] ^ corrections[syndrome]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each signed 64-bit fingerprint's distinct join keys, and each key's fingerprint."""
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in SEGMENTS
    ]
    nearby = [
        nearby_codewords(segment << (WORD_BITS - width))
        for segment, (_, width) in zip(segments, SEGMENTS)
    ]
    key_families = [
        _extend_prefixes(segments[i][:, None], nearby[(i + 1) % 3]) for i in range(3)
    ]
    even_parity = (np.bitwise_count(segments[0]) % 2 == 0)[:, None]
    first, second, third = (
        np.where(use_nearby, indices, indices[:, :1])
        for use_nearby, indices in zip((even_parity, even_parity, ~even_parity), nearby)
    )
    key_families.append(_extend_prefixes(_extend_prefixes(first, second), third))
    keys = np.hstack(
        [family << 2 | family_id for family_id, family in enumerate(key_families)]
    )
    keys.sort(axis=1)
    distinct_mask = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[distinct_mask], np.repeat(fingerprints, distinct_mask.sum(axis=1))


def _extend_prefixes(prefixes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Concatenate the bits of every prefix with those of every codeword index in the same row."""
    keys = prefixes[:, :, None] << INDEX_BITS | indices[:, None, :]
    return keys.reshape(len(keys), prefixes.shape[1] * indices.shape[1])


def _syndrome(word: int) -> int:
    while word >> CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the check bits per index, and the index XOR masks to nearby codewords per syndrome."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = (sum(flips) for weight in range(4) for flips in combinations(bits, weight))
    error_by_syndrome = {_syndrome(error): error for error in errors}
    neighbours = [(flip, _syndrome(flip)) for flip in (0, *bits)]
    corrections = np.zeros((1 << CHECK_BITS, NUM_NEARBY_CODEWORDS), np.int64)
    for syndrome in error_by_syndrome:
        masks = (
            (flip ^ error_by_syndrome[syndrome ^ flip_syndrome]) >> CHECK_BITS
            for flip, flip_syndrome in neighbours
        )
        corrections[syndrome] = list(dict.fromkeys(masks))
    check_bits = [_syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)]
    return np.array(check_bits), corrections
