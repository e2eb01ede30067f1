"""Vectorized pre-tokenization with the byte-level BPE split pattern.

The pattern splits text into runs of letters, numbers or other non-whitespace characters (each
with an optional leading space), English contractions and the remaining whitespace. Match
boundaries depend only on neighbouring characters, so no sequential scan is needed.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starkeep.llm.words import SPACE, to_binary_array, code_points, utf8_bytes

# The split pattern the BPE rank files were built for, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
OTHER, LETTER, NUMBER, WHITE = range(4)
# Control characters that Arrow treats as whitespace but the pattern does not.
SEPARATORS = slice(0x1C, 0x20)


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the `SPLIT_PATTERN` matches in non-null texts as bytes, with per-text offsets."""
    codepoints, offsets = code_points(texts)
    char_classes = _character_class_table()[codepoints]
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[offsets] = True
    start_mask = is_text_boundary.copy()
    start_mask[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_whitespace = np.flatnonzero(
        (char_classes == WHITE) & start_mask[1:] & ~is_text_boundary[1:]
    )
    start_mask[last_whitespace] = True
    start_mask[last_whitespace + 1] = codepoints[last_whitespace] != SPACE

    apostrophes = np.flatnonzero((codepoints == ord("'")) & start_mask[:-1])
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for step, character in enumerate(contraction[1:], 1):
            positions = positions[~is_text_boundary[positions + step]]
            positions = positions[codepoints[positions + step] == ord(character)]
        start_mask[positions + 1], start_mask[positions + len(contraction)] = (
            False,
            True,
        )

    content, byte_offsets = utf8_bytes(texts)
    byte_start_mask = np.zeros(len(content) + 1, bool)
    byte_start_mask[_utf8_start_mask(content)] = start_mask
    piece_offsets = np.flatnonzero(byte_start_mask)
    return to_binary_array(content, piece_offsets), np.searchsorted(
        piece_offsets, byte_offsets
    )


def _utf8_start_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character, plus a trailing True sentinel."""
    return np.append(content & 0xC0 != 0x80, True)


@cache
def _character_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    content = np.frombuffer(all_chars.encode(), np.uint8)
    characters = to_binary_array(
        content, np.flatnonzero(_utf8_start_mask(content))
    ).cast(pa.large_string())
    char_classes = np.full(len(characters), OTHER, np.uint8)
    predicates = {
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
        WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        char_classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    char_classes[SEPARATORS] = OTHER
    return char_classes
