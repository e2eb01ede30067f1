"""Dictionary-encoded tokenization, so each distinct word is processed once per chunk."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starkeep.llm.arrays import lengths_to_offsets, segment_sums

SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Tokenized texts, where text `i` has the words `distinct[ids[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, token_lists: pa.ListArray) -> "Words":
        """Dictionary-encode lists of tokens, dropping empty strings."""
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, indexed by word id, over the words of each text."""
        return segment_sums(word_values[self.ids], self.offsets)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return Words.of_lists(pc.ascii_split_whitespace(texts))


def tokenize_letters(texts: pa.Array) -> Words:
    """Split texts into lowercase tokens of Unicode letters and combining marks."""
    codepoints, offsets = code_points(texts)
    normalized = _case_fold_table()[codepoints].tobytes().decode("utf-32-le")
    bounds = offsets.tolist()
    return tokenize_whitespace(
        pa.array(
            [normalized[start:end] for start, end in zip(bounds, bounds[1:])],
            pa.string(),
        )
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, as a ragged array with offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets; the inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of non-null strings as a ragged array with offsets."""
    utf32 = str(utf8_bytes(strings)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def add_boundary_markers(words: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Wrap each word in `prefix` and `suffix`."""
    return pc.binary_join_element_wise(prefix, words.cast(pa.string()), suffix, "")


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase and all else to a space."""
    folded = (
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else SPACE
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(folded, np.uint32)
