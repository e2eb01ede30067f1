"""Compact encodings of non-negative integer arrays, for staging and shuffling."""

import numpy as np
import pyarrow as pa
import zstandard

from starkeep.llm.arrays import lengths_to_offsets
from starkeep.llm.words import to_binary_array, utf8_bytes

# The smallest values that need 2, 3, ... varint bytes, at seven data bits per byte.
VARINT_THRESHOLDS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


def compress(values: np.ndarray) -> bytes:
    """Compress one long array with Zstandard, splitting it into byte planes for a better ratio."""
    width = max(-(-int(values.max(initial=0)).bit_length() // 8), 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    # Flush a block after each plane so that it is entropy-coded with its own statistics.
    blocks = (
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join([bytes([width]), *blocks, compressor.flush()])


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of `compress` into unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def encode_varint_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each list of a ragged array, with the high bit marking a value's last byte.

    Encoding is vectorized across all lists, so short lists are as efficient as long ones.
    """
    values = values.astype(np.uint64)
    starts = lengths_to_offsets(
        np.searchsorted(VARINT_THRESHOLDS, values, side="right") + 1
    )
    buffer = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        buffer[positions] = values & 0x7F
        has_more = values > 0x7F
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffer[starts[1:] - 1] |= 0x80
    return to_binary_array(buffer, starts[offsets]).cast(pa.binary())


def decode_varint_lists(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varint_lists` into unsigned 64-bit values and list offsets."""
    buffer, offsets = utf8_bytes(encoded.combine_chunks())
    ends = np.flatnonzero(buffer > 0x7F)
    lengths = np.diff(ends, prepend=-1).astype(np.uint8)
    values = (buffer[ends] & 0x7F).astype(np.uint64)
    for lookback in range(1, lengths.max(initial=0)):
        np.copyto(
            values, values << 7 | buffer[ends - lookback], where=lengths > lookback
        )
    return values, np.searchsorted(ends, offsets)
