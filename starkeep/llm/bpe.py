"""Byte-level byte-pair encoding (BPE) and decoding with a given merge rank table.

Texts are pre-tokenized into pieces, and each distinct piece in a batch is encoded once. Pieces are
bucketed by length into padded matrices, one piece per row. Each pass merges the leftmost
lowest-rank pair in every row, shrinks the matrix by one column, drops finished rows, and looks up
each row's two new pairs in a hash table.
"""

import base64
import os
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.llm.arrays import HashIndex, lengths_to_offsets, concat_ranges
from starkeep.llm.columns import sanitized_text
from starkeep.llm.pieces import split_pieces
from starkeep.llm.tasks import Arrays, with_computed_columns
from starkeep.llm.words import utf8_bytes

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Maximum piece length for each bucket, in bytes.
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
# Sentinel used both as the padding id and as the rank of a pair that cannot be merged.
NO_TOKEN = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id. All 256 bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = HashIndex(np.array(list(merges), np.uint64))
        self._merged = np.array([*merges.values(), NO_TOKEN], np.int32)

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, from `$TOKENIZER_DIR` by default."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as ranks_file:
            entries = (line.split() for line in ranks_file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or `NO_TOKEN` if it cannot be merged."""
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return self._merged[self._pairs.find(keys.ravel())].reshape(keys.shape)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, which is empty for null or empty text. Special tokens are not recognized."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        docs,
        sanitized_text(),
        lambda texts: [_encode(texts, broadcast_vocab.value)],
        "token_ids array<int>",
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_tokens`, the number of ids `encode` produces, without sending the ids to the JVM."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch_tokens(texts: pa.Array) -> Arrays:
        return [_encode(texts, broadcast_vocab.value).value_lengths()]

    return with_computed_columns(
        docs, sanitized_text(), count_batch_tokens, "n_tokens bigint"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the bytes for `token_ids`; null if the array is null or has an invalid id."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        col("token_ids"),
        lambda ids: [_decode(ids, broadcast_vocab.value)],
        "decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one Python worker, so callers can verify that encoding is lossless."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> Arrays:
        ids = _encode(texts, broadcast_vocab.value)
        return [ids, _decode(ids, broadcast_vocab.value)]

    return with_computed_columns(
        docs,
        sanitized_text(),
        encode_and_decode,
        "token_ids array<int>, decoded binary",
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    pieces, offsets = split_pieces(texts)
    dict_encoded = pieces.dictionary_encode()
    ids = _encode_pieces(dict_encoded.dictionary.cast(pa.binary()), vocabulary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary.tokens))
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    token_bytes = pa.ListArray.from_arrays(
        offsets, vocabulary.tokens.take(masked_ids), mask=ids.is_null()
    )
    return pc.binary_join(token_bytes, b"")


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each piece as token ids, skipping merges for pieces already in the vocabulary."""
    raw_bytes, offsets = utf8_bytes(pieces)
    byte_ids = vocabulary.byte_ids[raw_bytes]
    lengths = np.diff(offsets)
    exact_match_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    buckets = np.where(exact_match_ids < 0, np.searchsorted(BUCKET_WIDTHS, lengths), -1)
    rows = np.flatnonzero(exact_match_ids >= 0)
    encoded = [(rows, np.ones(len(rows), int), exact_match_ids[rows])]
    for bucket, width in enumerate(BUCKET_WIDTHS):
        rows = np.flatnonzero(buckets == bucket)
        matrix = np.full((len(rows), width + 1), NO_TOKEN, np.int32)
        data_mask = np.arange(width + 1) < lengths[rows, None]
        matrix[data_mask] = byte_ids[concat_ranges(offsets[rows], lengths[rows])]
        matrix = _merge_rows(matrix, vocabulary)
        encoded.append(
            (rows, (matrix != NO_TOKEN).sum(axis=1), matrix[matrix != NO_TOKEN])
        )
    for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
        ids = _merge_long_row(byte_ids[offsets[row] : offsets[row + 1]], vocabulary)
        encoded.append(([row], [len(ids)], ids))
    rows, counts, ids = map(np.concatenate, zip(*encoded))
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), ids).take(
        np.argsort(rows)
    )


def _merge_rows(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each row of a padded matrix until no mergeable pairs remain.

    The last column is always padding, so index -1 is a safe left neighbor for the first column.
    """
    result = np.full_like(ids, NO_TOKEN)
    ranks, has_next = np.full_like(ids, NO_TOKEN), ids[:, 1:] != NO_TOKEN
    ranks[:, :-1][has_next] = vocabulary.rank(
        ids[:, :-1][has_next], ids[:, 1:][has_next]
    )
    source_rows = np.arange(len(ids))
    while len(source_rows):
        width = ids.shape[1]
        positions = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(positions)), positions]
        active = merged_ids != NO_TOKEN
        result[source_rows[~active], :width] = ids[~active]
        keep_mask = active[:, None] & (np.arange(width) != positions[:, None] + 1)
        source_rows, positions, merged_ids = (
            source_rows[active],
            positions[active],
            merged_ids[active],
        )
        ids, ranks = (
            matrix[keep_mask].reshape(len(positions), width - 1)
            for matrix in (ids, ranks)
        )
        rows = np.arange(len(positions))
        ids[rows, positions] = merged_ids
        ranks[rows, positions] = vocabulary.rank(merged_ids, ids[rows, positions + 1])
        ranks[rows, positions - 1] = vocabulary.rank(
            ids[rows, positions - 1], merged_ids
        )
    return result


def _merge_long_row(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to a piece that is too long for any bucket.

    One merge per pass would take quadratic time, so each pass merges the lowest-rank pairs from
    left to right. To match sequential merging, a pass stops after the first merge that creates
    a pair with an even lower rank.
    """
    ids = np.append(ids, np.int32(NO_TOKEN))
    ranks = vocabulary.rank(ids, np.roll(ids, -1))
    while (min_rank := ranks.min()) != NO_TOKEN:
        positions = np.flatnonzero(ranks == min_rank)
        run_starts = np.maximum.accumulate(
            np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
        )
        positions = positions[(positions - run_starts) % 2 == 0]
        merged_ids = np.full(len(positions), min_rank)
        left_ids = np.where(
            np.diff(positions, prepend=-3) == 2, merged_ids, ids[positions - 1]
        )
        new_ranks = np.minimum(
            vocabulary.rank(left_ids, merged_ids),
            vocabulary.rank(merged_ids, ids[positions + 2]),
        )
        if (new_ranks < min_rank).any():
            positions = positions[: np.argmax(new_ranks < min_rank) + 1]
        ids[positions] = min_rank
        ids = np.delete(ids, positions + 1)
        ranks = np.delete(ranks, positions + 1)
        positions -= np.arange(len(positions))
        changed = np.concatenate([positions - 1, positions])
        ranks[changed] = vocabulary.rank(ids[changed], ids[changed + 1])
    return ids[:-1]
