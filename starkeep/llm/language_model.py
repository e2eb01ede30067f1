"""Score texts with an n-gram model trained on the corpus itself, as a weighted backoff automaton.

All training n-grams are counted without pruning, so the model grows with the corpus and is never
broadcast or collected. Instead, texts are staged as blocks of token ids. Each block fetches the
corpus-wide counts of its own n-grams through `corpus_counts`, builds the reachable part of the
automaton, and scores its texts in a single pass.

Tokens and n-grams are identified across blocks by a 63-bit hash.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from starkeep.llm import corpus_counts
from starkeep.llm.arrays import hash_strings, segment_sums
from starkeep.llm.automaton import END, NgramAutomaton, NGrams
from starkeep.llm.columns import sanitized_text
from starkeep.llm.corpus_counts import TALLY_FLAG
from starkeep.llm.integers import compress, decompress
from starkeep.llm.tasks import Arrays, map_partitions, map_text_batches
from starkeep.llm.words import tokenize_whitespace
from starkeep.sources.scratch import stage

SMOOTHING = 30.0
SCORE_SCHEMA = (
    "trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame,
    train: Column,
    order: int = 2,
    smoothing: float = SMOOTHING,
    block_bytes: int = 8 << 20,
    shard_keys: int = 3_000_000,
) -> DataFrame:
    """Score every row of `docs` with a model trained on the rows where `train` is true.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token; a null
    or empty text has only the end token. Each output row has the `doc_id`, whether it was used for
    training (`trained`), its token count (`n_tokens`), its in-vocabulary token count (`n_known`),
    the total training token count (`train_tokens`), and its log10 probability under the unigram
    model (`base_score`) and under n-grams of up to `order` tokens (`score`). Higher `smoothing`
    gives more weight to shorter contexts.

    Duplicate rows are counted and scored separately, ids are only passed through, and other columns
    are ignored. With no training rows, every token maps to the unknown token and both scores are 0.
    `block_bytes` and `shard_keys` control block and shard sizes and do not affect the result.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order must be at least 1, and smoothing above 0")
    is_train = coalesce(train, lit(False)).alias("trained")
    texts = docs.select("doc_id", is_train, sanitized_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    block_schema = (
        f"doc_ids array<{id_type}>, trained array<boolean>, vocabulary binary, stream binary,"
        " tokens bigint, train_tokens bigint"
    )
    encoded = map_text_batches(texts, _encode_block, block_schema, block_bytes)
    blocks = stage(encoded.withColumn("block", monotonically_increasing_id()))
    num_tokens, num_train_tokens = (
        n or 0 for n in blocks.agg(F.sum("tokens"), F.sum("train_tokens")).first()
    )

    shards = max(-(-num_tokens * order // shard_keys), 1)
    build_requests = partial(_build_count_requests, order=order, shards=shards)
    requests = map_partitions(
        blocks.drop("doc_ids"), build_requests, corpus_counts.REQUEST_SCHEMA
    )
    responses = stage(corpus_counts.aggregate_requests(requests, shards))
    vocabulary_size = responses.agg(F.sum("tally")).first()[0] or 0

    def score_block(block_rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        block = _Block.of(_get_row(block_rows, 0), order)
        counts = corpus_counts.unpack_totals(block.keys, block_responses)
        automaton = NgramAutomaton(
            block.grams, counts, num_train_tokens, vocabulary_size, smoothing
        )
        scores = {
            "doc_id": block_rows["doc_ids"][0].values,
            "trained": block_rows["trained"][0].values,
            "n_tokens": np.diff(block.offsets),
            "n_known": segment_sums(counts[block.stream] > 0, block.offsets).astype(
                np.int64
            ),
            "train_tokens": np.full(len(block.offsets) - 1, num_train_tokens),
            "base_score": segment_sums(
                automaton.root_weights(block.stream), block.offsets
            ),
            "score": segment_sums(automaton.traverse(block.stream), block.offsets),
        }
        return pa.table(scores)

    cogrouped = blocks.groupBy("block").cogroup(
        responses.drop("tally").groupBy("block")
    )
    return cogrouped.applyInArrow(score_block, f"doc_id {id_type}, {SCORE_SCHEMA}")


@dataclass(frozen=True)
class _Block:
    """A decoded staged block: its token stream, text offsets, n-grams and their hash keys."""

    stream: np.ndarray
    offsets: np.ndarray
    grams: NGrams
    keys: np.ndarray

    @classmethod
    def of(cls, row: Mapping[str, pa.Scalar], order: int) -> "_Block":
        stream = decompress(row["stream"].as_py()).astype(np.int32)
        vocabulary = np.cumsum(decompress(row["vocabulary"].as_py()))
        offsets = np.append(0, np.flatnonzero(stream == END) + 1)
        train_mask = np.repeat(
            row["trained"].values.to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        ngrams = NGrams.of(stream, train_mask, len(vocabulary), order)
        keys = ngrams.hashes(vocabulary) & ~TALLY_FLAG
        keys[ngrams.levels[0]] |= TALLY_FLAG
        return cls(stream, offsets, ngrams, keys)


def _encode_block(batch: pa.RecordBatch) -> Arrays:
    """Encode a block as one row. Token ids are ordered by frequency, then hash, for compression."""
    words = tokenize_whitespace(pc.ascii_lower(batch["text"]))
    hashes = hash_strings(words.distinct)
    sort_order = np.lexsort((hashes, -np.bincount(words.ids, minlength=len(hashes))))
    token_ids = np.empty(len(sort_order), np.int32)
    token_ids[sort_order] = np.arange(1, len(sort_order) + 1)
    stream = np.insert(token_ids[words.ids], words.offsets[1:], END)
    vocabulary = np.append(np.uint64(0), hashes[sort_order])
    is_train = batch["trained"].to_numpy(zero_copy_only=False)
    return (
        pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        pa.ListArray.from_arrays([0, len(batch)], batch["trained"]),
        [compress(np.diff(vocabulary, prepend=np.uint64(0)))],
        [compress(stream)],
        [len(stream)],
        [int((words.counts + 1) @ is_train)],
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[Arrays]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            block = _Block.of(_get_row(batch, index), order)
            yield corpus_counts.build_requests(
                block_id, block.keys, block.grams.counts, shards
            )


def _get_row(table: pa.Table | pa.RecordBatch, index: int) -> dict[str, pa.Scalar]:
    return {name: table[name][index] for name in table.column_names}
