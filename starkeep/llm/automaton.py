"""A smoothed n-gram language model, represented as a weighted automaton with failure arcs.

Each state is a token history. Each observed n-gram is an arc from its history, labeled with its
last token and weighted by its log probability. When a state has no arc for a token, it backs off
along its failure arc, which drops the oldest token and is weighted by the probability mass
reserved by smoothing. The root (the empty history) has an arc for every token, even unknown ones.

Texts are concatenated into one stream. Each ends with `END`, whose arcs lead to the start state.
"""

from dataclasses import dataclass

import numpy as np

from starkeep.llm.arrays import HashIndex, hash_pairs

END = 0
# Additive smoothing applied to every token and to the single out-of-vocabulary class.
PSEUDO_COUNT = 0.1
# The stream is split into chunks (lanes) of this many tokens, which are processed in lockstep.
LANE_TOKENS = 128


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams in a stream, with ids ordered by length; unigram ids equal token ids.

    `history` and `suffix` hold the id of each n-gram without its last and first token respectively;
    the root's id is one past the last n-gram's. `levels[n - 1]` selects the n-grams of length `n`.
    `counts` holds the number of times each n-gram ends at a counted position in the stream.
    """

    token: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    counts: np.ndarray
    levels: list[slice]

    @classmethod
    def of(
        cls, stream: np.ndarray, count_mask: np.ndarray, vocab_size: int, order: int
    ) -> "NGrams":
        """Extract n-grams up to length `order`; a text's history starts at the preceding `END`."""
        unigrams = np.arange(vocab_size, dtype=np.int32)
        root = np.full(vocab_size, -1, np.int32)
        parts = [
            (
                unigrams,
                root,
                root,
                np.bincount(stream[count_mask], minlength=vocab_size),
            )
        ]
        levels, ngram_ids = [slice(0, vocab_size)], stream
        for length in range(2, order + 1):
            history_ids = np.roll(
                ngram_ids if length == 2 else np.where(stream == END, -1, ngram_ids), 1
            )
            valid = history_ids >= 0
            keys, inverse = np.unique(
                _transition_keys(history_ids[valid], stream[valid]), return_inverse=True
            )
            suffix = np.empty(len(keys), np.int32)
            suffix[inverse] = ngram_ids[valid]
            counts = np.bincount(inverse[count_mask[valid]], minlength=len(keys))
            parts.append(
                (keys.astype(np.int32), (keys >> 32).astype(np.int32), suffix, counts)
            )
            levels.append(slice(levels[-1].stop, levels[-1].stop + len(keys)))
            ngram_ids = np.full(len(stream), -1, np.int32)
            ngram_ids[valid] = inverse + levels[-1].start
        token, history, suffix, counts = map(np.concatenate, zip(*parts))
        history[:vocab_size] = suffix[:vocab_size] = len(token)
        return cls(token, history, suffix, counts, levels)

    def hashes(self, token_hashes: np.ndarray) -> np.ndarray:
        """Hash each n-gram independently of the stream's token id assignment."""
        hashes = token_hashes[self.token]
        for level in self.levels[1:]:
            hashes[level] = hash_pairs(hashes[self.history[level]], hashes[level])
        return hashes


class NgramAutomaton:
    """The subset of the corpus automaton reachable by a stream with the given `ngrams`.

    `counts` covers the whole corpus, which has `total_tokens` tokens and `distinct` unique ones.
    A history seen c times reserves `smoothing * sqrt(c)` extra counts for backoff, distributed
    according to the next lower order. The square root models vocabulary growth with text length
    (Heaps' law). Each state's distribution sums to one.
    """

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        total_tokens: int,
        distinct: int,
        smoothing: float,
    ):
        root = len(counts)
        unigrams = ngrams.levels[0]
        highest_order = ngrams.levels[-1]
        backoff_mass = smoothing * np.sqrt(np.maximum(counts[: highest_order.start], 1))
        total_mass = counts[: highest_order.start] + backoff_mass
        probability = (counts + PSEUDO_COUNT) / (
            total_tokens + PSEUDO_COUNT * (distinct + 1)
        )
        for level in ngrams.levels[1:]:
            history = ngrams.history[level]
            backoff_counts = backoff_mass[history] * probability[ngrams.suffix[level]]
            probability[level] = (counts[level] + backoff_counts) / total_mass[history]

        target = np.arange(root, dtype=np.int32)
        target[highest_order] = ngrams.suffix[highest_order]
        target[counts == 0] = root
        target[ngrams.token == END] = target[END]
        is_arc = counts > 0
        is_arc[unigrams] = True
        self._arcs = HashIndex(
            _transition_keys(ngrams.history[is_arc], ngrams.token[is_arc])
        )
        self._target = target[is_arc]
        self._weight = np.log10(probability[is_arc])
        self._failure = ngrams.suffix
        self._failure_weight = np.log10(backoff_mass / total_mass)
        self._root = root
        self._memory = len(ngrams.levels) - 1

    def root_weights(self, stream: np.ndarray) -> np.ndarray:
        """Return the unigram log10 probability of each token."""
        return self._weight[stream]

    def traverse(self, stream: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last few tokens, so each lane is initialized from the tokens
        just before it. One very long text therefore takes no more steps than many short ones.
        """
        lane_starts = np.arange(0, len(stream), LANE_TOKENS)
        padded = np.pad(stream, (self._memory, LANE_TOKENS), constant_values=END)
        state = np.full(len(lane_starts), self._root)
        weights = np.zeros((self._memory + LANE_TOKENS, len(lane_starts)))
        for step, weight in enumerate(weights):
            token = padded[lane_starts + step]
            arc = self._arcs.find(_transition_keys(state, token))
            unmatched = np.flatnonzero(arc < 0)
            while len(unmatched):
                weight[unmatched] += self._failure_weight[state[unmatched]]
                state[unmatched] = self._failure[state[unmatched]]
                arc[unmatched] = self._arcs.find(
                    _transition_keys(state[unmatched], token[unmatched])
                )
                unmatched = unmatched[arc[unmatched] < 0]
            weight += self._weight[arc]
            state = self._target[arc]
        return weights[self._memory :].T.ravel()[: len(stream)]


def _transition_keys(state: np.ndarray, token: np.ndarray) -> np.ndarray:
    return state.astype(np.uint64) << 32 | token.astype(np.uint64)
