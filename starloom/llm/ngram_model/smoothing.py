"""Compute the smoothed probabilities stored in a model shard and use them to score tokens.

Each order has the next lower one as its Dirichlet prior (MacKay and Peto, 1995). For a word w after u and v:

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + a(v) P(w)) / (c(v) + a(v))
    P(w | u v) = (c(u v w) / b + P(w | v)) * b / (c(u v) + b)

A shard holds all n-grams that end in its assigned pairs (v, w). The last factor above, the back-off weight of
(u, v), is the only non-local term: it is stored in the previous token's shard. Each token's score therefore
includes the back-off weight of the next token's context (Heafield et al., 2012). This lets a single shard score
a token, while a text's scores still sum to its log probability.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starloom.llm.ngram_model.corpus import UNKNOWN_ID
from starloom.llm.ngram_model.trie import Trie, encode_trie, build_prefix_levels
from starloom.llm.support.arrays import lengths_to_bounds

# Base-10 logarithms are stored as integer multiples of this step, so sums don't depend on summation order.
QUANTUM = 1 / 128


@dataclass(frozen=True)
class Priors:
    """Pseudo-counts that weight the lower order: a(v) is `bigram * c(v) ** growth`, and b is `trigram`.

    a(v) grows at the same rate as the number of distinct words that follow v.
    """

    bigram: float = 20.0
    growth: float = 0.7
    trigram: float = 200.0


@dataclass(frozen=True)
class Smoothing:
    """The priors and run-length encoded unigram counts: `words[i]` consecutive ids have the count `counts[i]`.

    N tokens have fewer than sqrt(2N) distinct counts, so this is small enough to broadcast to every task.
    """

    counts: list[int]
    words: list[int]
    end_id: int
    priors: Priors

    @cached_property
    def tokens(self) -> int:
        """N, the number of training tokens."""
        return int(np.dot(self.counts, self.words))

    @cached_property
    def _last_ids(self) -> np.ndarray:
        return lengths_to_bounds(np.int64(self.words))

    @cached_property
    def _counts(self) -> np.ndarray:
        return np.int64([0, *self.counts])

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram count c(w) of each word id."""
        return self._counts[np.searchsorted(self._last_ids, word_ids)]

    def unigram(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability P(w) of each word id."""
        return (self.count(word_ids) + 1) / (self.tokens + self._last_ids[-1] + 1)

    def trigrams(self, tokens: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Return the columns v, w, u for every token w. Each text's initial context is two end tokens."""
        previous = np.roll(tokens, 1)
        second_previous = np.roll(previous, 1)
        second_previous[bounds[:-1]] = self.end_id
        return [previous, tokens, second_previous]

    def build_shard(self, trigrams: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """Build an encoded trie with the levels v, w and u from trigrams and their counts."""
        levels = contexts, pairs, triples = build_prefix_levels(trigrams)
        count, prior = (
            column[pairs.parents] for column in self._count_and_prior(contexts.words)
        )
        pair_counts = np.bincount(pairs.of_gram, counts)
        bigram_probs = (pair_counts + prior * self.unigram(pairs.words)) / (
            count + prior
        )
        # No token precedes the start of a text, so its back-off weight is applied to the end token instead.
        context_counts = np.where(
            pairs.words == self.end_id, self.count(pairs.words), pair_counts
        )
        back_off = self.priors.trigram / (context_counts + self.priors.trigram)
        trigram_weights = (
            np.bincount(triples.of_gram, counts) / self.priors.trigram
            + bigram_probs[triples.parents]
        )
        return encode_trie(
            levels,
            [
                [],
                [_quantise(bigram_probs), _quantise(back_off)],
                [_quantise(trigram_weights)],
            ],
        )

    def score(self, shard: Trie, trigrams: list[np.ndarray]) -> np.ndarray:
        """Return each trigram's contribution to its text's log probability, in units of `QUANTUM`."""
        query_levels = contexts, pairs, triples = build_prefix_levels(trigrams)
        _, pair_nodes, triple_nodes = shard.find(query_levels)
        count, prior = self._count_and_prior(contexts.words)
        unseen_scores = _quantise(
            (prior / (count + prior))[pairs.parents] * self.unigram(pairs.words)
        )
        start_back_off = _quantise(
            self.priors.trigram
            / (self.count(np.int64([self.end_id])) + self.priors.trigram)
        )
        bigram_scores = shard.levels[1].values(0, pair_nodes, default=unseen_scores)
        back_off = shard.levels[1].values(
            1, pair_nodes, default=start_back_off * (pairs.words == self.end_id)
        )
        trigram_scores = shard.levels[2].values(
            0, triple_nodes, default=bigram_scores[triples.parents]
        )
        return (trigram_scores + back_off[triples.parents])[triples.of_gram]

    def _count_and_prior(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = self.count(word_ids)
        return (
            count,
            self.priors.bigram
            * np.where(word_ids == UNKNOWN_ID, 1, count) ** self.priors.growth,
        )


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / QUANTUM).astype(np.int64)
