"""Tests for Elias-Fano sequences and the trie, using sorted lists and dictionaries as references."""

from bisect import bisect_left

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.ngram_model.elias_fano import EliasFano
from starloom.llm.ngram_model.trie import Trie, encode_trie, build_prefix_levels

VALUES = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=300)
IDS = st.integers(1, 4) | st.integers(1, 2**36)


@given(VALUES.map(sorted), VALUES)
def test_elias_fano_access_and_successor_match_sorted_list(values, extra_targets):
    sequence = EliasFano(EliasFano.encode(np.int64(values)))
    targets = values + extra_targets
    positions, is_match = sequence.successor(np.int64(targets))
    assert sequence[np.arange(len(values))].tolist() == values
    assert positions.tolist() == [bisect_left(values, target) for target in targets]
    assert is_match.tolist() == [target in values for target in targets]


def test_elias_fano_bits_per_value_stay_close_to_gap_bit_width():
    values = np.sort(np.random.default_rng(5).integers(0, 100_000 * 2**10, 100_000))
    words = EliasFano.encode(values)
    assert 64 * len(words) / len(values) < 14
    assert (EliasFano(words)[np.arange(len(values))] == values).all()


@given(
    st.dictionaries(st.tuples(IDS, IDS, IDS), st.integers(-999, 999)),
    st.lists(st.tuples(*[IDS | st.just(0)] * 3)),
)
def test_trie_lookup_returns_stored_value_or_default(stored, extra_ngrams):
    levels = build_prefix_levels(np.int64(sorted(stored)).reshape(-1, 3).T)
    trie = Trie(
        encode_trie(
            levels, [[], [], [np.int64([stored[ngram] for ngram in sorted(stored)])]]
        )
    )
    query_levels = build_prefix_levels(
        np.int64([*stored, *extra_ngrams]).reshape(-1, 3).T
    )
    actual = trie.levels[2].values(0, trie.find(query_levels)[2], default=1000)[
        query_levels[2].of_gram
    ]
    assert actual.tolist() == [
        stored.get(ngram, 1000) for ngram in [*stored, *extra_ngrams]
    ]
