"""Vectorised word splitting for batches of texts, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starloom.llm.support.arrays import from_binary, mix64, to_binary

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    Word i is `distinct[indices[i]]` and occupies bytes `starts[i]:ends[i]` of the concatenated texts.
    Text t contains words `bounds[t]:bounds[t + 1]`.
    """

    distinct: pa.Array
    indices: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_hashes = map(
            xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.indices]


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace. `texts` must not contain nulls."""
    data, text_bounds = from_binary(texts, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    bounds = np.zeros(2 * len(starts) + 1, np.int64)
    bounds[1::2], bounds[2::2] = starts, ends
    words = (
        to_binary(data, bounds)
        .take(np.arange(1, 2 * len(starts), 2))
        .dictionary_encode()
    )
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, text_bounds),
    )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` word hashes."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)
