"""An n-gram trie whose levels are Elias-Fano sequences.

See Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017). A level's nodes are
sorted by parent and then by word id. Its pointers, the position of each parent's first child, are already
monotonic. Its word ids are made monotonic by adding the preceding parent's last stored value, so a child is
found by a successor search for its id plus that base.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starloom.llm.ngram_model.elias_fano import EliasFano, PackedInts
from starloom.llm.support.arrays import (
    lengths_to_bounds,
    list_parent_indices,
    run_bounds,
)


class Prefixes(NamedTuple):
    """The sorted, distinct n-gram prefixes of one length, and the index of each n-gram's prefix."""

    parents: np.ndarray
    words: np.ndarray
    of_gram: np.ndarray


def build_prefix_levels(columns: Sequence[np.ndarray]) -> list[Prefixes]:
    """Return the distinct prefixes of each length for n-grams given as columns of word ids."""
    levels = []
    parents = np.zeros(len(columns[0]), np.int64)
    for words in columns:
        word_bits = int(words.max(initial=0)).bit_length()
        keys, parents = _unique_with_inverse((parents << word_bits) | words)
        levels.append(
            Prefixes(keys >> word_bits, keys & ((1 << word_bits) - 1), parents)
        )
    return levels


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `np.unique` with `return_inverse=True`, but faster when a key and its index fit in one 64-bit word."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    sorted_packed = np.sort((keys << index_bits) | np.arange(len(keys)))
    bounds = run_bounds(sorted_packed >> index_bits)
    inverse = np.empty_like(keys)
    inverse[sorted_packed & ((1 << index_bits) - 1)] = list_parent_indices(bounds)
    return sorted_packed[bounds[:-1]] >> index_bits, inverse


def encode_trie(
    levels: Sequence[Prefixes], values: Sequence[Sequence[np.ndarray]]
) -> np.ndarray:
    """Encode a trie and each level's integer value columns as a uint64 array. Word ids must be positive."""
    sections = [np.uint64([len(columns) for columns in values])]
    parent_count = 1
    for level, columns in zip(levels, values, strict=True):
        pointers = lengths_to_bounds(np.bincount(level.parents, minlength=parent_count))
        bases = lengths_to_bounds(np.append(0, level.words)[pointers[1:]])
        sections += [
            EliasFano.encode(pointers),
            EliasFano.encode(level.words + bases[level.parents]),
        ]
        for column in columns:
            min_value = column.min(initial=0)
            bit_width = int(column.max(initial=0) - min_value).bit_length()
            sections += [
                np.int64([min_value]).view(np.uint64),
                PackedInts.encode(column - min_value, bit_width),
            ]
        parent_count = len(level.words)
    return np.concatenate([np.uint64([len(sections), *map(len, sections)]), *sections])


class Level:
    """The nodes at one depth of a trie. Node -1 marks a missing n-gram."""

    def __init__(self, sections: Iterator[np.ndarray], num_columns: int):
        self._pointers = EliasFano(next(sections))
        self._words = EliasFano(next(sections))
        self._columns = [
            (int(next(sections).view(np.int64)[0]), PackedInts(next(sections)))
            for _ in range(num_columns)
        ]

    def children(self, parent_nodes: np.ndarray, prefixes: Prefixes) -> np.ndarray:
        """Look up the node of each prefix, given the nodes of the prefixes that are one word shorter."""
        clamped_parents = np.maximum(parent_nodes, 0)
        begin = self._pointers[clamped_parents]
        end = self._pointers[parent_nodes + 1]
        base = np.zeros_like(begin)
        base[begin > 0] = self._words[begin[begin > 0] - 1]
        node, is_match = self._words.successor(base[prefixes.parents] + prefixes.words)
        return np.where(
            is_match
            & (node >= begin[prefixes.parents])
            & (node < end[prefixes.parents]),
            node,
            -1,
        )

    def values(
        self, column_index: int, nodes: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        """Return each node's value in a column, or `default` for missing nodes."""
        min_value, packed = self._columns[column_index]
        return np.where(nodes >= 0, packed[np.maximum(nodes, 0)] + min_value, default)


class Trie:
    """A view over the uint64 array produced by `encode_trie`."""

    def __init__(self, words: np.ndarray):
        num_sections = int(words[0])
        sections = iter(
            np.split(
                words[1 + num_sections :],
                np.cumsum(words[1:num_sections].astype(np.int64)),
            )
        )
        self.levels = [
            Level(sections, int(num_columns)) for num_columns in next(sections)
        ]

    def find(self, query_levels: Sequence[Prefixes]) -> list[np.ndarray]:
        """Look up the nodes of the queried prefixes at each level."""
        nodes = [np.zeros(1, np.int64)]
        for level, prefixes in zip(self.levels, query_levels, strict=True):
            nodes.append(level.children(nodes[-1], prefixes))
        return nodes[1:]
