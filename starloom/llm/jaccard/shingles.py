"""Word shingling and the Jaccard similarity threshold used to match documents."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.support.arrays import lengths_to_bounds, concat_ranges
from starloom.llm.support.words import split_words, window_hashes

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their `width`-word shingle sets is at least `percent` / 100."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance of a match, plus a margin so that rounding never excludes one."""
        return 1 - self.percent / 100 + _ROUNDING_MARGIN

    @property
    def certain_radius(self) -> float:
        """The Jaccard distance within which two sets are guaranteed to match despite rounding error."""
        return 1 - self.percent / 100 - _ROUNDING_MARGIN

    def links(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the similarity threshold, using exact integer arithmetic."""
        return 100 * intersection >= self.percent * union

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, along with the text bounds.

        A-Z are lower-cased. A text with fewer than `width` words has one shingle; a text with no words has none.
        """
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.bounds)
        padding = self.width - 1
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        counts = np.where(lengths > 0, np.maximum(lengths - padding, 1), 0)
        starts = words.bounds[:-1] + padding * np.arange(len(lengths))
        shingles = window_hashes(padded, self.width)[concat_ranges(starts, counts)]
        bounds = lengths_to_bounds(counts)
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[bounds] = True
        distinct_indices = np.flatnonzero(is_run_start)
        return shingles[distinct_indices[:-1]], np.searchsorted(
            distinct_indices, bounds
        )
