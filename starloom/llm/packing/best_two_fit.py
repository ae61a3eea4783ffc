"""Best-two-fit bin packing (Friesen and Langston, 1991), computed on a histogram of lengths.

Pieces of equal length are interchangeable, and a bin pattern is repeated while enough pieces remain. The running
time therefore depends on the capacity and not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A layout shared by `bins` bins, each holding `pieces[length]` pieces of each length."""

    pieces: Counter[int]
    bins: int


def best_two_fit(histogram: Mapping[int, int], capacity: int) -> Iterator[BinPattern]:
    """Pack `histogram[length]` pieces of each length from 1 to `capacity`.

    Each bin is filled greedily with the longest pieces that fit. If it holds more than one piece, the shortest is
    then replaced by the best-fitting pair of unpacked pieces, provided that leaves less free space.
    """
    available = np.zeros(capacity + 1, np.int64)
    available[list(histogram)] = list(histogram.values())
    while available.any():
        unpacked = available.copy()
        pieces, free_space = _fill_greedily(unpacked, capacity)
        shortest = min(pieces)
        if pieces.total() > 1 and (
            pair := _find_best_pair(
                unpacked, more_than=shortest, at_most=shortest + free_space
            )
        ):
            pieces = pieces - Counter([shortest]) + Counter(pair)
        num_bins = min(
            int(available[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            available[length] -= count * num_bins
        yield BinPattern(pieces, num_bins)


def _fill_greedily(available: np.ndarray, free_space: int) -> tuple[Counter[int], int]:
    """Remove the longest pieces that fit from `available` in place. Return them and the remaining free space."""
    pieces: Counter[int] = Counter()
    while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
        length = int(candidate_lengths[-1])
        pieces[length] = min(int(available[length]), free_space // length)
        available[length] -= pieces[length]
        free_space -= length * pieces[length]
    return pieces, free_space


def _find_best_pair(
    available: np.ndarray, more_than: int, at_most: int
) -> tuple[int, int] | None:
    """Return the pair of available lengths with the largest sum in range, or None if there is no such pair.

    Ties go to the most balanced pair, which saves short pieces for filling gaps.
    """
    for total in range(at_most, more_than, -1):
        shorter = np.flatnonzero(available[: total // 2 + 1])
        shorter = shorter[available[total - shorter] > (2 * shorter == total)]
        if len(shorter):
            return total - int(shorter[-1]), int(shorter[-1])
    return None
