"""Compressed integer sequences that support vectorized lookups without decompression.

Each is a view over 64-bit words, so it can be backed by a memory-mapped file.
See Vigna, "Quasi-succinct indices" (2013).
"""

import numpy as np

from starloom.llm.support.arrays import lengths_to_bounds, run_bounds

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)

# Entry 8 * byte + k is the position of that byte's k-th set bit.
_SET_BIT_POSITIONS = np.argsort(
    np.unpackbits(~np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class PackedInts:
    """Bit-packed, fixed-width non-negative integers. The first word holds the width and the rest hold the data."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._bytes = words[1:].view(np.uint8)
        # View a 64-bit word at every byte offset, so any value of up to 57 bits can be read from a single word.
        self._word_at = np.ndarray(
            len(self._bytes) - 7, np.int64, self._bytes, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the lowest `width` bits of each value into 64-bit words."""
        words = np.zeros(len(values) * width // 64 + 3, np.uint64)
        words[0] = width
        values = values.astype(np.uint64) & np.uint64((1 << width) - 1)
        bit_offset = np.arange(len(values)) * width
        word_index = (bit_offset >> 6) + 1
        shift = (bit_offset & 63).view(np.uint64)
        runs = run_bounds(word_index)
        first, last = runs[:-1], runs[1:] - 1
        words[word_index[first]] = np.bitwise_or.reduceat(values << shift, first)
        words[word_index[last] + 1] |= values[last] >> 1 >> (63 - shift[last])
        return words

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        bit_offset = positions * self.width
        return (self._word_at[bit_offset >> 3] >> (bit_offset & 7)) & (
            (1 << self.width) - 1
        )


class EliasFano:
    """An Elias-Fano encoded sequence of non-decreasing integers, using about 3 + log2(max / count) bits each.

    Low bits are bit-packed. The value at position i with high bits h sets bit h + i of a bit vector. The layout is
    the vector's length, the vector, a 32-bit count of the set bits before each of its words, and the low bits.
    """

    def __init__(self, words: np.ndarray):
        length = int(words[0])
        self._high = words[1 : 1 + length]
        self._ones_before = (
            words[1 + length : 1 + length * 3 // 2].view(np.uint32).astype(np.int64)
        )
        self._zeros_before = 64 * np.arange(length) - self._ones_before
        self._low = PackedInts(words[1 + length * 3 // 2 :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode non-decreasing values as 64-bit words."""
        max_value = int(values[-1]) if len(values) else 0
        low_width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        # Pad to an even number of words, leaving the last one empty.
        bits = np.zeros(
            (((max_value >> low_width) + len(values)) // 128 + 2) * 128, bool
        )
        bits[(values >> low_width) + np.arange(len(values))] = True
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones_before = (
            lengths_to_bounds(np.bitwise_count(high))[:-1]
            .astype(np.uint32)
            .view(np.uint64)
        )
        return np.concatenate(
            [
                np.uint64([len(high)]),
                high,
                ones_before,
                PackedInts.encode(values, low_width),
            ]
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_index = np.searchsorted(self._ones_before, positions, "right") - 1
        bit_offset = 64 * word_index + _select(
            self._high[word_index], positions - self._ones_before[word_index]
        )
        return ((bit_offset - positions) << self._low.width) | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and whether it is an exact match."""
        high = np.minimum(targets >> self._low.width, self._zeros_before[-1])
        low = targets & ((1 << self._low.width) - 1)
        start = np.where(high > 0, self._count_up_to(np.maximum(high - 1, 0)), 0)
        bucket_end = self._count_up_to(high)
        stop = bucket_end.copy()
        active = np.flatnonzero(start < bucket_end)
        while len(active):
            middle = (start[active] + stop[active]) >> 1
            is_below = self._low[middle] < low[active]
            start[active] = left = np.where(is_below, middle + 1, start[active])
            stop[active] = right = np.where(is_below, stop[active], middle)
            active = active[np.flatnonzero(left < right)]
        return start, (start < bucket_end) & (self._low[start] == low)

    def _count_up_to(self, high: np.ndarray) -> np.ndarray:
        """Count the values with high bits <= `high`, i.e. the set bits before the vector's `high`-th zero."""
        word_index = np.searchsorted(self._zeros_before, high, "right") - 1
        return (
            64 * word_index
            + _select(~self._high[word_index], high - self._zeros_before[word_index])
            - high
        )


def _select(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of each word's set bit with the given zero-based rank, counting all eight bytes in parallel."""
    ranks = ranks.view(np.uint64)
    prefix_sums = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
    )
    bit_offset = (
        np.bitwise_count(
            ((ranks * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - prefix_sums) & _BYTE_HIGH_BITS
        )
        << 3
    )
    rank_in_byte = ranks - ((prefix_sums << 8 >> bit_offset) & 255)
    return (
        bit_offset
        + _SET_BIT_POSITIONS[
            ((((words >> bit_offset) & 255) << 3) | rank_in_byte).view(np.int64)
        ]
    )
