"""Byte-level BPE tokenization, implemented as a tree reduction.

Byte string encodings form a monoid: `join(encode(a), encode(b))` equals `encode(a + b)`. A string is encoded by
recursively splitting it in half and joining the results. Each join re-encodes only a window around the boundary.

The result is exact because a token sequence is the BPE encoding of its bytes if and only if the same holds for
every adjacent pair: the first merge to cross a token boundary in the sequence would also cross it in that
pair alone. Once re-encoding leaves a window's first and last tokens unchanged, every adjacent pair in the result
comes from one of three valid encodings (left, window or right), so no token outside the window can change.
"""

from array import array
from base64 import b64decode
from collections.abc import Callable
from functools import cache, cached_property
from heapq import heappop, heappush
from os import PathLike
from pathlib import Path
from sys import maxunicode

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from starloom.errors import ConfigurationError
from starloom.llm.support.arrays import from_binary
from starloom.llm.support.columns import null_to_empty, with_struct_fields
from starloom.llm.support.tasks import MemoCache, make_batch_udf

# GPT-2 style pre-tokenization pattern. Merges never cross pre-token boundaries.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches at positions that are pre-token boundaries regardless of the surrounding text.
_SAFE_SPLIT_PATTERN = regex.compile(r"(?<=\S)\s")

# Placeholder for the characters from `_find_newer_unicode_characters` during pre-tokenization.
_SYMBOL = "#"

_LEAF_BYTES = 4
_LEAF_CHARACTERS = 4096
_LEAF_TOKENS = 2048

Tokens = tuple[int, ...]


def encode(docs: DataFrame, ranks_file: str | PathLike) -> DataFrame:
    """Add `token_ids` by tokenizing `text` with a `.tiktoken` rank file, without special tokens.

    Null or empty text yields an empty array, and invalid UTF-8 is replaced with U+FFFD. Each row, including
    duplicates, is encoded independently and without truncation.
    """
    encode_udf = _make_codec_udf(
        docs.sparkSession, ranks_file, _encode_batch, "array<int>"
    )
    return docs.withColumn(
        "token_ids", encode_udf(F.make_valid_utf8(null_to_empty("text")))
    )


def decode(df: DataFrame, ranks_file: str | PathLike) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null yields empty bytes; unknown ids raise an error."""
    decode_udf = _make_codec_udf(df.sparkSession, ranks_file, _decode_batch, "binary")
    return df.withColumn("decoded", decode_udf(F.coalesce("token_ids", F.array())))


def round_trip(docs: DataFrame, ranks_file: str | PathLike) -> DataFrame:
    """Encode and decode in a single UDF, using one Python worker per task instead of two."""
    round_trip_udf = _make_codec_udf(
        docs.sparkSession,
        ranks_file,
        _encode_and_decode,
        "token_ids array<int>, decoded binary",
    )
    return with_struct_fields(
        docs, round_trip_udf(F.make_valid_utf8(null_to_empty("text")))
    )


class ByteBpeCodec:
    """Byte-level BPE encoder and decoder. Each token's id is also its merge rank."""

    def __init__(self, ranks_file: str | PathLike):
        entries = (
            line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
        )
        self._ranks = {b64decode(token): int(rank) for token, rank in entries}
        self._tokens = sorted(self._ranks, key=self._ranks.get)
        has_contiguous_ranks = [self._ranks[token] for token in self._tokens] == list(
            range(len(self._tokens))
        )
        if not has_contiguous_ranks or any(
            bytes([byte]) not in self._ranks for byte in range(256)
        ):
            raise ConfigurationError(
                f"{ranks_file} must rank its tokens from 0, and hold every single byte"
            )
        self._recent = _find_newer_unicode_characters()

    def encode_text(self, text: str) -> bytes:
        """Encode text as packed 32-bit token ids. Pre-tokens are encoded independently and concatenated."""
        if len(text) > _LEAF_CHARACTERS and (
            boundary := _SAFE_SPLIT_PATTERN.search(text, len(text) // 2)
        ):
            return self.encode_text(text[: boundary.start()]) + self.encode_text(
                text[boundary.start() :]
            )
        return b"".join(map(self._pre_tokens.__getitem__, self._split(text)))

    def encode_bytes(self, data: bytes) -> Tokens:
        """Return the token ids for a single pre-token."""
        if len(data) <= _LEAF_BYTES:
            return self._windows[data]
        middle = len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        lookbehind = lookahead = 1
        while True:
            window = self._windows[
                b"".join(
                    [
                        self._tokens[token]
                        for token in left[-lookbehind:] + right[:lookahead]
                    ]
                )
            ]
            left_stable = lookbehind >= len(left) or window[0] == left[-lookbehind]
            right_stable = lookahead >= len(right) or window[-1] == right[lookahead - 1]
            if left_stable and right_stable:
                return left[:-lookbehind] + window + right[lookahead:]
            lookbehind *= 1 if left_stable else 2
            lookahead *= 1 if right_stable else 2

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes."""
        if len(ids) <= _LEAF_TOKENS:
            return self._token_table.take(ids).buffers()[2].to_pybytes()
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by repeatedly merging the lowest-ranked pair, leftmost first on ties."""
        size = len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        merge_heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if (
                0 < boundary < size
                and (
                    rank := self._ranks.get(
                        data[start_by_end[boundary] : end_by_start[boundary]]
                    )
                )
                is not None
            ):
                heappush(
                    merge_heap,
                    (rank, start_by_end[boundary], boundary, end_by_start[boundary]),
                )

        for boundary in range(1, size):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, end = heappop(merge_heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(
            [self._ranks[data[start:end]] for start, end in end_by_start.items()]
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._recent.isdisjoint(text):
            return PRE_TOKEN_PATTERN.findall(text, concurrent=False)
        masked = "".join(
            [_SYMBOL if character in self._recent else character for character in text]
        )
        return [
            text[match.start() : match.end()]
            for match in PRE_TOKEN_PATTERN.finditer(masked)
        ]

    def _encode_pre_token(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        return array(
            "i",
            (self._ranks[data],) if data in self._ranks else self.encode_bytes(data),
        ).tobytes()

    @cached_property
    def _pre_tokens(self) -> MemoCache:
        return MemoCache(self._encode_pre_token, 96 << 20)

    @cached_property
    def _halves(self) -> MemoCache:
        return MemoCache(self.encode_bytes, 16 << 20)

    @cached_property
    def _windows(self) -> MemoCache:
        return MemoCache(self.merge, 24 << 20)

    @cached_property
    def _token_table(self) -> pa.Array:
        return pa.array(self._tokens, pa.binary())


@cache
def _find_newer_unicode_characters() -> frozenset[str]:
    """Return newer Unicode letters and digits that `regex` recognizes but tokenizer libraries treat as symbols."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(maxunicode + 1))))
    )
    return frozenset(
        normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alphanumerics)
    )


def _make_codec_udf(
    spark: SparkSession,
    ranks_file: str | PathLike,
    batch_fn: Callable[[ByteBpeCodec, pa.Array], pa.Array],
    result_type: str,
) -> Callable[[Column], Column]:
    codec = spark.sparkContext.broadcast(ByteBpeCodec(ranks_file))
    return make_batch_udf(
        spark, lambda values: batch_fn(codec.value, values), result_type
    )


def _encode_batch(codec: ByteBpeCodec, texts: pa.Array) -> pa.Array:
    ids, offsets = from_binary(
        pa.array(map(codec.encode_text, texts.to_pylist()), pa.binary()), np.int32
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode_batch(codec: ByteBpeCodec, id_lists: pa.Array) -> pa.Array:
    return pa.array(
        (codec.decode(ids.values.to_numpy()) for ids in id_lists), pa.binary()
    )


def _encode_and_decode(codec: ByteBpeCodec, texts: pa.Array) -> pa.Array:
    id_lists = _encode_batch(codec, texts)
    return pa.StructArray.from_arrays(
        [id_lists, _decode_batch(codec, id_lists)], ["token_ids", "decoded"]
    )
