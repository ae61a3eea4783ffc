"""SentencePiece token counting that skips BPE merges for single-token words.

The vocabulary is checked before any text is read: first to verify that no piece crosses a word boundary, so
words can be counted independently, then to find the pieces that encode as exactly one token on their own.
Words matching such a piece count as one token. Only the remaining words are encoded, once per distinct word.
"""

import re
from functools import cached_property
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starloom.errors import ConfigurationError
from starloom.llm.support.arrays import from_binary, list_sums, to_binary
from starloom.llm.support.columns import null_to_empty
from starloom.llm.support.tasks import MemoCache, make_batch_udf

# SentencePiece's whitespace marker.
_SPACE = "▁"

# Appending this protobuf fragment to a model overrides its normaliser (field 3): no character map (2), no leading
# space (3), no trimming (4). The resulting model only applies merges, as required for already normalised substrings.
_WITHOUT_NORMALISER = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"


def count_tokens(docs: DataFrame, model_file: str | PathLike) -> DataFrame:
    """Add `n_tokens`, the text's SentencePiece token count, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens. Every row, including duplicates, is counted independently and without
    truncation. The model is read on the driver and broadcast to the executors.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter(Path(model_file).read_bytes()))
    count_udf = make_batch_udf(
        spark, lambda texts: pa.array(counter.value.count(texts)), "long"
    )
    return docs.withColumn("n_tokens", count_udf(null_to_empty("text")))


class TokenCounter:
    """A SentencePiece token counter. `whole_tokens` lists the pieces verified to encode as a single token."""

    def __init__(self, model: bytes):
        self._normaliser = SentencePieceProcessor(model_proto=model)
        self._merger = SentencePieceProcessor(model_proto=model + _WITHOUT_NORMALISER)
        pieces = [
            self._merger.id_to_piece(piece_id)
            for piece_id in range(self._merger.get_piece_size())
        ]
        if multiword_pieces := [
            piece for piece in pieces if re.search(f"[^{_SPACE}]{_SPACE}", piece)
        ]:
            raise ConfigurationError(
                f"words cannot be counted one by one: the piece {multiword_pieces[0]!r} spans two"
            )
        self.whole_tokens = [
            piece
            for piece_id, piece in enumerate(pieces)
            if self._merger.encode(piece) == [piece_id]
        ]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        normalised = map(
            self._normaliser.normalize, texts.cast(pa.large_binary()).to_pylist()
        )
        words, bounds = _words(pa.array(normalised, pa.binary()))
        counts = np.ones(len(words.dictionary), np.int64)
        to_encode = pc.indices_nonzero(
            pc.invert(pc.is_in(words.dictionary, self._whole_token_set))
        ).to_numpy()
        counts[to_encode] = list(
            map(
                self._merged.__getitem__,
                words.dictionary.take(to_encode).to_numpy(zero_copy_only=False),
            )
        )
        return list_sums(counts[words.indices.to_numpy()], bounds)

    @cached_property
    def _whole_token_set(self) -> pa.Array:
        return pa.array(self.whole_tokens, pa.binary())

    @cached_property
    def _merged(self) -> MemoCache:
        return MemoCache(lambda word: len(self._merger.encode(word)))


def _words(normalised: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each run of whitespace markers. Return the words and the bounds of each text's words."""
    data, text_bounds = from_binary(normalised, np.uint8)
    first_byte, second_byte, third_byte = _SPACE.encode()
    is_space = np.zeros(len(data) + 1, bool)
    is_space[:-3] = (
        (data[:-2] == first_byte)
        & (data[1:-1] == second_byte)
        & (data[2:] == third_byte)
    )
    is_boundary = is_space.copy()
    is_boundary[3:] &= ~is_space[:-3]
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    return to_binary(data, word_bounds).dictionary_encode(), np.searchsorted(
        word_bounds, text_bounds
    )
