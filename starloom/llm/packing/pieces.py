"""Tokenise documents and split long ones into pieces that fit in a sequence."""

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.errors import ConfigurationError
from starloom.llm.support.arrays import (
    lengths_to_bounds,
    from_binary,
    list_parent_indices,
    to_binary,
)
from starloom.llm.support.columns import null_to_empty
from starloom.llm.support.tasks import BATCH_BYTES, BatchMemoCache, map_batches
from starloom.llm.support.words import split_words

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Large enough to amortise the tokenizer's call overhead, and small enough to stay in the CPU cache.
_WORDS_PER_CALL = 128


def split_into_pieces(
    docs_df: DataFrame, tokenizer_file: str | os.PathLike, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (from 0), `start` (token offset), `length` and `ids`.

    Each document is encoded without special tokens and terminated with `end_id`. Only documents longer than
    `capacity` ids are split, into full pieces and a remainder. `ids` holds little-endian 32-bit integers. A null
    or empty text encodes to just `end_id`, and duplicate rows produce duplicate pieces. The tokenizer must
    discard whitespace.
    """
    encoder_bc = docs_df.sparkSession.sparkContext.broadcast(
        WordEncoder(tokenizer_file)
    )

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = encoder_bc.value.encode(batch["text"])
        doc_lengths = np.diff(bounds) + 1
        piece_bounds = lengths_to_bounds(-(-doc_lengths // capacity))
        row_indices = list_parent_indices(piece_bounds)
        piece_indices = np.arange(len(row_indices)) - piece_bounds[row_indices]
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        columns = {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": to_binary(
                np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False),
                lengths_to_bounds(piece_lengths),
            ),
        }
        return pa.record_batch(columns)

    # Use smaller batches to leave memory for the tokenizer and the word cache.
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return map_batches(texts_df, split_batch, _PIECES_SCHEMA, BATCH_BYTES // 4)


class WordEncoder:
    """Tokenises texts by encoding each distinct word once. Whitespace must act only as a word separator."""

    def __init__(self, tokenizer_file: str | os.PathLike):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = self._load()
        sample_text = " One\ttwo,  3\r\n's "
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (sample_text, *sample_text.split())
        ]
        if ids[0] != [token_id for word_tokens in ids[1:] for token_id in word_tokens]:
            raise ConfigurationError(
                f"{tokenizer_file} encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's bounds within them."""
        words = split_words(texts)
        ids, word_bounds = from_binary(
            self._words[words.distinct].take(words.indices), np.uint32
        )
        return ids, word_bounds[words.bounds]

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _words(self) -> BatchMemoCache:
        # Disable tokenizer parallelism by default, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Words never contain a newline, so a special newline token can delimit each word's ids.
        tokenizer = self._load()
        tokenizer.add_special_tokens(["\n"])
        separator_id = tokenizer.token_to_id("\n")

        def encode_words(words: pa.Array) -> pa.Array:
            ids = array("I")
            for start in range(0, len(words), _WORDS_PER_CALL):
                lines = b"\n".join(
                    [*words.slice(start, _WORDS_PER_CALL).to_pylist(), b""]
                ).decode(errors="replace")
                ids.extend(
                    tokenizer.encode_batch_fast([lines], add_special_tokens=False)[
                        0
                    ].ids
                )
            word_ends = np.flatnonzero(np.asarray(ids) == separator_id)
            bounds = np.append(0, word_ends - np.arange(len(word_ends)))
            return to_binary(np.delete(ids, word_ends), bounds)

        return BatchMemoCache(encode_words)
