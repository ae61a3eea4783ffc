"""Shard lookups: a block sends each shard the trigrams that belong to it and gets back one partial score per text."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from starloom.llm.ngram_model.smoothing import Smoothing
from starloom.llm.ngram_model.trie import Trie
from starloom.llm.support.arrays import pack_columns, unpack_columns
from starloom.llm.support.tasks import BATCH_BYTES, rebatch

LOOKUP_RESULTS_SCHEMA = "block long, entries binary"


def encode_lookups(entries: list[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Pack each list of trigrams together with their delta-encoded text indices."""
    *trigrams, text_indices = entries
    deltas = np.diff(text_indices, prepend=0)
    deltas[bounds[:-1]] = text_indices[bounds[:-1]]
    return pack_columns([*trigrams, deltas], bounds)


def resolve_lookups(
    smoothing: Smoothing, trie: Trie, lookups: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each lookup's delta-encoded text indices and per-text score sums, with each sum's sign in its lowest bit."""
    for batch in rebatch(lookups, "entries", BATCH_BYTES // 2):
        (*trigrams, deltas), bounds = unpack_columns(batch["entries"], 4)
        is_text_start = deltas > 0
        is_text_start[bounds[:-1]] = True
        starts = np.flatnonzero(is_text_start)
        sums = np.add.reduceat(smoothing.score(trie, trigrams), starts)
        entries = pack_columns(
            [deltas[starts], 2 * np.abs(sums) + (sums < 0)],
            np.searchsorted(starts, bounds),
        )
        yield pa.record_batch({"block": batch["block"], "entries": entries})
