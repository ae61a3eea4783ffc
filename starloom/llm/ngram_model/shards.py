"""Assign n-grams to model shards and build each shard's trie file.

N-grams are hash-partitioned by their last two words, which spreads even the most frequent word across shards.
The number of shards grows with the corpus, and no n-gram is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.ngram_model.corpus import get_training_mask, map_blocks, unpack_tokens
from starloom.llm.ngram_model.questions import (
    LOOKUP_RESULTS_SCHEMA,
    resolve_lookups,
    encode_lookups,
)
from starloom.llm.ngram_model.smoothing import Smoothing
from starloom.llm.ngram_model.trie import Trie, build_prefix_levels
from starloom.llm.support import files
from starloom.llm.support.arrays import (
    list_parent_indices,
    argsort_by_group,
    pack_columns,
    run_bounds,
    mix64,
    unpack_columns,
)
from starloom.llm.support.tables import repartition_and_group, store
from starloom.llm.support.tasks import rebatch

Columns = list[np.ndarray]

# Re-aggregate a shard's trigram counts once more than this many entries have arrived since the last aggregation.
_MAX_PENDING_TRIGRAMS = 1_500_000

# `entries` holds a block's lookups or, where `block` is null, trigrams with their counts.
_TRIGRAMS_SCHEMA = "shard long, block long, entries binary"


@dataclass(frozen=True)
class Model:
    """A trained model whose files are stored under the URI `folder`."""

    folder: str
    shards: int
    smoothing: Smoothing

    def shard_file(self, shard_id: int) -> str:
        """Return the URI of a shard's trie file."""
        return f"{self.folder}/shard-{shard_id:06}.trie"

    def open_shard(self, shard_id: int) -> Trie:
        """Memory-map a shard's trie."""
        return Trie(np.frombuffer(files.map_file(self.shard_file(shard_id)), np.uint64))

    def by_shard(self, entries: Columns) -> tuple[np.ndarray, Columns, np.ndarray]:
        """Stably group entries by the shard of their first two columns. Return the shard ids, entries and bounds."""
        shard_ids = self._shard_of(entries)
        order = argsort_by_group(shard_ids)
        bounds = run_bounds(shard_ids[order])
        return (
            shard_ids[order[bounds[:-1]]],
            [column[order] for column in entries],
            bounds,
        )

    def asked_early(self, trigrams: Columns, training_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the block's trigrams that can be counted and scored in one shuffle to their shard.

        Training trigrams qualify unless their shard receives more than twice the per-shard average. Regardless of
        word-pair skew, a shard therefore buffers at most two shards' worth of lookups while it is built.
        """
        shard_ids = self._shard_of(trigrams)
        shard_sizes = np.bincount(shard_ids[training_mask], minlength=self.shards)
        return (
            training_mask
            & (shard_sizes * self.shards <= 2 * shard_sizes.sum())[shard_ids]
        )

    def _shard_of(self, entries: Columns) -> np.ndarray:
        return (
            (mix64((entries[0] << 32) + entries[1]) >> 32) * self.shards >> 32
        ).view(np.int64)


def write_shards(
    blocks_df: DataFrame, model: Model, *, scoring: bool = False
) -> DataFrame:
    """Write all shard files from the training texts in blocks of word ids, and return materialized lookup results.

    With `scoring`, the results cover the trigrams selected by `asked_early`. Otherwise they are empty.
    """
    spark = blocks_df.sparkSession
    model_bc = spark.sparkContext.broadcast(model)

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard_id = key[0].as_py()
        if lookups := _write_shard(model_bc.value, shard_id, batches):
            yield from resolve_lookups(
                model_bc.value.smoothing, model_bc.value.open_shard(shard_id), lookups
            )

    counts_df = map_blocks(
        blocks_df,
        lambda block: _count_block(model_bc.value, block, scoring),
        _TRIGRAMS_SCHEMA,
    )
    all_shards_df = spark.range(model.shards).selectExpr(
        "id AS shard", "bigint(NULL) AS block", "X'' AS entries"
    )
    return store(
        repartition_and_group(counts_df.union(all_shards_df), "shard").applyInArrow(
            write_group, LOOKUP_RESULTS_SCHEMA
        )
    )


def _count_block(model: Model, block: pa.RecordBatch, scoring: bool) -> pa.RecordBatch:
    def build_batch(
        shard_ids: np.ndarray, block_id: int | None, entries: pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [shard_ids, pa.array([block_id] * len(shard_ids), "int64"), entries],
            ["shard", "block", "entries"],
        )

    lookups, count_only = _split_training_trigrams(model, block, scoring)
    shard_ids, count_only, bounds = model.by_shard(_sum_trigram_counts(count_only))
    counts_batch = build_batch(shard_ids, None, pack_columns(count_only, bounds))
    shard_ids, lookups, bounds = model.by_shard(lookups)
    return pa.concat_batches(
        [
            counts_batch,
            build_batch(
                shard_ids, block["block"][0].as_py(), encode_lookups(lookups, bounds)
            ),
        ]
    )


def _split_training_trigrams(
    model: Model, block: pa.RecordBatch, scoring: bool
) -> tuple[Columns, Columns]:
    """Split training trigrams into lookups, with the text index as a fourth column, and count-only trigrams."""
    tokens, bounds = unpack_tokens(block)
    trigrams = model.smoothing.trigrams(tokens, bounds)
    training_mask = get_training_mask(block)
    is_lookup = (
        model.asked_early(trigrams, training_mask)
        if scoring
        else np.zeros_like(training_mask)
    )
    return [column[is_lookup] for column in (*trigrams, list_parent_indices(bounds))], [
        column[training_mask & ~is_lookup] for column in trigrams
    ]


def _write_shard(
    model: Model, shard_id: int, batches: Iterator[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    """Write a shard's trie file and return the lookup rows from its input."""
    entries, lookups = _collect_counts_and_lookups(batches)
    with files.create_file(model.shard_file(shard_id)) as file:
        file.write(model.smoothing.build_shard(entries[:3], entries[3]))
    return lookups


def _collect_counts_and_lookups(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Columns, list[pa.RecordBatch]]:
    """Collect a shard's trigram counts and lookups. Each trigram in a lookup counts as one occurrence."""
    entries, num_distinct, lookups = [np.zeros(0, np.int64)] * 4, 0, []
    for batch in rebatch(batches, "entries"):
        new_entries, bounds = unpack_columns(batch["entries"], 4)
        is_lookup = batch["block"].is_valid().to_numpy(zero_copy_only=False)
        if is_lookup.any():
            new_entries[3][np.repeat(is_lookup, np.diff(bounds))] = 1
            lookups.append(batch.filter(is_lookup))
        entries = [
            np.concatenate(parts) for parts in zip(entries, new_entries, strict=True)
        ]
        if len(entries[0]) > num_distinct + _MAX_PENDING_TRIGRAMS:
            entries = _sum_trigram_counts(entries[:3], entries[3])
            num_distinct = len(entries[0])
    return entries, lookups


def _sum_trigram_counts(trigrams: Columns, counts: np.ndarray | None = None) -> Columns:
    """Return the distinct trigrams, with their total counts as a fourth column."""
    contexts, pairs, triples = build_prefix_levels(trigrams)
    totals = np.bincount(triples.of_gram, counts).astype(np.int64)
    return [
        contexts.words[pairs.parents][triples.parents],
        pairs.words[triples.parents],
        triples.words,
        totals,
    ]
