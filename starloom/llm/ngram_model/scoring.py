"""Score blocks of texts with a sharded model that is too large for a single task.

Each block sends its trigrams to their shards as lookups. A task memory-maps only the shard it needs and returns
one partial score per text. These are then summed per block across all shards. Most lookups for training texts can
be resolved while the shards are written, which avoids shuffling those trigrams again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.ngram_model.corpus import (
    UNKNOWN_ID,
    get_training_mask,
    map_blocks,
    unpack_tokens,
)
from starloom.llm.ngram_model.questions import (
    LOOKUP_RESULTS_SCHEMA,
    resolve_lookups,
    encode_lookups,
)
from starloom.llm.ngram_model.shards import Model
from starloom.llm.ngram_model.smoothing import QUANTUM
from starloom.llm.support.arrays import (
    lengths_to_bounds,
    list_parent_indices,
    list_sums,
    mix64,
    unpack_columns,
)
from starloom.llm.support.tables import repartition_and_group, store
from starloom.operators.frames import union_all

# The lookups are as large as the texts, so they are shuffled in waves, each freed before the next.
_TASK_WAVES = 2

_LOOKUPS_SCHEMA = "shard long, lane long, block long, entries binary"
_SUMMARIES_SCHEMA = (
    "block long, doc_ids array<long>, learned array<boolean>, lengths array<long>, "
    "n_known array<long>, unigram_scores array<double>"
)
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, unigram_score double, score double"


def score_blocks(
    blocks: DataFrame, model: Model, precomputed_results: DataFrame | None = None
) -> DataFrame:
    """Return one row of scores for each text in materialized blocks of word ids.

    `precomputed_results` are the lookup results that `write_shards` returned when scoring these same blocks.
    """
    model_bc = blocks.sparkSession.sparkContext.broadcast(model)
    skip_precomputed = precomputed_results is not None

    def query_shard(
        key: tuple[pa.Scalar, ...], lookups: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return resolve_lookups(
            model_bc.value.smoothing, model_bc.value.open_shard(key[0].as_py()), lookups
        )

    def run_wave(wave_index: int) -> DataFrame:
        wave_blocks = blocks.filter(f"pmod(hash(block), {_TASK_WAVES}) = {wave_index}")
        lookups = map_blocks(
            wave_blocks,
            lambda block: _build_lookups(model_bc.value, block, skip_precomputed),
            _LOOKUPS_SCHEMA,
        )
        return store(
            repartition_and_group(lookups, "shard", "lane").applyInArrow(
                query_shard, LOOKUP_RESULTS_SCHEMA
            )
        )

    results = union_all(map(run_wave, range(_TASK_WAVES)))
    if skip_precomputed:
        results = results.union(precomputed_results)
    summaries = map_blocks(
        blocks, lambda block: _summarise_block(model_bc.value, block), _SUMMARIES_SCHEMA
    )
    by_block = repartition_and_group(summaries, "block").cogroup(
        repartition_and_group(results, "block")
    )
    return by_block.applyInArrow(
        lambda summary, sums: _aggregate_scores(model_bc.value, summary, sums),
        _SCORES_SCHEMA,
    )


def _build_lookups(
    model: Model, block: pa.RecordBatch, skip_precomputed: bool
) -> pa.RecordBatch:
    """Build the block's lookups for each shard. With `skip_precomputed`, omit those resolved during training."""
    tokens, text_bounds = unpack_tokens(block)
    entries = [
        *model.smoothing.trigrams(tokens, text_bounds),
        list_parent_indices(text_bounds),
    ]
    if skip_precomputed:
        needs_lookup = ~model.asked_early(entries, get_training_mask(block))
        entries = [column[needs_lookup] for column in entries]
    shards, entries, bounds = model.by_shard(entries)

    # Salt skewed shards: if a frequent bigram gives a shard N times the average load, spread it over N tasks.
    block_ids = np.full(len(shards), block["block"][0].as_py())
    skew_factors = np.diff(bounds) * min(model.shards, len(tokens)) // len(tokens)
    salts = mix64(block_ids) % np.maximum(skew_factors, 1).view(np.uint64)
    lookups = encode_lookups(entries, bounds)
    return pa.record_batch(
        {
            "shard": shards,
            "lane": salts.view(np.int64),
            "block": block_ids,
            "entries": lookups,
        }
    )


def _summarise_block(model: Model, block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the per-text statistics that need no shard lookup, so the block's tokens do not have to be shuffled."""
    tokens, bounds = unpack_tokens(block)
    columns = {
        **{name: block[name] for name in ("block", "doc_ids", "learned", "lengths")},
        "n_known": [list_sums(tokens != UNKNOWN_ID, bounds)],
        "unigram_scores": [
            np.add.reduceat(np.log10(model.smoothing.unigram(tokens)), bounds[:-1])
        ],
    }
    return pa.record_batch(columns)


def _aggregate_scores(model: Model, summary: pa.Table, results: pa.Table) -> pa.Table:
    (deltas, encoded_sums), result_bounds = unpack_columns(results["entries"], 2)
    cumulative_deltas = lengths_to_bounds(deltas)
    text_indices = cumulative_deltas[1:] - np.repeat(
        cumulative_deltas[result_bounds[:-1]], np.diff(result_bounds)
    )
    columns = {
        "doc_id": summary["doc_ids"][0].values,
        "learned": summary["learned"][0].values,
        "n_tokens": summary["lengths"][0].values,
        "n_known": summary["n_known"][0].values,
        "train_tokens": np.full(len(summary["lengths"][0]), model.smoothing.tokens),
        "unigram_score": summary["unigram_scores"][0].values,
        "score": np.bincount(
            text_indices, np.where(encoded_sums & 1, -1, 1) * (encoded_sums >> 1)
        )
        * QUANTUM,
    }
    return pa.table(columns)
