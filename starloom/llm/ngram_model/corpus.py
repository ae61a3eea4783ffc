"""Encode texts as blocks of word ids using a vocabulary stored as a regular table.

A block packs a few megabytes of text into one row. Only its distinct words are shuffled, bundled by hash bucket,
so even the most frequent word is sent only once per block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.llm.support import arrays
from starloom.llm.support.columns import null_to_empty
from starloom.llm.support.tables import (
    get_shuffle_partitions,
    repartition_and_group,
    store,
)
from starloom.llm.support.tasks import map_batches
from starloom.llm.support.words import split_words
from starloom.operators.running_totals import add_running_totals
from starloom.storage.scratch import drop_materialized

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

# The id for out-of-vocabulary words.
UNKNOWN_ID = 0

# Matches the seed of Spark's xxhash64, so that Python tasks and SQL hash a word to the same bucket.
_SEED = 42
_TEXT_BYTES_PER_BUCKET = 32 << 20

_TEXTS_SCHEMA = (
    "doc_ids array<long>, learned array<boolean>, lengths array<long>, tokens binary"
)

# A block's concatenated words for one bucket, plus each word's length, block-local index and count.
_BUNDLE_SCHEMA = "struct<bucket: long, words: binary, numbers: binary>"


class Blocks:
    """Materialized text blocks, dictionary-encoded per block. Word counts only include rows where `learn` is true."""

    def __init__(self, docs: DataFrame, learn: Column):
        is_training = F.coalesce(learn, F.lit(False)).alias("learned")
        texts = docs.select(
            F.col("doc_id").cast("long"),
            is_training,
            null_to_empty("text").alias("text"),
        )
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self._buckets = n_buckets = max(
            text_bytes // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(docs)
        )
        blocks = map_batches(
            texts,
            lambda batch: _to_block(batch, n_buckets),
            f"{_TEXTS_SCHEMA}, bundles array<{_BUNDLE_SCHEMA}>",
        )
        self._table = store(blocks.withColumn("block", F.monotonically_increasing_id()))

    def count_words(self) -> DataFrame:
        """Build the vocabulary of `word`, `count` and `id`, with ids assigned from 1 by descending count."""
        counts = store(
            self._bundles().applyInArrow(_count_bucket, "word binary, count long")
        )
        ranked = add_running_totals(
            counts, [F.desc("count"), "word"], {"words": F.lit(1)}
        )
        drop_materialized(counts)
        return ranked.select("word", "count", F.col("running_words").alias("id"))

    def into_ids(self, vocabulary: DataFrame) -> DataFrame:
        """Return materialized blocks whose `tokens` are vocabulary ids, and drop the original blocks."""
        bucketed_vocab = vocabulary.select(
            F.pmod(F.xxhash64("word"), F.lit(self._buckets)).alias("bucket"),
            "word",
            "id",
        )
        by_bucket = self._bundles().cogroup(
            repartition_and_group(bucketed_vocab, "bucket")
        )
        ids = store(by_bucket.applyInArrow(_look_up_bucket, "block long, ids binary"))
        by_block = repartition_and_group(self._table.drop("bundles"), "block").cogroup(
            repartition_and_group(ids, "block")
        )
        encoded = store(
            by_block.applyInArrow(
                _map_to_vocabulary_ids, f"{_TEXTS_SCHEMA}, block long"
            )
        )
        drop_materialized(self._table, ids)
        return encoded

    def _bundles(self) -> GroupedData:
        return repartition_and_group(
            self._table.select("block", F.inline("bundles")), "bucket"
        )


def map_blocks(
    blocks: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `function` to each block separately."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            function(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )

    return blocks.mapInArrow(map_rows, schema)


def unpack_tokens(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's decoded tokens and text bounds."""
    return arrays.from_varints(block["tokens"])[0], arrays.lengths_to_bounds(
        block["lengths"][0].values.to_numpy()
    )


def get_training_mask(block: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the block's tokens that belong to training texts."""
    return np.repeat(
        block["learned"][0].values.to_numpy(zero_copy_only=False),
        block["lengths"][0].values.to_numpy(),
    )


def _to_block(batch: pa.RecordBatch, n_buckets: int) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    local_vocab = pa.concat_arrays([pa.array([END_TOKEN]), words.distinct])
    tokens = np.insert(words.indices + 1, words.bounds[1:], 0)
    lengths = np.diff(words.bounds) + 1
    is_training = np.repeat(batch["learned"].to_numpy(zero_copy_only=False), lengths)

    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    columns = {
        "doc_ids": wrap_in_list(batch["doc_id"]),
        "learned": wrap_in_list(batch["learned"]),
        "lengths": wrap_in_list(lengths),
        "tokens": arrays.to_varints(tokens, np.array([0, len(tokens)])),
        "bundles": wrap_in_list(
            _pack_word_buckets(
                local_vocab,
                np.bincount(tokens[is_training], minlength=len(local_vocab)),
                n_buckets,
            )
        ),
    }
    return pa.record_batch(columns)


def _pack_word_buckets(words: pa.Array, counts: np.ndarray, n_buckets: int) -> pa.Array:
    hashes = np.uint64(
        [xxh64_intdigest(word, _SEED) for word in words.to_numpy(zero_copy_only=False)]
    )
    bucket_ids = hashes.view(np.int64) % n_buckets
    order = arrays.argsort_by_group(bucket_ids)
    bounds = arrays.run_bounds(bucket_ids[order])
    data, word_bounds = arrays.from_binary(words.take(order), np.uint8)
    fields = {
        "bucket": bucket_ids[order[bounds[:-1]]],
        "words": arrays.to_binary(data, word_bounds[bounds]),
        "numbers": arrays.pack_columns(
            [np.diff(word_bounds), order, counts[order]], bounds
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _unpack_word_buckets(bundles: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a table of `word`, `index` and `count`, along with the bundle bounds."""
    (lengths, indices, counts), bounds = arrays.unpack_columns(bundles["numbers"], 3)
    words = arrays.to_binary(
        arrays.from_binary(bundles["words"], np.uint8)[0],
        arrays.lengths_to_bounds(lengths),
    )
    return pa.table({"word": words, "index": indices, "count": counts}), bounds


def _count_bucket(bundles: pa.Table) -> pa.Table:
    totals = (
        _unpack_word_buckets(bundles)[0]
        .group_by("word", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.filter(pc.greater(totals["count_sum"], 0)).rename_columns(
        {"count_sum": "count"}
    )


def _look_up_bucket(bundles: pa.Table, known: pa.Table) -> pa.Table:
    words, bounds = _unpack_word_buckets(bundles)
    ids = (
        known["id"]
        .take(pc.index_in(words["word"], known["word"]))
        .fill_null(UNKNOWN_ID)
    )
    packed_ids = arrays.pack_columns(
        [words["index"].to_numpy(), ids.to_numpy()], bounds
    )
    return pa.table({"block": bundles["block"], "ids": packed_ids})


def _map_to_vocabulary_ids(block: pa.Table, found: pa.Table) -> pa.Table:
    (indices, ids), _ = arrays.unpack_columns(found["ids"], 2)
    index_to_id = np.empty_like(ids)
    index_to_id[indices] = ids
    tokens, bounds = arrays.from_varints(block["tokens"])
    return block.set_column(
        block.column_names.index("tokens"),
        "tokens",
        arrays.to_varints(index_to_id[tokens], bounds),
    )
