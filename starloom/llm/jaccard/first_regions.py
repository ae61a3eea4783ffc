"""Initial region assignment for the metric similarity join, using prefix filtering.

Unrelated texts are all at Jaccard distance 1 from each other, so sampled pivots cannot partition a whole corpus:
every document would fall within every pivot's window. The initial pivots are derived from the shingles instead.

Shingles are ordered by ascending document frequency. A shingle is in a set's prefix if at least `percent` of the
set sorts at or after it, so the rarest shingle shared by two similar sets is in both prefixes. A document is
assigned to the region of each prefix shingle that it shares with another document; the region's pivot is the
lowest-id document containing that shingle. Every similar pair therefore shares a region, and documents made up
mostly of unique shingles are pruned.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.jaccard.shingles import Similarity
from starloom.llm.support.arrays import (
    from_binary,
    list_parent_indices,
    argsort_by_group,
    run_bounds,
    mix64,
    to_binary,
)
from starloom.llm.support.tables import (
    get_shuffle_partitions,
    repartition_and_group,
    store,
)
from starloom.llm.support.tasks import map_batches
from starloom.storage.scratch import drop_materialized

SHINGLES_PER_BUCKET = 1_000_000

# Shingles that reach this document frequency are pre-aggregated and salted across all buckets to avoid skew. On
# large corpora the threshold rises so that at most `_MAX_FREQUENT_SHINGLES` qualify, bounding the broadcast size.
MIN_FREQUENT_COUNT = 256
_MIN_FREQUENT_BATCH_COUNT = 4
_MAX_FREQUENT_SHINGLES = 1_000_000

# Document id, shingle set size, and the number of codes that the document contributes to a shuffle row.
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("size", "<i4"), ("codes", "<i4")])
_SHARED_SHINGLES_SCHEMA = (
    "doc_id long, size int, holders long, region long, shingles long"
)

# Sentinel code used to aggregate the total size of all shingle sets.
_TOTAL_SENTINEL = -1


class _FrequentShingles(NamedTuple):
    """Lookup table of the most frequent shingles, sorted by 32-bit hash code.

    Shingles are counted by code within each bucket. Hash collisions only overestimate frequency, which is safe
    because any ordering that is consistent across documents yields the same similar pairs.
    """

    codes: np.ndarray
    holders: np.ndarray
    pivots: np.ndarray

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of frequent shingles in `codes` and their indices in this table."""
        lookup_indices = (
            pc.index_in(codes, pa.array(self.codes)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(lookup_indices >= 0)
        return positions, lookup_indices[positions]


def assign_initial_regions(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a materialized DataFrame of `doc_id` and `region`. Input `doc_id` and `text` must be non-null."""
    frequent, total_shingles = _find_frequent_shingles(docs, similarity)
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent)
    num_buckets = max(
        total_shingles // SHINGLES_PER_BUCKET, get_shuffle_partitions(docs)
    )
    bucketed_df = map_batches(
        docs,
        lambda batch: _partition_shingles(
            batch, similarity, frequent_bc.value, num_buckets
        ),
        "bucket long, codes binary, holders binary",
    )
    by_bucket = repartition_and_group(bucketed_df, "bucket")
    shared_shingles_df = store(
        by_bucket.applyInArrow(
            lambda bucket: _count_bucket(bucket, frequent_bc.value),
            _SHARED_SHINGLES_SCHEMA,
        )
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("holders"), F.desc("region")
    )
    in_prefix = 100 * F.sum("shingles").over(
        frequency_window
    ) >= similarity.percent * F.col("size").cast("long")
    counts_df = shared_shingles_df.groupBy("doc_id", "size", "holders", "region").agg(
        F.sum("shingles").alias("shingles")
    )
    regions_df = store(
        counts_df.withColumn("is_early", in_prefix)
        .filter("is_early")
        .select("doc_id", "region")
        .distinct()
    )
    drop_materialized(shared_shingles_df)
    return regions_df


def _find_frequent_shingles(
    docs: DataFrame, similarity: Similarity
) -> tuple[_FrequentShingles, int]:
    """Return the shingles frequent enough to cause bucket skew, and the total size of all shingle sets."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = similarity.shingle_sets(batch["text"])
        codes, row_indices, run_offsets = _sort_codes(
            _to_codes(shingles), list_parent_indices(offsets)
        )
        pivots = np.minimum.reduceat(
            batch["doc_id"].to_numpy()[row_indices], run_offsets[:-1]
        )
        frequent_runs = np.flatnonzero(
            np.diff(run_offsets) >= _MIN_FREQUENT_BATCH_COUNT
        )
        columns = {
            "code": np.append(
                codes[run_offsets[frequent_runs]].astype(np.int64), _TOTAL_SENTINEL
            ),
            "holders": np.append(np.diff(run_offsets)[frequent_runs], len(shingles)),
            "pivot": np.append(pivots[frequent_runs], 0),
        }
        return pa.record_batch(columns)

    counts = map_batches(
        docs, count_batch, "code long, holders long, pivot long"
    ).groupBy("code")
    counts = store(
        counts.agg(F.sum("holders").alias("holders"), F.min("pivot").alias("pivot"))
    )
    (total_shingles,) = counts.filter(F.col("code") == _TOTAL_SENTINEL).select(
        "holders"
    ).first() or (0,)
    frequent_df = counts.filter(
        f"code != {_TOTAL_SENTINEL} AND holders >= {max(MIN_FREQUENT_COUNT, total_shingles // _MAX_FREQUENT_SHINGLES)}"
    )
    codes, doc_freqs, pivots = (
        column.to_numpy() for column in frequent_df.toArrow().sort_by("code").columns
    )
    drop_materialized(counts)
    return _FrequentShingles(codes.astype(np.uint32), doc_freqs, pivots), total_shingles


def _partition_shingles(
    batch: pa.RecordBatch,
    similarity: Similarity,
    frequent: _FrequentShingles,
    num_buckets: int,
) -> pa.RecordBatch:
    """Hash-partition a batch's shingles, returning one row per bucket with its codes and their source documents."""
    shingles, offsets = similarity.shingle_sets(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    row_indices = list_parent_indices(offsets)
    codes = _to_codes(shingles)
    frequent_positions = frequent.find(codes)[0]
    shingles[frequent_positions] = mix64(doc_ids)[row_indices[frequent_positions]]
    bucket_ids = ((shingles >> 32) * num_buckets >> 32).view(np.int64)
    order = argsort_by_group(bucket_ids)
    bucket_ids = bucket_ids[order]
    row_indices = row_indices[order]

    bucket_offsets = run_bounds(bucket_ids)
    doc_offsets = run_bounds(bucket_ids, row_indices)
    doc_rows = row_indices[doc_offsets[:-1]]
    doc_records = np.rec.fromarrays(
        [doc_ids[doc_rows], np.diff(offsets)[doc_rows], np.diff(doc_offsets)],
        _DOCUMENT_DTYPE,
    )
    columns = {
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "codes": to_binary(codes[order], bucket_offsets),
        "holders": to_binary(
            np.asarray(doc_records), np.searchsorted(doc_offsets, bucket_offsets)
        ),
    }
    return pa.record_batch(columns)


def _count_bucket(bucket: pa.Table, frequent: _FrequentShingles) -> pa.Table:
    """Count each document's shared shingles, grouped by document frequency and pivot."""
    doc_records = from_binary(bucket["holders"], _DOCUMENT_DTYPE)[0]
    doc_indices = np.repeat(np.arange(len(doc_records)), doc_records["codes"])
    codes, source_docs, run_offsets = _sort_codes(
        from_binary(bucket["codes"], np.uint32)[0], doc_indices
    )
    doc_freqs = np.diff(run_offsets)
    pivots = np.minimum.reduceat(doc_records["doc_id"][source_docs], run_offsets[:-1])
    frequent_runs, lookup_indices = frequent.find(codes[run_offsets[:-1]])
    doc_freqs[frequent_runs], pivots[frequent_runs] = (
        frequent.holders[lookup_indices],
        frequent.pivots[lookup_indices],
    )

    run_ids = list_parent_indices(run_offsets)
    shared_positions = np.flatnonzero(doc_freqs[run_ids] > 1)
    source_docs = doc_records[source_docs[shared_positions]]
    run_ids = run_ids[shared_positions]
    columns = {
        "doc_id": source_docs["doc_id"],
        "size": source_docs["size"],
        "holders": doc_freqs[run_ids],
        "region": pivots[run_ids],
    }
    counts = (
        pa.table(columns)
        .group_by(list(columns), use_threads=False)
        .aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "shingles"})


def _to_codes(shingles: np.ndarray) -> np.ndarray:
    return shingles.astype(np.uint32)


def _sort_codes(
    codes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted codes, their document indices, and the offsets of each run of equal codes."""
    packed_pairs = np.sort(
        (codes.astype(np.uint64) << 32) | doc_indices.view(np.uint64)
    )
    codes = (packed_pairs >> 32).astype(np.uint32)
    return codes, (packed_pairs & 0xFFFFFFFF).view(np.int64), run_bounds(codes)
