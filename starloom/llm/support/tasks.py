"""Helpers for running vectorised code on size-bounded batches in Spark's Python workers."""

import io
from collections.abc import Callable, Iterable, Iterator, Sized
from pathlib import Path
from typing import Any
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import starloom
from starloom.storage.location import Location
from starloom.storage.scratch import create_scratch_folder

# Intermediate arrays take roughly 20 times the memory of the input text.
BATCH_BYTES = 4 << 20

# Estimated size of a cache entry: a fixed overhead, plus a cost per key character covering both key and value.
_ENTRY_BYTES, _BYTES_PER_CHARACTER = 110, 4

_ARCHIVE = f"starloom-{starloom.__version__}-workers.zip"


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the application's Python workers, whether or not it is installed there."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    root = Path(starloom.__file__).parent
    with ZipFile(buffer := io.BytesIO(), "w", strict_timestamps=False) as archive:
        for source in root.rglob("*.py"):
            archive.write(source, source.relative_to(root.parent))
    folder = Location(spark, create_scratch_folder(spark))
    folder.create_file(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / _ARCHIVE).uri())


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch with the row at which the cumulative length of `column` reaches `limit`."""
    buffered, remaining = [], limit
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(length_fn(batch[column]).to_numpy() + 1)
        start, consumed = 0, 0
        while start < len(end_offsets):
            stop = min(
                int(np.searchsorted(end_offsets, consumed + remaining)) + 1,
                len(end_offsets),
            )
            buffered.append(batch[start:stop])
            remaining -= end_offsets[stop - 1] - consumed
            start, consumed = stop, end_offsets[stop - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], limit
                # Otherwise Arrow's pool retains the batch's memory, even while the worker is idle.
                pa.default_memory_pool().release_unused()
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to batches with about `limit` bytes in the `text` column, which must not contain nulls."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(batch_fn, rebatch(batches, "text", limit)), schema
    )


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap `batch_fn`, which returns one result per value, as an Arrow UDF over a non-null string or array column."""
    ship_package(spark)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(
            (pa.record_batch({"value": values}) for values in arrays), "value"
        ):
            yield batch_fn(batch["value"])

    return F.arrow_udf(apply, return_type)


class MemoCache(dict):
    """A cache of `compute(key)` results for text keys, cleared when its estimated size exceeds `budget` bytes."""

    def __init__(self, compute: Callable[[Any], Any], budget: int = 128 << 20):
        super().__init__()
        self._compute = compute
        self._budget = budget
        self._used = 0

    def __missing__(self, key: Sized) -> Any:
        if self._used > self._budget:
            self.clear()
            self._used = 0
        self._used += _ENTRY_BYTES + _BYTES_PER_CHARACTER * len(key)
        value = self[key] = self._compute(key)
        return value


class BatchMemoCache:
    """Like `MemoCache`, but for arrays of distinct keys. Arrow storage takes a quarter of the memory per entry."""

    def __init__(
        self, compute_all: Callable[[pa.Array], pa.Array], budget: int = 64 << 20
    ):
        self._compute_all = compute_all
        self._budget = budget
        self._entries: list[pa.RecordBatch] = []

    def __getitem__(self, keys: pa.Array) -> pa.Array:
        # Evict the newest entries first, since the most frequent keys are cached early.
        while sum(batch.nbytes for batch in self._entries) > self._budget:
            del self._entries[len(self._entries) // 2 :]
        hit_indices, values = np.zeros(0, np.int64), []
        if self._entries:
            cached = pa.Table.from_batches(self._entries)
            indices = pc.index_in(cached["key"], keys)
            hit_indices = indices.drop_null().to_numpy()
            values = cached["value"].filter(indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(keys)), hit_indices)
        misses = pa.record_batch(
            {
                "key": keys.take(miss_indices),
                "value": self._compute_all(keys.take(miss_indices)),
            }
        )
        if len(misses):
            self._entries.append(misses)
        return pa.concat_arrays([*values, misses["value"]]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
