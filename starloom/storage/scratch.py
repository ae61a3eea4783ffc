"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import ConfigurationError
from starloom.session import is_local_mode, run_concurrently
from starloom.storage.location import Location, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Key = TypeVar("Key")

# Maps each DataFrame returned by `materialize` to its backing directory.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted on application exit."""
    return _create_temp_folder(spark).path


def materialize(
    rows: DataFrame, parquet_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, lets multiple consumers reuse the result, and gives the optimizer accurate
    size statistics, so it broadcasts the data only when it is small.
    """
    spark = rows.sparkSession
    temp_dir = _create_temp_folder(spark)
    rows.write.mode("append").options(**(parquet_options or {})).parquet(temp_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(temp_dir.path)
    _MATERIALIZED_FOLDERS[materialized_df] = temp_dir
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _MATERIALIZED_FOLDERS.pop(df).remove()


def materialize_all(dfs: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    materialized_dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in dfs.values())
    )
    return dict(zip(dfs, materialized_dfs, strict=True))


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count. Counting scans no columns."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(Location(spark, _get_scratch_root(spark)), "starloom")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return spark.sparkContext.getCheckpointDir()
