"""Tests for scratch storage of intermediate DataFrames."""

from types import SimpleNamespace

import pytest

from starloom.errors import ConfigurationError
from starloom.storage.location import Location
from starloom.storage.scratch import (
    CHECKPOINT_SETTING,
    drop_materialized,
    materialize,
    create_scratch_folder,
)


def test_materialize_writes_to_shared_checkpoint_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    materialized_df = materialize(spark.range(5))
    drop_materialized(materialized_df)
    with pytest.raises(KeyError):
        drop_materialized(external_df)
    assert not any(
        Location(spark, file).exists() for file in materialized_df.inputFiles()
    )
    assert external_df.count() == 5


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
