"""Tests for atomic multi-table commits."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.errors import ConcurrentWriteError, DeliveryError
from starloom.storage.layer import Layer
from starloom.storage.table import Table, by_period
from tests.support.rows import assert_rows, make_df

NAMES_TABLE = Table("names", {"key": "int", "name": "string"})
OTHERS_TABLE = Table("others", {"key": "int"})
TOTALS_TABLE = Table(
    "totals", {"day": "date", "total": "bigint"}, by_period("month", "day")
)


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, str(tmp_path / "a layer"))


def keys(spark, *values):
    return make_df(spark, "key bigint", zip(values))


def make_totals_df(spark, *rows):
    return make_df(spark, "day date, total bigint", rows)


def test_draft_changes_are_visible_only_after_commit(spark, layer):
    with layer.draft() as draft:
        draft.append(NAMES_TABLE, keys(spark, 1))
        draft.append(OTHERS_TABLE, keys(spark, 2))
        assert layer.snapshot().tables() == []
    assert_rows(layer.read(NAMES_TABLE), [(1, None)])
    assert_rows(layer.read(OTHERS_TABLE), [(2,)])


def test_failed_write_rolls_back_all_draft_changes(spark, layer):
    layer.publish(OTHERS_TABLE.name, OTHERS_TABLE.conform(keys(spark, 1)))
    with pytest.raises(PySparkException, match="CAST_OVERFLOW"), layer.draft() as draft:
        draft.replace(OTHERS_TABLE, keys(spark, 2))
        draft.notes["progress"] = "half"
        draft.append(NAMES_TABLE, keys(spark, 2**40))
    assert_rows(layer.read(OTHERS_TABLE), [(1,)])
    assert layer.snapshot().notes == {}


def test_rows_are_appended_by_column_name(spark, layer):
    with layer.draft() as draft:
        draft.append(NAMES_TABLE, make_df(spark, "name string, key int", [("a", 1)]))
        with pytest.raises(DeliveryError, match="names has no column colour"):
            draft.append(
                NAMES_TABLE, make_df(spark, "key int, colour string", [(2, "red")])
            )
    assert_rows(layer.read(NAMES_TABLE), [(1, "a")])


def test_earlier_versions_stay_readable_and_their_folders_are_listed_as_unused(
    spark, layer
):
    with layer.draft() as first_draft:
        first_draft.replace(OTHERS_TABLE, keys(spark, 1))
    with layer.draft(recreate=True) as second_draft:
        second_draft.replace(NAMES_TABLE, keys(spark, 2))
    assert_rows(layer.read(OTHERS_TABLE), [])
    assert_rows(layer.snapshot(first_draft.version).read(OTHERS_TABLE), [(1,)])
    assert [Path(folder).parent.name for folder in layer.unused_folders()] == [
        OTHERS_TABLE.name
    ]


def test_upsert_rewrites_only_affected_partitions(spark, layer):
    with layer.draft() as initial_draft:
        initial_draft.replace(
            TOTALS_TABLE,
            make_totals_df(spark, ("2024-01-05", 1), ("2024-02-05", 2), (None, 3)),
        )
    with layer.draft() as draft:
        changes_df = make_totals_df(spark, ("2024-02-05", 10), ("2024-03-01", 20))
        draft.upsert(
            TOTALS_TABLE,
            changes_df,
            lambda df: df.groupBy("day").agg(F.sum("total").alias("total")),
        )
    assert draft.labels(TOTALS_TABLE) == [
        "2024-01-01",
        "2024-02-01",
        "2024-03-01",
        "undated",
    ]
    assert_rows(
        draft.written_since(initial_draft, TOTALS_TABLE),
        [("2024-02-05", 12), ("2024-03-01", 20)],
    )
    assert_rows(
        layer.read(TOTALS_TABLE, ["2024-01-01", "undated"]),
        [("2024-01-05", 1), (None, 3)],
    )


def test_replacing_partition_with_no_rows_clears_it(spark, layer):
    with layer.draft() as draft:
        draft.replace(
            TOTALS_TABLE, make_totals_df(spark, ("2024-01-05", 1), ("2024-02-05", 2))
        )
        draft.replace_partitions(TOTALS_TABLE, make_totals_df(spark), ["2024-02-01"])
    assert_rows(layer.read(TOTALS_TABLE), [("2024-01-05", 1)])


def test_concurrent_writes_to_different_tables_both_commit(spark, layer):
    with layer.draft() as draft:
        draft.append(NAMES_TABLE, keys(spark, 1))
        with layer.draft() as concurrent_draft:
            concurrent_draft.append(OTHERS_TABLE, keys(spark, 2))
    assert_rows(layer.read(NAMES_TABLE), [(1, None)])
    assert_rows(layer.read(OTHERS_TABLE), [(2,)])


@pytest.mark.parametrize("use", ["truncate", "read"])
def test_commit_fails_if_accessed_table_was_modified_concurrently(spark, layer, use):
    with pytest.raises(ConcurrentWriteError, match="others"), layer.draft() as draft:
        getattr(draft, use)(OTHERS_TABLE)
        draft.append(NAMES_TABLE, keys(spark, 1))
        with layer.draft() as concurrent_draft:
            concurrent_draft.append(OTHERS_TABLE, keys(spark, 2))
    assert_rows(layer.read(NAMES_TABLE), [])
    assert_rows(layer.read(OTHERS_TABLE), [(2,)])


def test_draft_without_changes_creates_no_version(layer):
    with layer.draft() as draft:
        draft.read(OTHERS_TABLE)
    assert layer.snapshot().version == 0


def test_commit_fails_if_layer_was_recreated_concurrently(layer):
    with pytest.raises(
        ConcurrentWriteError, match="recreated"
    ), layer.draft() as draft, layer.draft(recreate=True):
        draft.truncate(NAMES_TABLE)
