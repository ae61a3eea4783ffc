"""Tests that all strategies for dropping duplicate keys return the same rows."""

from collections import Counter
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators import dedup
from starloom.operators.dedup import (
    filter_and_drop_duplicate_keys,
    drop_repeated_keys,
    get_duplicate_key_rows,
    screen_repeated_keys,
    sift_repeated_keys,
)
from tests.support.rows import assert_rows, make_df

SCHEMA = "key string, extract int, value string"
KEYS = ["key", "extract"]

parametrize_dedup_strategies = pytest.mark.parametrize(
    "drop",
    [
        drop_repeated_keys,
        screen_repeated_keys,
        partial(screen_repeated_keys, broadcast_rows=0),
        sift_repeated_keys,
        partial(sift_repeated_keys, broadcast_rows=1),
    ],
    ids=[
        "aggregate",
        "screen",
        "screen_with_too_many_keys",
        "sift",
        "sift_with_shared_bits",
    ],
)


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    keys = ["hot"] * 100 + [None, "a", "A", "a ", *map(str, range(200))]
    return [
        (rng.choice(keys), rng.choice([1, 2, None]), rng.choice(["x", "y", None]))
        for _ in range(600)
    ]


def filter_unique_key_rows(rows):
    key_counts = Counter(row[:2] for row in rows)
    return [row for row in rows if key_counts[row[:2]] == 1]


@parametrize_dedup_strategies
def test_drops_all_rows_with_duplicate_keys(spark, rows, drop):
    assert_rows(drop(make_df(spark, SCHEMA, rows), KEYS), filter_unique_key_rows(rows))


@parametrize_dedup_strategies
def test_keeps_unique_null_key_and_drops_duplicate_null_keys(spark, drop):
    null_keys_df = make_df(
        spark, SCHEMA, [(None, 1, "alone"), (None, 2, "one"), (None, 2, "other")]
    )
    assert_rows(drop(null_keys_df, KEYS), [(None, 1, "alone")])


def test_sift_repeated_keys_aggregates_only_candidate_duplicates(spark, monkeypatch):
    input_row_counts = []

    def spy_drop_repeated_keys(df, keys):
        input_row_counts.append(df.count())
        return drop_repeated_keys(df, keys)

    monkeypatch.setattr(dedup, "drop_repeated_keys", spy_drop_repeated_keys)
    assert_rows(
        sift_repeated_keys(spark.range(5000).union(spark.range(10)), ["id"]),
        zip(range(10, 5000)),
    )
    assert input_row_counts == [20]


def test_drops_matching_row_that_shares_key_with_filtered_out_row(spark, rows):
    result_df = filter_and_drop_duplicate_keys(
        make_df(spark, SCHEMA, rows), KEYS, F.col("value") == "x"
    )
    assert_rows(
        result_df, [row for row in filter_unique_key_rows(rows) if row[2] == "x"]
    )


def test_duplicate_key_rows_are_complement_of_unique_key_rows(spark, rows):
    expected_duplicates = Counter(rows) - Counter(filter_unique_key_rows(rows))
    assert_rows(
        get_duplicate_key_rows(make_df(spark, SCHEMA, rows), KEYS),
        expected_duplicates.elements(),
    )
