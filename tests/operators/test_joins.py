"""Tests for NOT IN null semantics and lookup joins on skewed keys."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    lookup_join,
    filter_not_in,
)
from starloom.session import session_settings
from tests.support.plans import NO_BROADCASTS, get_final_plan
from tests.support.rows import assert_rows, make_df


@pytest.mark.parametrize(
    ("known", "passing"),
    [([2, 2], [1, 1]), ([2, None], []), ([None], []), ([], [1, 1, 2, None])],
    ids=["plain", "null_blocks_all", "only_null", "nothing_known"],
)
def test_not_in_matches_sql_semantics(spark, known, passing):
    df = make_df(spark, "key int", zip([1, 1, 2, None]))
    assert_rows(
        filter_not_in(df, "key", make_df(spark, "key int", zip(known))), zip(passing)
    )


def test_not_in_does_not_require_broadcast(spark):
    with session_settings(spark, NO_BROADCASTS):
        assert "Broadcast" not in get_final_plan(
            filter_not_in(spark.range(100), "id", spark.range(50))
        )


def test_lookup_join_matches_null_keys(spark):
    df = make_df(spark, "key int", zip([1, 2, None]))
    lookup_df = make_df(spark, "key int, name string", [(None, "none")])
    assert_rows(
        lookup_join(df, lookup_df, ["key"], "left"),
        [(1, None), (2, None), (None, "none")],
    )


def test_skew_join_applies_when_lookup_is_aggregated_on_join_key(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCASTS | low_skew_thresholds):
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("key").agg(F.count("*")), ["key"])
        )


@pytest.mark.parametrize(
    ("row_count", "broadcast"),
    [(MAX_BROADCAST_ROWS, True), (MAX_BROADCAST_ROWS + 1, False)],
)
def test_broadcasts_only_small_tables(spark, row_count, broadcast):
    with session_settings(spark, NO_BROADCASTS):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(5), row_count), "id"
        )
        assert ("Broadcast" in get_final_plan(joined_df)) is broadcast
