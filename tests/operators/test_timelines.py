"""Tests for as-of matching, interval merging and running totals against pure-Python reference implementations."""

from datetime import datetime, timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom.operators.as_of import forward_fill
from starloom.operators.intervals import merge_intervals
from starloom.operators.running_totals import add_running_totals
from starloom.session import session_settings
from tests.support.rows import assert_rows, make_df

START = datetime(2023, 9, 2, 20)


@pytest.mark.parametrize(
    "task_rows", [1000, 100, 1], ids=["no_long_key", "one_long_key", "all_keys_long"]
)
def test_forward_fill_uses_latest_event_per_key(spark, task_rows):
    rng, keys = Random(3), [1, 1, 1, 2, 3, None]
    rows = [
        (
            rng.choice(keys),
            START + timedelta(minutes=minute),
            minute if rng.random() < 0.1 else None,
        )
        for minute in rng.sample(range(1500), 300)
    ]

    def get_latest_event(key, as_of):
        prior_events = (
            event for row_key, ts, event in rows if row_key == key and ts <= as_of
        )
        return max((event for event in prior_events if event is not None), default=None)

    events_df = make_df(spark, "key int, time timestamp_ntz, event int", rows)
    filled_df = forward_fill(events_df, ["key"], "time", F.col("event"), task_rows)
    assert sorted(filled_df.select("time", "latest").collect()) == sorted(
        (ts, get_latest_event(key, ts)) for key, ts, _ in rows
    )


def test_merges_intervals_up_to_and_including_max_gap(spark):
    rng, max_gap = Random(4), timedelta(hours=3)
    starts = [
        (rng.choice("aab"), START + timedelta(hours=rng.randrange(900)))
        for _ in range(250)
    ]
    rows = sorted(
        (key, start, start + timedelta(hours=rng.choice([0, 0, 1, 20])), 1)
        for key, start in starts
    )
    expected = []
    for key, start, end, count in rows:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= max_gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))

    intervals_df = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz, rows bigint", rows
    )
    assert (
        sorted(
            merge_intervals(intervals_df, ["key"], "start", "end", max_gap).collect()
        )
        == expected
    )


def test_does_not_merge_intervals_one_microsecond_beyond_max_gap(spark):
    max_gap = timedelta(hours=36)
    timestamps = [
        START,
        START + max_gap,
        START + 2 * max_gap + timedelta(microseconds=1),
    ]
    intervals_df = make_df(
        spark,
        "key int, start timestamp_ntz, end timestamp_ntz",
        [(1, ts, ts) for ts in timestamps],
    )
    merged_df = merge_intervals(intervals_df, ["key"], "start", "end", max_gap)
    assert sorted(merged_df.collect()) == [
        (1, timestamps[0], timestamps[1]),
        (1, timestamps[2], timestamps[2]),
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = Random(5)
    rows = sorted(
        (rng.choice("aaab"), position, rng.randint(-9, 9)) for position in range(400)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group_rows = list(group)
        sums = list(accumulate(value for _, _, value in group_rows))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group_rows, sums, strict=True)
        ]

    df = make_df(spark, "name string, place int, value int", rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = add_running_totals(
            df, ["place"], {"sum": F.col("value")}, groups=["name"]
        )
    assert_rows(
        totals_df, expected, "name", "place", "value", "running_sum", "total_sum"
    )
