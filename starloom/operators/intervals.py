"""Merge overlapping or nearby time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart, summing all other columns.

    Intervals that start in the same time bucket of length `max_gap` always merge, so they are pre-aggregated.
    The window then processes one row per key and bucket, however many rows a key has.
    """
    gap_seconds = int(max_gap.total_seconds())
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    merge_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(
            F.sum(name).alias(name)
            for name in intervals.columns
            if name not in (*keys, start_col, end_col)
        ),
    ]
    bucket = F.expr(
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '0001-01-01', `{start_col}`) div {gap_seconds}"
    )
    bucketed_df = intervals.groupBy(*keys, bucket.alias("_slot")).agg(*merge_aggs)

    key_window = Window.partitionBy(*keys).orderBy("_slot")
    merge_cutoff = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    island_id = F.count_if("_breaks").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    islands_df = bucketed_df.withColumn(
        "_breaks", F.col(start_col) > merge_cutoff
    ).withColumn("_run", island_id)
    return islands_df.groupBy(*keys, "_run").agg(*merge_aggs).drop("_run")
