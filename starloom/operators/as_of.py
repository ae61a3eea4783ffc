"""As-of matching on a timeline that stays parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import hour_index
from starloom.operators.frames import filter_not_null
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize, materialize_and_count

# Maximum number of rows of one key to scan in a single task.
ROWS_PER_TASK = 200_000


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `latest`: the key's last non-null `event` at or before each row's time, or null if there is none.

    `df` must have one row per key and non-null time. Keys with more than `rows_per_task` rows are split into
    hourly buckets that are processed independently. Each bucket is seeded with the last event of the
    preceding buckets, computed by a window over just one row per hour.
    """

    def last_event_over(*partition_cols: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(time_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last(event, ignorenulls=True).over(running_window)

    df, row_count = materialize_and_count(df)
    skewed_keys = (
        df.groupBy(*keys)
        .agg(F.expr(f"count(*) > {rows_per_task} AS _is_long"))
        .filter("_is_long")
    )
    if row_count <= rows_per_task or not skewed_keys.count():
        return df.withColumn("latest", last_event_over(*keys))

    flagged_df = lookup_join(df, materialize(skewed_keys), keys, "left")
    bucketed_df = flagged_df.withColumn(
        "_hour", F.when(F.col("_is_long"), hour_index(time_col))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_events = (
        filter_not_null(bucketed_df, "_hour")
        .groupBy(*keys, "_hour")
        .agg(
            F.max_by(event, F.when(event.isNotNull(), F.col(time_col))).alias(
                "_closing"
            )
        )
        .select(
            *keys,
            "_hour",
            F.last("_closing", ignorenulls=True)
            .over(preceding_window)
            .alias("_opening"),
        )
    )
    latest = F.coalesce(last_event_over(*keys, "_hour"), "_opening")
    return lookup_join(bucketed_df, seed_events, [*keys, "_hour"], "left").select(
        *df.columns, latest.alias("latest")
    )
