"""Report service health checks: request latency, late-arriving rows and orphaned files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.sources.extracts import StagedFeeds
from starloom.sources.manifests import (
    filter_terminal_responses,
    get_first_terminal_responses,
)

# Maps each request status (`verdict`) to the output column that counts it.
_STATUS_COUNT_COLUMNS = {
    "success": "succeeded",
    "not_found": "not_found",
    "bad_response": "bad_responses",
    "timed_out": "timed_out",
}


def summarize_request_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count request outcomes by first response date, with the mean poll count and longest wait for successes."""
    wait_seconds_expr = "if(verdict = 'success', timestampdiff(SECOND, first_answered_at, received_at), NULL)"
    return (
        get_first_terminal_responses(responses_df)
        .groupBy(F.to_date("first_answered_at").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            *(
                F.count_if(F.col("verdict") == status).alias(name)
                for status, name in _STATUS_COUNT_COLUMNS.items()
            ),
            F.expr("avg(if(verdict = 'success', attempt, NULL)) AS mean_polls"),
            F.expr(f"max({wait_seconds_expr}) AS longest_wait_seconds"),
        )
    )


def find_orphaned_files(responses_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the stored files that no successful response references and that will therefore never be loaded."""
    referenced_df = (
        filter_terminal_responses(responses_df)
        .selectExpr("explode(map_values(paths)) AS file_path")
        .distinct()
    )
    return files_df.select("file_path", "stored_at").join(
        referenced_df, "file_path", "left_anti"
    )


def profile_lateness(increments: StagedFeeds) -> DataFrame:
    """Count rows per feed and `days_late`, with the cumulative share of dated rows arriving within that delay.

    Early rows have a negative `days_late`. Rows without a date have a null `days_late` and a null share.
    """
    delays_df = union_all(
        df.select(
            F.lit(feed.name).alias("table_name"),
            F.datediff("report_date", "day").alias("days_late"),
        )
        for feed, df in increments.items()
    )
    feed_window = Window.partitionBy("table_name")
    dated_count = F.expr("if(days_late IS NULL, NULL, row_count)")
    cumulative_share = F.sum(dated_count).over(
        feed_window.orderBy(F.asc_nulls_first("days_late"))
    ) / F.sum(dated_count).over(feed_window)
    delay_counts_df = delays_df.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    return delay_counts_df.withColumn("caught_share", cumulative_share)
