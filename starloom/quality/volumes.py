"""Detect days on which a feed has no data or an anomalous row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null, union_all
from starloom.schema import Feed


def detect_volume_anomalies(
    staged: Mapping[Feed, DataFrame],
    lookback_weeks: int = 8,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each day's row count with the median for the same weekday over the previous `lookback_weeks`.

    Missing days are filled with zero counts, so the windows see exactly one row per table and day.
    """
    days_df = union_all(
        df.select(F.lit(feed.name).alias("table_name"), "day")
        for feed, df in staged.items()
    )
    table_window = Window.partitionBy("table_name").orderBy("day")
    daily_counts_df = (
        filter_not_null(days_df, "day")
        .groupBy("table_name", "day")
        .count()
        .withColumn(
            "span",
            F.coalesce(F.datediff(F.lead("day").over(table_window), "day"), F.lit(1)),
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "table_name",
            "date_add(day, later) AS day",
            "if(later = 0, count, 0) AS row_count",
        )
    )
    lookback_window = (
        Window.partitionBy("table_name", F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-lookback_weeks, -1)
    )
    baseline = F.when(
        F.count("*").over(lookback_window) == lookback_weeks,
        F.percentile("row_count", 0.5).over(lookback_window),
    )
    status_expr = f"""CASE WHEN row_count = 0 THEN 'missing'
                       WHEN baseline IS NULL THEN 'unknown'
                       WHEN row_count < {min_ratio} * baseline THEN 'low'
                       WHEN row_count > {max_ratio} * baseline THEN 'high'
                       ELSE 'normal' END"""
    return daily_counts_df.withColumn("baseline", baseline).withColumn(
        "verdict", F.expr(status_expr)
    )
