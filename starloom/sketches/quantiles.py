"""Approximate payment quantiles using mergeable sketches to avoid a full sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.frames import filter_not_null


def estimate_payment_quantiles(
    lines_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate payment percentiles (`p<n>`) per month and city, with relative rank error at most `1 / accuracy`."""
    quantiles = F.percentile_approx(
        "payment_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_not_null(lines_df, "day", "payment_amount")
        .groupBy(month_start("day").alias("month"), "city_id")
        .agg(F.count("*").alias("line_count"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percentile}": F.get("quantiles", index)
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
