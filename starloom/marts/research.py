"""Deduplicate market research figures, where later deliveries supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null

KEY = ("day", "category_id", "geo_id")


def latest_figures(research: DataFrame) -> DataFrame:
    """Return the latest record for each day, category and city, with the number of records received."""
    return combine_figures(
        filter_not_null(research, *KEY).withColumn("deliveries", F.lit(1))
    )


def combine_figures(figures: DataFrame) -> DataFrame:
    """Keep the latest extract's record for each key, breaking ties by highest amount, then highest quantity."""
    combined = figures.groupBy(*KEY).agg(
        F.max(F.struct("report_date", "sales_amt", "sales_qty")).alias("latest"),
        F.sum("deliveries").alias("deliveries"),
    )
    return combined.select(
        *KEY, "latest.sales_qty", "latest.sales_amt", "latest.report_date", "deliveries"
    )


def keyless_figures(research: DataFrame) -> DataFrame:
    """Return the rows with a null in any key column, which `latest_figures` excludes."""
    return research.filter(" OR ".join(f"{name} IS NULL" for name in KEY))
