"""Approximate distinct customer counts using HyperLogLog sketches, which merge without double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.operators.frames import filter_not_null
from starloom.storage.layer import Draft
from starloom.storage.table import Table

# 2**14 registers give a standard error of 0.8% and use at most 16 KB.
REGISTER_BITS = 14

DAILY_VISITORS = Table(
    "s_daily_visitors",
    {"day": "date", "sketch": "binary"},
    aggregates={"sketch": "hll_union_agg(sketch)"},
)


def estimate_customers_per_city(lines_df: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct customers per month and city. Monthly totals have a null `city_id`."""
    city_sketches_df = (
        filter_not_null(lines_df, "day", "city_id", "customer_id")
        .groupBy(month_start("day").alias("month"), "city_id")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        city_sketches_df.withColumn("city_id", F.expr("explode(array(city_id, NULL))"))
        .groupBy("month", "city_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def update_visitor_sketches(mart: Draft, activity_df: DataFrame) -> None:
    """Merge activity into the stored sketch for each event date. The upsert is idempotent."""
    valid_df = filter_not_null(activity_df, "day", "customer_id")
    sketches_df = valid_df.groupBy("day").agg(
        F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch")
    )
    mart.upsert(DAILY_VISITORS, sketches_df)


def estimate_rolling_visitors(
    sketches_df: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers over trailing n-day windows (`active_<n>d`) ending on each day with a sketch."""
    estimate_cols = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.expr(f"if(age < {days}, sketch, NULL)"))
        ).alias(f"active_{days}d")
        for days in window_sizes
    )
    return (
        sketches_df.selectExpr(
            "*", f"explode(sequence(0, {max(window_sizes) - 1})) AS age"
        )
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(F.min("age").alias("youngest"), *estimate_cols)
        .filter("youngest = 0")
        .drop("youngest")
    )
