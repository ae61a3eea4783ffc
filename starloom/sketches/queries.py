"""Entry points that run approximate queries on a directory of source extracts. Input rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null
from starloom.plans.warehouse import Warehouse
from starloom.schema import ACTIVITY, ORDERS
from starloom.sketches.bloom import build_filter, probe_filter
from starloom.sketches.distinct_customers import (
    DAILY_VISITORS,
    estimate_customers_per_city,
    update_visitor_sketches,
    estimate_rolling_visitors,
)
from starloom.sketches.heavy_keys import find_heavy_hitters
from starloom.sketches.quantiles import estimate_payment_quantiles
from starloom.sources.extracts import Deliveries, with_dates


def approx_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ordering customers per month and city, with monthly totals."""
    return estimate_customers_per_city(Deliveries(spark, data_dir).delivered(ORDERS))


def approx_rolling_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert daily sketches into `s_daily_visitors` and estimate 1-, 7- and 28-day active customers from them."""
    deliveries = Deliveries(spark, data_dir)
    with Warehouse(spark, target).mart.draft() as mart:
        for activity_df in (deliveries.full(ACTIVITY), deliveries.increments(ACTIVITY)):
            update_visitor_sketches(mart, with_dates(activity_df, ACTIVITY))
    return estimate_rolling_visitors(mart.read(DAILY_VISITORS))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order line payments per month and city."""
    return estimate_payment_quantiles(Deliveries(spark, data_dir).delivered(ORDERS))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, items and cities that account for at least 1% of order lines."""
    return find_heavy_hitters(
        Deliveries(spark, data_dir).delivered(ORDERS),
        ["customer_id", "item_id", "city_id"],
    )


def approx_redelivery_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the full extract's keys to `s_delivered_keys` and check incremental keys against it."""
    deliveries = Deliveries(spark, data_dir)
    full_df = deliveries.full(ORDERS)
    bloom_df = Warehouse(spark, target).mart.publish(
        "s_delivered_keys", build_filter(full_df, "uniq_id", full_df.count())
    )
    incoming_keys_df = (
        filter_not_null(deliveries.increments(ORDERS), "uniq_id")
        .groupBy("uniq_id")
        .agg(F.count("*").alias("copies"))
    )
    return probe_filter(incoming_keys_df, "uniq_id", bloom_df)
