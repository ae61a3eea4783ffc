"""Entry points that run data quality audits on a directory of delivered extracts."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dedup import get_duplicate_key_rows
from starloom.operators.frames import union_all
from starloom.plans.warehouse import Warehouse
from starloom.quality.bookings import reconcile_daily_loads, find_unloaded_lines
from starloom.quality.deliveries import (
    profile_columns,
    find_redeliveries,
    summarize_duplicate_keys,
    reconcile_staging_counts,
)
from starloom.quality.dimension_keys import (
    find_ambiguous_keys,
    find_missing_keys,
    classify_new_keys,
)
from starloom.quality.repeated_days import find_extra_calendar_keys
from starloom.quality.service import (
    profile_lateness,
    summarize_request_outcomes,
    find_orphaned_files,
)
from starloom.quality.volumes import detect_volume_anomalies
from starloom.schema import ACTIVITY, FEEDS, ORDERS
from starloom.sources.extracts import DELIVERY_KEY, Deliveries, clean_matching_rows


def stage_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the counts of rows read, dropped for a duplicate key and inserted during staging."""
    deliveries = Deliveries(spark, data_dir)
    return reconcile_staging_counts(
        {feed: deliveries.delivered(feed) for feed in FEEDS}
    )


def repeated_key_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the duplicate-key order lines that staging drops in `repeated_order_lines` and return a summary."""
    duplicates_df = get_duplicate_key_rows(
        Deliveries(spark, data_dir).delivered(ORDERS), DELIVERY_KEY
    )
    return summarize_duplicate_keys(
        Warehouse(spark, target).quarantine.publish(
            "repeated_order_lines", duplicates_df
        )
    )


def redelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines staged more than once because a later extract redelivered them."""
    deliveries = Deliveries(spark, data_dir)
    return find_redeliveries(
        deliveries.staged_full(ORDERS), deliveries.staged_increments(ORDERS)
    )


def profile_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each raw order extract."""
    deliveries = Deliveries(spark, data_dir)
    daily_profile_df = profile_columns(
        deliveries.increments(ORDERS), per=["report_date"]
    )
    return union_all(
        [daily_profile_df, profile_columns(deliveries.full(ORDERS), per=[])]
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order and activity volume with a rolling baseline for the same weekday."""
    deliveries = Deliveries(spark, data_dir)
    return detect_volume_anomalies(
        {feed: deliveries.staged(feed) for feed in (ORDERS, ACTIVITY)}
    )


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys of the customer and item dimensions."""
    return find_ambiguous_keys(
        Deliveries(spark, data_dir).staged(ORDERS, screened=True)
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the increments' day, customer and item keys that are missing from the dimensions after a full load."""
    deliveries = Deliveries(spark, data_dir)
    return find_missing_keys(
        deliveries.full_report(), deliveries.daily_reports((ORDERS, ACTIVITY))
    )


def null_aware_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which new keys exact matching accepts and which are blocked by a null among the existing keys."""
    deliveries = Deliveries(spark, data_dir)
    feeds = (ORDERS, ACTIVITY)
    return classify_new_keys(
        deliveries.full_report(feeds), deliveries.daily_reports(feeds)
    )


def missed_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order lines that no daily run loads, with the reason."""
    deliveries = Deliveries(spark, data_dir)
    return find_unloaded_lines(
        deliveries.staged_increments(ORDERS), deliveries.report_dates((ORDERS,))
    )


def reconcile_reload_and_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between full reload and daily load amounts for each day."""
    deliveries = Deliveries(spark, data_dir)
    return reconcile_daily_loads(
        deliveries.staged_increments(ORDERS), deliveries.report_dates((ORDERS,))
    )


def repeated_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra calendar keys that exact matching creates across all runs, with the amount each duplicates."""
    deliveries = Deliveries(spark, data_dir)
    return find_extra_calendar_keys(
        {feed: deliveries.staged(feed) for feed in FEEDS}, deliveries.report_dates()
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival delays, to help choose how long to accept late-arriving data."""
    return profile_lateness(Deliveries(spark, data_dir).daily_reports())


def report_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report service's request outcomes and latency per day."""
    return summarize_request_outcomes(Deliveries(spark, data_dir).responses())


def unclaimed_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived CSV files that no successful response references."""
    deliveries = Deliveries(spark, data_dir)
    return find_orphaned_files(deliveries.responses(), deliveries.files())
