"""Entry points that run the streaming jobs on a directory of deliveries.

Each function runs its stream until all available files are processed, then returns the job's output table.
When called again with the same `target` warehouse, it resumes from its checkpoint and processes only new
files. Without a `target`, it writes to a temporary warehouse in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.merges import F_SIGNED_SALES, RUNNING_ACTIVITY, RUNNING_SALES
from starloom.plans.warehouse import Warehouse
from starloom.schema import ACTIVITY, ORDERS
from starloom.session import MANY_FILES_SETTINGS, session_settings
from starloom.sources.csv_files import filter_feed_files
from starloom.sources.extracts import Deliveries
from starloom.streaming.csv_staging import get_stream_stage_table, start_csv_staging
from starloom.streaming.deliveries import FIRST_DELIVERIES, start_first_deliveries
from starloom.streaming.engagement import (
    VISIT_SESSIONS,
    read_order_visits,
    start_order_visits,
    start_visit_spells,
)
from starloom.streaming.facts import start_activity_fact, start_daily_sales
from starloom.streaming.items import CURRENT_ITEMS, start_item_dimension
from starloom.streaming.landing import LandingZone
from starloom.streaming.revenue import SLIDING_REVENUE, start_sliding_revenue
from starloom.streaming.sink import await_all


def stream_csv_landing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived activity CSV files to the warehouse's landing zone and stage each exactly once."""
    warehouse = Warehouse(spark, target)
    landing_zone = LandingZone(spark, f"{warehouse.path}/landing")
    landing_zone.deliver_files(
        filter_feed_files(Deliveries(spark, data_dir).files(), ACTIVITY)
    )
    with session_settings(spark, MANY_FILES_SETTINGS):
        await_all(start_csv_staging(warehouse, landing_zone.files(), ACTIVITY))
    return warehouse.stage.read(get_stream_stage_table(ACTIVITY))


def stream_daily_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the signed sales fact table from the daily order extracts, including late-arriving lines."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    await_all(start_daily_sales(warehouse, source.increments(ORDERS)))
    return warehouse.mart.read(RUNNING_SALES.table).select(*F_SIGNED_SALES.columns)


def stream_activity_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize the activity totals from the full report, then update them from the daily extracts."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    with warehouse.mart.draft() as mart:
        RUNNING_ACTIVITY.merge(mart, Deliveries(spark, data_dir).full(ACTIVITY), [None])
    await_all(start_activity_fact(warehouse, source.increments(ACTIVITY)))
    return warehouse.mart.read(RUNNING_ACTIVITY.table)


def stream_first_delivery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate order lines within and across extracts, keeping the first occurrence."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    await_all(*start_first_deliveries(warehouse, source.increments(ORDERS)))
    return warehouse.stage.read(FIRST_DELIVERIES)


def stream_item_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each item's latest name and first and last sale timestamps from all order lines."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    await_all(start_item_dimension(warehouse, source.delivered(ORDERS)))
    return warehouse.mart.read(CURRENT_ITEMS)


def stream_activity_to_order(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match the order and activity streams to identify order days that followed a recent visit."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    await_all(
        start_order_visits(
            warehouse, source.increments(ORDERS), source.increments(ACTIVITY)
        )
    )
    return read_order_visits(warehouse.mart)


def stream_sliding_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute net sales per city over seven-day sliding windows of the order stream."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    await_all(*start_sliding_revenue(warehouse, source.increments(ORDERS)))
    return warehouse.mart.read(SLIDING_REVENUE)


def stream_visit_spells(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cut each customer's activity in the full report into spells of continuous engagement."""
    warehouse = Warehouse(spark, target)
    source = Deliveries(spark, data_dir, streaming=True)
    await_all(start_visit_spells(warehouse, source.full(ACTIVITY)))
    return warehouse.mart.read(VISIT_SESSIONS)
