"""Entry points for individual load steps: one stage table, dimension or fact table at a time.

Each function writes to the warehouse at `target`, or to a temporary one in scratch space, and reads the
result back. It reads only the columns and writes only the tables that its output table depends on.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.marts.facts import (
    DESCRIPTIVE_COLUMNS,
    select_rows_to_load,
    select_fact_columns,
    with_fact_date,
)
from starloom.operators.frames import union_all
from starloom.plans import daily_load, full_load
from starloom.plans.matching import MatchingMode
from starloom.plans.staging import stage_full_report, stage_increments
from starloom.plans.warehouse import Warehouse
from starloom.schema import (
    ACTIVITY,
    D_CALENDAR,
    D_CUSTOMER,
    D_ITEM,
    F_ACTIVITY,
    F_DAILY_SALES,
    FEEDS,
    ORDERS,
    Feed,
)
from starloom.sources.extracts import Deliveries, clean_matching_rows
from starloom.storage.scratch import materialize, materialize_all
from starloom.storage.table import Table


def stage_orders_replace(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the orders stage table with the full report."""
    with Warehouse(spark, target).stage.draft() as stage:
        stage_full_report(stage, Deliveries(spark, data_dir).report_to_load((ORDERS,)))
    return stage.read(ORDERS.stage_table).select(*ORDERS.columns)


def stage_orders_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append every daily order extract to the stage table and return the appended rows."""
    deliveries = Deliveries(spark, data_dir)
    with Warehouse(spark, target).stage.draft() as stage:
        stage_increments(
            stage,
            deliveries.daily_reports((ORDERS,)),
            deliveries.report_dates((ORDERS,)),
        )
    return stage.last_written(ORDERS.stage_table).select("report_date", *ORDERS.columns)


def stage_activity_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the activity stage table with the full report, append every daily extract and return the table."""
    deliveries = Deliveries(spark, data_dir)
    with Warehouse(spark, target).stage.draft() as stage:
        stage_full_report(stage, {ACTIVITY: deliveries.staged_full(ACTIVITY)})
        stage_increments(
            stage,
            deliveries.daily_reports((ACTIVITY,)),
            deliveries.report_dates((ACTIVITY,)),
        )
    return stage.read(ACTIVITY.stage_table).select(*ACTIVITY.columns)


def build_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build `d_calendar` from the dates in the full report."""
    with Warehouse(spark, target).mart.draft() as mart:
        full_load.load_calendar(mart, Deliveries(spark, data_dir).full_report())
    return mart.read(D_CALENDAR)


def build_customer_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build `d_customer` from the full report."""
    with Warehouse(spark, target).mart.draft() as mart:
        full_load.load_customers(
            mart, Deliveries(spark, data_dir).staged_full(ORDERS, screened=True)
        )
    return mart.read(D_CUSTOMER)


def build_item_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build `d_item` from the full report."""
    with Warehouse(spark, target).mart.draft() as mart:
        full_load.load_items(mart, Deliveries(spark, data_dir).staged_full(ORDERS))
    return mart.read(D_ITEM)


def build_activity_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the calendar and `f_activity` from the full report."""
    report = full_load.prepare_fact_inputs(
        Deliveries(spark, data_dir).full_report(), ACTIVITY
    )
    with Warehouse(spark, target).mart.draft() as mart:
        full_load.load_calendar(mart, report)
        full_load.load_activity_fact(mart, report[ACTIVITY])
    return mart.read(F_ACTIVITY).drop("report_date")


def build_daily_sales_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the calendar and `f_daily_sales` from the full report, recording its zero-quantity order lines."""
    report = full_load.prepare_fact_inputs(
        Deliveries(spark, data_dir).full_report(), ORDERS
    )
    with Warehouse(spark, target).mart.draft() as mart:
        full_load.load_calendar(mart, report)
        full_load.load_sales_fact(mart, report[ORDERS])
    return mart.read(F_DAILY_SALES).drop("report_date")


def extend_calendar(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extend the calendar from all extracts with exact matching, building it if absent; return the added rows."""
    deliveries = Deliveries(spark, data_dir)

    def get_latest_timestamp_per_day(feed: Feed) -> DataFrame:
        per_day = deliveries.staged(feed).groupBy("report_date", "day")
        return per_day.agg(F.max(feed.time_column).alias(feed.time_column))

    staged = materialize_all(
        {feed: get_latest_timestamp_per_day(feed) for feed in FEEDS}
    )
    with Warehouse(spark, target).mart.draft() as mart:
        if not mart.has(D_CALENDAR):
            full_load.load_calendar(
                mart,
                {feed: df.filter("report_date IS NULL") for feed, df in staged.items()},
            )
        daily_load.add_days(mart, staged, MatchingMode.EXACT)
    return mart.last_written(D_CALENDAR)


def extend_customer_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the customers that are NOT IN `d_customer`, building it if absent; return the added rows."""
    return _extend_dimension(
        Deliveries(spark, data_dir),
        target,
        D_CUSTOMER,
        full_load.load_customers,
        daily_load.add_customers,
    )


def extend_item_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the items that are NOT IN `d_item`, building it if absent; return the added rows."""
    return _extend_dimension(
        Deliveries(spark, data_dir),
        target,
        D_ITEM,
        full_load.load_items,
        daily_load.add_items,
    )


def append_activity_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every report date into `f_activity` and return the appended rows with their fact date."""
    return _append_facts(
        Deliveries(spark, data_dir),
        target,
        ACTIVITY,
        F_ACTIVITY,
        daily_load.book_activity,
    )


def append_daily_sales_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every report date into `f_daily_sales` and return the appended rows with their fact date."""
    return _append_facts(
        Deliveries(spark, data_dir),
        target,
        ORDERS,
        F_DAILY_SALES,
        daily_load.book_sales,
    )


def _extend_dimension(
    deliveries: Deliveries,
    target: str | None,
    dimension: Table,
    load: Callable,
    add: Callable,
) -> DataFrame:
    with Warehouse(deliveries.spark, target).mart.draft() as mart:
        if mart.has(dimension):
            add(mart, deliveries.staged(ORDERS), MatchingMode.EXACT)
        else:
            load(mart, deliveries.staged_full(ORDERS, screened=dimension is D_CUSTOMER))
            add(mart, deliveries.staged_increments(ORDERS), MatchingMode.EXACT)
    return mart.last_written(dimension)


def _append_facts(
    deliveries: Deliveries, target: str | None, feed: Feed, fact: Table, load: Callable
) -> DataFrame:
    report_dates = deliveries.report_dates((feed,))
    is_on_report_date = F.col("day").isin(report_dates)
    early_arrivals_df = clean_matching_rows(
        deliveries.full(feed).drop(*DESCRIPTIVE_COLUMNS), feed, is_on_report_date
    )
    increments_df = deliveries.staged_increments(feed).filter(is_on_report_date)
    source_df = materialize(
        select_fact_columns(union_all([increments_df, early_arrivals_df]))
    )
    with Warehouse(deliveries.spark, target).mart.draft() as mart:
        daily_load.add_days(mart, {feed: source_df}, MatchingMode.MIDNIGHT)
        load(mart, select_rows_to_load(source_df, report_dates), report_dates)
    return with_fact_date(mart.last_written(fact), mart.read(D_CALENDAR))
