"""Incrementally update the running fact tables from streams of daily extracts, each delivered atomically."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.merges import RUNNING_ACTIVITY, RUNNING_SALES, MergedTable
from starloom.plans.staging import stage_increments
from starloom.plans.warehouse import Warehouse
from starloom.schema import ACTIVITY, ORDERS
from starloom.session import run_concurrently
from starloom.sources.extracts import clean_extracts, in_extracts, report_dates_of
from starloom.storage.layer import Draft
from starloom.storage.scratch import cached
from starloom.storage.table import Table
from starloom.streaming.sink import AVAILABLE_NOW, StreamOptions, start_stream


def start_daily_sales(
    warehouse: Warehouse, lines: DataFrame, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Stage each incoming order extract and merge it into `f_running_sales`."""

    def write_staging(staged_df: DataFrame, report_dates: list[date]) -> None:
        with warehouse.stage.draft() as draft:
            stage_increments(draft, {ORDERS: staged_df}, report_dates)

    def process_batch(mart: Draft, batch_df: DataFrame) -> None:
        report_dates = _get_new_report_dates(mart, batch_df, RUNNING_SALES)
        with cached(clean_extracts(batch_df, ORDERS).drop("uniq_id")) as staged_df:
            # Staging overwrites its report dates, so it is idempotent and safe to retry if the mart isn't committed.
            run_concurrently(
                warehouse.spark,
                partial(write_staging, staged_df, report_dates),
                partial(RUNNING_SALES.merge_staged, mart, staged_df, report_dates),
            )

    return start_stream(lines, warehouse.mart, "daily_sales", process_batch, options)


def start_activity_fact(
    warehouse: Warehouse, activity_df: DataFrame, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge each incoming activity extract into `f_running_activity`."""

    def process_batch(mart: Draft, batch_df: DataFrame) -> None:
        report_dates = _get_new_report_dates(mart, batch_df, RUNNING_ACTIVITY)
        with cached(clean_extracts(batch_df, ACTIVITY).drop("uniq_id")) as staged_df:
            RUNNING_ACTIVITY.merge_staged(mart, staged_df, report_dates)

    return start_stream(
        activity_df, warehouse.mart, "activity_fact", process_batch, options
    )


def _get_new_report_dates(
    mart: Draft, batch_df: DataFrame, fact: MergedTable
) -> list[date]:
    """Return the batch's report dates not yet merged into `fact`. Append redelivered extracts to `repeated_<feed>`."""
    report_dates = report_dates_of(batch_df)
    pending_dates = fact.pending(mart, report_dates)
    if duplicate_dates := set(report_dates) - set(pending_dates):
        mart.append(
            Table(f"repeated_{fact.feed.name}", dict(batch_df.dtypes)),
            batch_df.filter(in_extracts(duplicate_dates)),
        )
    return pending_dates
