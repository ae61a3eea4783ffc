"""Build the warehouse from scratch using a single full report."""

from functools import partial

from pyspark.sql import DataFrame

from starloom.errors import IntegrityError
from starloom.marts.calendar import build_calendar
from starloom.marts.customers import get_customer_names
from starloom.marts.facts import (
    build_activity_fact,
    as_shipped,
    select_fact_columns,
    build_sales_fact,
    find_zero_quantity_lines,
)
from starloom.marts.items import latest_item_names
from starloom.plans.matching import MatchingMode
from starloom.plans.run_log import reset_processed_extracts, mark_extracts_processed
from starloom.plans.staging import get_logged_days, stage_full_report
from starloom.plans.warehouse import Warehouse, check_calendar_keys
from starloom.quality.constraints import NULL_KEY, list_violations
from starloom.schema import (
    ACTIVITY,
    D_CALENDAR,
    D_CUSTOMER,
    D_ITEM,
    F_ACTIVITY,
    F_DAILY_SALES,
    FACTS,
    FEEDS,
    FULL_EXTRACT,
    ORDERS,
    ZERO_QUANTITY_LINES,
    Feed,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import Deliveries, StagedFeeds
from starloom.storage.layer import Draft
from starloom.storage.scratch import materialize_all


def run_full_load(
    warehouse: Warehouse,
    report: StagedFeeds,
    matching: MatchingMode = MatchingMode.EXACT,
    *,
    strict: bool = False,
) -> None:
    """Recreate the staging and mart layers from a full report.

    Nothing is committed until all eight tables are written and the keys are validated, so a failed load
    leaves the existing warehouse intact. If the job crashes between the two layers' commits, daily loads
    are blocked until it is rerun. `strict` also fails on zero quantities and strings that exceed their length limit.
    """
    with warehouse.recreate() as (stage, mart):
        stage_full_report(stage, report)
        staged = {feed: stage.read(feed.stage_table) for feed in FEEDS}
        if strict:
            _raise_on_violations(staged[ORDERS])
        run_concurrently(
            warehouse.spark,
            partial(
                load_calendar_and_facts, mart, staged, matching, get_logged_days(stage)
            ),
            partial(load_customers, mart, staged[ORDERS]),
            partial(load_items, mart, staged[ORDERS]),
        )
        check_calendar_keys(mart)
        mark_extracts_processed(mart, stage, [FULL_EXTRACT])


def load_if_empty(
    warehouse: Warehouse,
    deliveries: Deliveries,
    matching: MatchingMode = MatchingMode.EXACT,
) -> None:
    """Load the delivered full report, unless doing so would overwrite existing warehouse data."""
    if warehouse.is_empty():
        run_full_load(warehouse, deliveries.report_to_load(), matching)


def prepare_fact_inputs(report: StagedFeeds, *fact_feeds: Feed) -> StagedFeeds:
    """Prepare a full report for building facts from `fact_feeds` without staging it.

    Both the calendar and a fact table read each of these feeds, so the required columns are materialized once.
    The other feeds are reduced to their distinct days.
    """
    return materialize_all(
        {
            feed: (
                select_fact_columns(df)
                if feed in fact_feeds
                else df.select("day").distinct()
            )
            for feed, df in report.items()
        }
    )


def load_calendar_and_facts(
    mart: Draft,
    staged: StagedFeeds,
    matching: MatchingMode = MatchingMode.EXACT,
    days: StagedFeeds | None = None,
) -> None:
    """Write the calendar, then both fact tables, which need its keys. Pass the staged `days` to avoid a scan."""
    load_calendar(mart, days or staged, matching)
    run_concurrently(
        mart.spark,
        partial(load_sales_fact, mart, staged[ORDERS]),
        partial(load_activity_fact, mart, staged[ACTIVITY]),
    )


def load_calendar(
    mart: Draft, staged: StagedFeeds, matching: MatchingMode = MatchingMode.EXACT
) -> None:
    """Overwrite `d_calendar`. Null dates get a calendar row only with exact matching.

    Raises `IntegrityError` if the mart contains facts and the existing date keys are not preserved.
    """
    previous_calendar_df = (
        mart.read(D_CALENDAR) if any(mart.labels(fact) for fact in FACTS) else None
    )
    mart.replace(
        D_CALENDAR, build_calendar(staged, keep_undated=matching is MatchingMode.EXACT)
    )
    if (
        previous_calendar_df is not None
        and not previous_calendar_df.subtract(mart.read(D_CALENDAR)).isEmpty()
    ):
        raise IntegrityError(
            "the new calendar changes the keys of the stored facts; run a full load instead"
        )


def load_customers(mart: Draft, lines: DataFrame) -> None:
    """Overwrite `d_customer`."""
    mart.replace(D_CUSTOMER, get_customer_names(lines))
    reset_processed_extracts(mart)


def load_items(mart: Draft, lines: DataFrame) -> None:
    """Overwrite `d_item`."""
    mart.replace(D_ITEM, latest_item_names(lines))
    reset_processed_extracts(mart)


def load_activity_fact(mart: Draft, activity: DataFrame) -> None:
    """Overwrite `f_activity`, using date keys from the draft's calendar."""
    mart.replace(F_ACTIVITY, build_activity_fact(activity, mart.read(D_CALENDAR)))


def load_sales_fact(mart: Draft, lines: DataFrame) -> None:
    """Overwrite `f_daily_sales`, using date keys from the draft's calendar, and the zero-quantity lines table."""
    run_concurrently(
        mart.spark,
        partial(
            mart.replace,
            F_DAILY_SALES,
            build_sales_fact(as_shipped(lines), mart.read(D_CALENDAR)),
        ),
        partial(mart.replace, ZERO_QUANTITY_LINES, find_zero_quantity_lines(lines)),
    )


def _raise_on_violations(lines: DataFrame) -> None:
    violations_df = list_violations(lines).filter(f"rule != '{NULL_KEY}'")
    if violation_counts := sorted(
        violations_df.groupBy("rule", "column_name").count().collect()
    ):
        raise IntegrityError(
            "; ".join(
                f"{rule}: {column} on {count} order lines"
                for rule, column, count in violation_counts
            )
        )
