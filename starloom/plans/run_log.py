"""Persistent log of daily runs: the steps completed for each report date, and the dates that failed.

It is stored in the layer metadata (`notes`), so it is committed atomically with the rows it describes.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL
from starloom.operators.frames import create_literal_df, union_all
from starloom.plans.staging import (
    get_extract_log,
    get_extracts_through,
    contains_day,
    read_staged_extracts,
)
from starloom.plans.warehouse import Warehouse
from starloom.schema import (
    ACTIVITY,
    F_ACTIVITY,
    F_DAILY_SALES,
    FACTS,
    FEEDS,
    ORDERS,
    RESEARCH,
    Feed,
    extract_label,
    extract_labels,
)
from starloom.storage.layer import Draft, Snapshot

logger = logging.getLogger(__name__)

_FAILURES_KEY = "failed runs"
_PROCESSED_EXTRACTS_KEY = "order extracts in the dimensions"

_ENTRY_SCHEMA = (
    "report_date date, outcome string, step string, reason string, zero_quantity_lines bigint, too_long_rows bigint,"
    " customers_added bigint, items_added bigint"
)

# Per-row expressions, by table, that `build_run_report` sums into metrics.
_METRIC_EXPRS = {
    ORDERS.name: {"orders_staged": "1"},
    ACTIVITY.name: {"activity_staged": "1"},
    RESEARCH.name: {"research_staged": "1"},
    F_ACTIVITY.name: {"activity_facts": "1", "click_total": "click_number"},
    F_DAILY_SALES.name: {
        "sales_facts": "1",
        "net_amount": f"cast(payment_amount AS {TOTAL})",
    },
}


class Step(StrEnum):
    """The steps of a daily run that follow staging."""

    DIMENSIONS = "dimensions"
    FACTS = "facts"


@dataclass(frozen=True)
class Failure:
    """Details of why a step failed and wrote no rows for a report date."""

    step: Step
    reason: str
    zero_quantity_lines: int = 0
    too_long_rows: int = 0


def get_unstaged_dates(
    warehouse: Warehouse, feeds: Iterable[Feed], report_dates: Iterable[date]
) -> list[date]:
    """Return the report dates for which at least one of the feeds hasn't been staged."""
    stage = warehouse.stage.snapshot()
    logs = [get_extract_log(stage, feed) for feed in feeds]
    return [
        day
        for day in report_dates
        if any(extract_label(day) not in log for log in logs)
    ]


def get_pending_dates(
    warehouse: Warehouse, step: Step, report_dates: Iterable[date]
) -> list[date]:
    """Return the report dates for which the step hasn't completed since its input was last staged."""
    stage = warehouse.stage.snapshot()
    completed = warehouse.mart.snapshot().notes.get(step, {})
    return [
        day
        for day in report_dates
        if completed.get(extract_label(day), {}).get("input")
        != _get_input_version(stage, step, day)
    ]


def record_step_completion(
    mart: Draft,
    step: Step,
    report_dates: Iterable[date],
    stage: Snapshot,
    **metrics: int,
) -> None:
    """Mark the step complete for these dates at their input version in `stage`, and clear its previous failures.

    For dates processed as one batch, `metrics` are recorded under the first date only.
    """
    for day in report_dates:
        label = extract_label(day)
        mart.notes.setdefault(step, {})[label], metrics = {
            "input": _get_input_version(stage, step, day),
            **metrics,
        }, {}
        if mart.notes.get(_FAILURES_KEY, {}).get(label, {}).get("step") == step:
            del mart.notes[_FAILURES_KEY][label]


def record_failures(mart: Draft, failures: Mapping[date, Failure]) -> None:
    """Record the step and reason for each failed date."""
    for day, failure in failures.items():
        logger.warning("%s: no %s were written: %s", day, failure.step, failure.reason)
        mart.notes.setdefault(_FAILURES_KEY, {})[extract_label(day)] = asdict(failure)


def get_unprocessed_extracts(
    mart: Snapshot, stage: Snapshot, end_date: date
) -> list[str]:
    """Return the order extracts through `end_date` not yet processed into the customer and item dimensions."""
    processed = mart.notes.get(_PROCESSED_EXTRACTS_KEY, {})
    log = get_extracts_through(stage, ORDERS, end_date)
    return [
        label for label, entry in log.items() if processed.get(label) != entry["serial"]
    ]


def mark_extracts_processed(
    mart: Draft, stage: Snapshot, labels: Iterable[str]
) -> None:
    """Mark these order extracts as fully processed into the dimensions."""
    log = get_extract_log(stage, ORDERS)
    mart.notes.setdefault(_PROCESSED_EXTRACTS_KEY, {}).update(
        {label: log[label]["serial"] for label in labels if label in log}
    )


def reset_processed_extracts(mart: Draft) -> None:
    """Force the next dimension step to reprocess all extracts after a dimension is overwritten."""
    mart.notes.get(_PROCESSED_EXTRACTS_KEY, {}).clear()


def get_failed_runs(warehouse: Warehouse) -> dict[date, str]:
    """Return the failure reason for each report date whose last run was aborted."""
    failures = warehouse.mart.snapshot().notes.get(_FAILURES_KEY, {})
    return {
        date.fromisoformat(label): failure["reason"]
        for label, failure in failures.items()
    }


def build_run_report(warehouse: Warehouse, report_dates: Sequence[date]) -> DataFrame:
    """Return one row per date with its outcome ('committed', 'aborted' or 'pending'), failure details and metrics."""
    stage = warehouse.stage.snapshot()
    mart = warehouse.mart.snapshot()
    labels = extract_labels(report_dates)

    def build_entry(label: str) -> dict:
        failure = mart.notes.get(_FAILURES_KEY, {}).get(label, {})
        outcome = (
            "aborted"
            if failure
            else "committed" if label in mart.notes.get(Step.FACTS, {}) else "pending"
        )
        dimension_metrics = mart.notes.get(Step.DIMENSIONS, {}).get(label, {})
        return {
            "report_date": label,
            "outcome": outcome,
            **failure,
            **dimension_metrics,
        }

    tables = {feed.name: read_staged_extracts(stage, feed, labels) for feed in FEEDS}
    tables |= {fact.name: mart.read(fact, labels) for fact in FACTS}
    metric_dfs = (
        tables[table].selectExpr(
            "report_date", *(f"{expr} AS {name}" for name, expr in metrics.items())
        )
        for table, metrics in _METRIC_EXPRS.items()
    )
    metric_names = [name for metrics in _METRIC_EXPRS.values() for name in metrics]
    totals_df = (
        union_all(metric_dfs)
        .groupBy("report_date")
        .agg(*(F.sum(name).alias(name) for name in metric_names))
    )
    return (
        create_literal_df(warehouse.spark, map(build_entry, labels), _ENTRY_SCHEMA)
        .join(totals_df, "report_date", "left")
        .fillna(0)
    )


def _get_input_version(stage: Snapshot, step: Step, day: date) -> int:
    """Return a version that changes when the date's extracts (or, for facts, earlier ones with that day) are staged."""
    return sum(
        entry["serial"]
        for feed in FEEDS
        for label, entry in get_extracts_through(stage, feed, day).items()
        if label == extract_label(day)
        or (step is Step.FACTS and contains_day(entry, day))
    )
