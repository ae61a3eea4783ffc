"""Mart tables maintained incrementally by merging extracts, including late-arriving and restated rows.

Each table stores partial aggregates that can be combined in any order, so any number of extracts is merged in
one pass. Only the affected partitions are rewritten, or none if the table appends change rows instead.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.money import AMOUNT, UNIT_PRICE_SUMS
from starloom.marts import customers, facts, research
from starloom.schema import (
    ACTIVITY,
    ORDERS,
    RESEARCH,
    Feed,
    extract_label,
    extract_labels,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import clean_extracts, in_extracts
from starloom.storage.layer import Draft, Snapshot
from starloom.storage.table import Table, by_period


@dataclass(frozen=True)
class QuarantineRule:
    """A quarantine `table` and the `pick` filter for staged rows whose merge key is incomplete."""

    table: Table
    pick: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergedTable:
    """A table into which each extract of a feed is merged exactly once.

    `summarize` aggregates staged rows to one row per key, and `combine` merges those partial aggregates, unless
    the table defines its own `aggregates`.
    """

    feed: Feed
    table: Table
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame] | None = None
    quarantine: QuarantineRule | None = None

    def pending(
        self, mart: Snapshot, report_dates: Iterable[date | None]
    ) -> list[date | None]:
        """Return the report dates that haven't been merged yet. None denotes the full report."""
        return [
            report_date
            for report_date in report_dates
            if extract_label(report_date) not in self._merged(mart)
        ]

    def merge(
        self, mart: Draft, raw_df: DataFrame, report_dates: Iterable[date | None]
    ) -> None:
        """Clean and merge the pending extracts among `report_dates`."""
        if pending_dates := self.pending(mart, report_dates):
            self.merge_staged(
                mart, clean_extracts(raw_df, self.feed, screened=True), pending_dates
            )

    def merge_staged(
        self, mart: Draft, staged_df: DataFrame, report_dates: Iterable[date | None]
    ) -> None:
        """Merge already cleaned rows for the pending extracts among `report_dates`."""
        pending_dates = self.pending(mart, report_dates)
        pending_df = staged_df.filter(in_extracts(pending_dates))
        writes = [
            partial(mart.upsert, self.table, self.summarize(pending_df), self.combine)
        ]
        if self.quarantine:
            invalid_df = self.quarantine.pick(pending_df).select(
                *self.quarantine.table.columns
            )
            writes.append(partial(mart.append, self.quarantine.table, invalid_df))
        run_concurrently(mart.spark, *writes)
        self._merged(mart).extend(extract_labels(pending_dates))

    def _merged(self, mart: Snapshot) -> list[str]:
        return mart.notes.setdefault(f"merged into {self.table.name}", [])


_SIGNED_SALES_COLUMNS = {
    "fact_date": "timestamp_ntz",
    "item_id": "bigint",
    "customer_id": "bigint",
    "price": AMOUNT,
    "quantity": "bigint",
    "payment_amount": AMOUNT,
    "status": "string",
}

# Always rebuilt in full, including order lines with null dates.
F_SIGNED_SALES = Table(
    "f_signed_sales",
    _SIGNED_SALES_COLUMNS,
    by_period("month", "fact_date"),
    ("fact_date",),
)

RUNNING_SALES = MergedTable(
    ORDERS,
    Table(
        "f_running_sales",
        {
            **_SIGNED_SALES_COLUMNS,
            "line_count": "bigint",
            **UNIT_PRICE_SUMS,
            "in_full_report": "boolean",
            "last_report_date": "date",
        },
        by_period("week", "fact_date"),
        ("fact_date",),
    ),
    facts.running_sales,
    facts.combine_running_sales,
    QuarantineRule(
        Table("undated_order_lines", ORDERS.stage_table.columns), facts.undated_rows
    ),
)

RUNNING_ACTIVITY = MergedTable(
    ACTIVITY,
    Table(
        "f_running_activity",
        {
            "action_id": "bigint",
            "fact_date": "timestamp_ntz",
            "activity_rows": "bigint",
            "click_number": "bigint",
        },
        by_period("month", "fact_date"),
    ),
    facts.running_activity,
    facts.combine_running_activity,
    QuarantineRule(
        Table("undated_activity", ACTIVITY.stage_table.columns), facts.undated_rows
    ),
)

_CUSTOMER_RECORD_TYPE = (
    "struct<date_time timestamp_ntz, report_date date, uniq_id string,"
    " first_name string, last_name string, city_id bigint>"
)
CURRENT_CUSTOMERS = MergedTable(
    ORDERS,
    Table(
        "d_customer_current",
        {
            "customer_id": "bigint",
            "latest": _CUSTOMER_RECORD_TYPE,
            "loaded": _CUSTOMER_RECORD_TYPE,
        },
        aggregates={"latest": "max(latest)", "loaded": "max(loaded)"},
    ),
    customers.latest_sightings,
)

MARKET_METRICS = MergedTable(
    RESEARCH,
    Table(
        "f_market",
        {
            "day": "date",
            "category_id": "bigint",
            "geo_id": "bigint",
            "sales_qty": "int",
            "sales_amt": "bigint",
            "report_date": "date",
            "deliveries": "bigint",
        },
        by_period("month", "day"),
        ("day",),
    ),
    research.latest_figures,
    research.combine_figures,
    QuarantineRule(
        Table("keyless_research", RESEARCH.stage_table.columns),
        research.keyless_figures,
    ),
)
