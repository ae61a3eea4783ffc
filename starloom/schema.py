"""Warehouse data model: three feeds with their staging tables, three dimension tables and two fact tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from starloom.functions.money import AMOUNT, SHIPPED
from starloom.storage.table import Partitioning, Table, by_period

# Metadata columns that the exporter adds to log feeds: the row number and the deduplication key.
TECHNICAL_COLUMNS = {"id": "bigint", "uniq_id": "string"}

# Maximum lengths of the string columns, in characters.
TEXT_LIMITS = {
    "city_name": 100,
    "first_name": 100,
    "last_name": 100,
    "item_name": 150,
    "status": 50,
}

# Appended to a feed's name to identify its daily incremental extracts.
INCREMENT_SUFFIX = "_inc"

FULL_EXTRACT = "full"
BY_EXTRACT = Partitioning(
    "extract", f"coalesce(cast(report_date AS string), '{FULL_EXTRACT}')"
)


def extract_label(report_date: date | None) -> str:
    """Return the partition value for an extract; `report_date` is None for the full extract."""
    return report_date.isoformat() if report_date else FULL_EXTRACT


def extract_date(partition_value: str) -> date | None:
    """Parse the report date from a partition value, returning None for the full extract."""
    return (
        None if partition_value == FULL_EXTRACT else date.fromisoformat(partition_value)
    )


def extract_labels(report_dates: Iterable[date | None]) -> list[str]:
    """Return the partition value for each report date."""
    return [extract_label(report_date) for report_date in report_dates]


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a source feed. `defaults` applies only to columns missing from an extract, not to nulls."""

    name: str
    columns: Mapping[str, str]
    time_column: str = "date_time"
    has_delivery_key: bool = True
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def increment_name(self) -> str:
        """The source name of the feed's daily incremental extracts."""
        return self.name + INCREMENT_SUFFIX

    @property
    def delivered_columns(self) -> dict[str, str]:
        """The source schema as sent by the report service, including any metadata columns."""
        return {**(TECHNICAL_COLUMNS if self.has_delivery_key else {}), **self.columns}

    @cached_property
    def stage_table(self) -> Table:
        """The staging table: the feed's columns plus each row's report date and event date."""
        return Table(
            self.name,
            {**self.columns, "report_date": "date", "day": "date"},
            BY_EXTRACT,
        )

    @cached_property
    def stage_months(self) -> Table:
        """The staging table partitioned by month, used for the full extract and compacted extracts."""
        return replace(
            self.stage_table, partitioning=by_period("month", "day", gathered=False)
        )


ORDERS = Feed(
    "user_order_log",
    {
        "date_time": "timestamp_ntz",
        "city_id": "bigint",
        "city_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "item_id": "bigint",
        "item_name": "string",
        "quantity": "int",
        "payment_amount": AMOUNT,
        "status": "string",
    },
    defaults={"status": SHIPPED},
)
ACTIVITY = Feed(
    "user_activity_log",
    {
        "date_time": "timestamp_ntz",
        "action_id": "bigint",
        "customer_id": "bigint",
        "quantity": "bigint",
    },
)
RESEARCH = Feed(
    "customer_research",
    {
        "date_id": "timestamp_ntz",
        "category_id": "bigint",
        "geo_id": "bigint",
        "sales_qty": "int",
        "sales_amt": "bigint",
    },
    time_column="date_id",
    has_delivery_key=False,
)
FEEDS = (ORDERS, ACTIVITY, RESEARCH)

RESPONSE_COLUMNS = {
    "request_id": "bigint",
    "attempt": "int",
    "report_date": "date",
    "received_at": "timestamp_ntz",
    "body": "string",
}

# Schemas of the tables in a source directory. The full extract omits the columns that have a default.
DELIVERED_TABLES = {
    **{
        feed.name: {
            name: sql_type
            for name, sql_type in feed.delivered_columns.items()
            if name not in feed.defaults
        }
        for feed in FEEDS
    },
    **{
        feed.increment_name: {**feed.delivered_columns, "report_date": "date"}
        for feed in FEEDS
    },
    "report_responses": RESPONSE_COLUMNS,
    "extract_files": {
        "file_path": "string",
        "stored_at": "timestamp_ntz",
        "file_text": "string",
    },
}

D_CALENDAR = Table(
    "d_calendar",
    {
        "date_id": "bigint",
        "fact_date": "timestamp_ntz",
        "day_num": "int",
        "month_num": "int",
        "month_name": "string",
        "year_num": "int",
    },
)
D_CUSTOMER = Table(
    "d_customer",
    {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
    },
    sort_by=("customer_id",),
)
D_ITEM = Table(
    "d_item", {"item_id": "bigint", "item_name": "string"}, sort_by=("item_id",)
)

# Full-load sales are partitioned into roughly monthly ranges so that old dates can be read or expired independently.
_BY_RUN_OR_KEY_RANGE = Partitioning(
    "extract",
    f"coalesce(cast(report_date AS string), concat_ws('-', '{FULL_EXTRACT}', string(date_id div 32)))",
)

# In both fact tables, report_date identifies the daily run that loaded the row; it is null for the full load.
F_ACTIVITY = Table(
    "f_activity",
    {
        "action_id": "bigint",
        "date_id": "bigint",
        "click_number": "bigint",
        "report_date": "date",
    },
    BY_EXTRACT,
    ("date_id",),
)
F_DAILY_SALES = Table(
    "f_daily_sales",
    {
        "date_id": "bigint",
        "item_id": "bigint",
        "customer_id": "bigint",
        "price": AMOUNT,
        "quantity": "bigint",
        "payment_amount": AMOUNT,
        "status": "string",
        "report_date": "date",
    },
    _BY_RUN_OR_KEY_RANGE,
    ("date_id",),
)
DIMENSIONS = (D_CALENDAR, D_CUSTOMER, D_ITEM)
FACTS = (F_ACTIVITY, F_DAILY_SALES)
STAR_TABLES = DIMENSIONS + FACTS

# Paid order lines with zero quantity, and therefore no unit price, partitioned by the run that detected them.
ZERO_QUANTITY_LINES = Table(
    "zero_quantity_lines",
    {
        "date_time": "timestamp_ntz",
        "item_id": "bigint",
        "customer_id": "bigint",
        "payment_amount": AMOUNT,
        "report_date": "date",
    },
    BY_EXTRACT,
)
