"""The activity and sales fact tables. Rows are aggregated by day before the calendar key lookup."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import midnight
from starloom.functions.money import (
    SHIPPED,
    UNIT_PRICE_SUMS,
    has_zero_divisor,
    mean_price,
    net_amount,
    unit_price_sums,
)
from starloom.marts.calendar import select_date_keys
from starloom.operators.frames import filter_not_null
from starloom.schema import F_ACTIVITY, F_DAILY_SALES, ZERO_QUANTITY_LINES

# Order line columns that no fact table uses.
DESCRIPTIVE_COLUMNS = ("city_id", "city_name", "first_name", "last_name", "item_name")

_SALES_KEY = ("fact_date", "item_id", "customer_id", "status")


def select_fact_columns(staged: DataFrame) -> DataFrame:
    """Prune a staged log to the columns that its fact table uses."""
    return staged.drop("uniq_id", *DESCRIPTIVE_COLUMNS)


def select_rows_to_load(
    staged: DataFrame,
    report_dates: Sequence[date],
    *,
    whole_day: bool = False,
    include_late_rows: bool = False
) -> DataFrame:
    """Select the staged rows loaded by the daily runs for `report_dates`, setting `report_date` to the run date.

    Each run loads the rows for its own date that had arrived by then; `include_late_rows` adds late-arriving
    rows. Unless `whole_day` is set, only rows timestamped exactly at midnight are loaded.
    """
    eligible = staged.filter(F.col("day").isin(list(report_dates)))
    if not include_late_rows:
        eligible = eligible.filter("report_date IS NULL OR report_date <= day")
    if not whole_day:
        eligible = eligible.filter(F.col("date_time") == midnight("day"))
    return eligible.withColumn("report_date", F.col("day"))


def as_shipped(lines: DataFrame) -> DataFrame:
    """Mark all order lines as shipped, since the full load does not distinguish refunds."""
    return lines.withColumn("status", F.lit(SHIPPED))


def sales_measures() -> list[Column]:
    """Return the additive order line aggregates, from which `with_price` derives the price."""
    return [
        F.count("*").alias("line_count"),
        *unit_price_sums(),
        F.sum("quantity").alias("quantity"),
        F.sum(net_amount()).alias("payment_amount"),
    ]


def with_price(totals: DataFrame) -> DataFrame:
    """Add `price`, the unweighted mean of the lines' unit prices."""
    return totals.withColumn("price", mean_price())


def build_sales_fact(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate price, units and payments by day, item, customer and status. Refunded payments are negative."""
    totals = lines.groupBy(
        "report_date", "day", "item_id", "customer_id", "status"
    ).agg(*sales_measures())
    return _with_date_id(with_price(totals), calendar).select(*F_DAILY_SALES.columns)


def build_activity_fact(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate clicks by action and day."""
    totals = activity.groupBy("report_date", "day", "action_id").agg(
        F.sum("quantity").alias("click_number")
    )
    return _with_date_id(totals, calendar).select(*F_ACTIVITY.columns)


def aggregate_signed_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales by event date regardless of arrival date, keeping the sums needed for incremental merges."""
    grouped = lines.withColumn("fact_date", midnight("day")).groupBy(*_SALES_KEY)
    return with_price(
        grouped.agg(
            *sales_measures(),
            F.bool_or(F.isnull("report_date")).alias("in_full_report"),
            F.max("report_date").alias("last_report_date"),
        )
    )


def running_sales(lines: DataFrame) -> DataFrame:
    """Apply `aggregate_signed_sales` to the lines with a non-null date."""
    return aggregate_signed_sales(filter_not_null(lines, "day"))


def combine_running_sales(sales: DataFrame) -> DataFrame:
    """Merge partial `running_sales` aggregates, as if their lines had been aggregated in one batch."""
    sum_cols = ("line_count", *UNIT_PRICE_SUMS, "quantity", "payment_amount")
    return with_price(
        sales.groupBy(*_SALES_KEY).agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.bool_or("in_full_report").alias("in_full_report"),
            F.max("last_report_date").alias("last_report_date"),
        )
    )


def running_activity(activity: DataFrame) -> DataFrame:
    """Count rows and sum clicks by action and event date regardless of arrival date, skipping null dates."""
    dated = filter_not_null(activity, "day").withColumn("fact_date", midnight("day"))
    return dated.groupBy("action_id", "fact_date").agg(
        F.count("*").alias("activity_rows"), F.sum("quantity").alias("click_number")
    )


def combine_running_activity(activity: DataFrame) -> DataFrame:
    """Merge partial `running_activity` aggregates."""
    return activity.groupBy("action_id", "fact_date").agg(
        F.sum("activity_rows").alias("activity_rows"),
        F.sum("click_number").alias("click_number"),
    )


def undated_rows(staged: DataFrame) -> DataFrame:
    """Return the rows with a null date, which the running facts exclude."""
    return staged.filter("day IS NULL")


def find_zero_quantity_lines(lines: DataFrame) -> DataFrame:
    """Return the paid zero-quantity lines, which `build_sales_fact` includes in the sums but not in the price."""
    return lines.filter(has_zero_divisor()).select(*ZERO_QUANTITY_LINES.columns)


def with_fact_date(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace a fact table's `date_id` with the midnight timestamp `fact_date`, and drop `report_date`."""
    columns = [
        "fact_date" if name == "date_id" else name
        for name in fact.columns
        if name != "report_date"
    ]
    return fact.join(calendar, "date_id", "left").select(*columns)


def _with_date_id(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Look up `date_id`. Dates missing from the calendar get a null key; duplicates fan out to one row per key."""
    return totals.join(select_date_keys(calendar), "day", "left")
