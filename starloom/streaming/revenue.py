"""Net sales per city over multi-day sliding windows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import is_within_allowed_lateness
from starloom.functions.money import TOTAL, net_amount, total_amount
from starloom.plans.warehouse import Warehouse
from starloom.schema import ORDERS
from starloom.sources.extracts import with_dates
from starloom.storage.layer import Draft
from starloom.storage.table import Table, by_period
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    StreamOptions,
    start_appending,
    start_stream,
)

SLIDING_REVENUE = Table(
    "f_sliding_revenue",
    {
        "window_start": "date",
        "city_id": "bigint",
        "line_count": "bigint",
        "net_amount": TOTAL,
    },
    by_period("month", "window_start"),
)
UNTIMELY_LINES = Table("untimely_order_lines", ORDERS.stage_table.columns)


def start_sliding_revenue(
    warehouse: Warehouse,
    lines: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
    window_days: int = 7,
) -> list[StreamingQuery]:
    """Upsert totals for sliding windows starting each midnight, and quarantine late or undated lines.

    The state has one row per day and city, so it stays small regardless of input volume.
    """
    lines = with_dates(lines, ORDERS)
    totals_df = (
        lines.filter(is_within_allowed_lateness())
        .groupBy(F.window("date_time", f"{window_days} days", "1 day"), "city_id")
        .agg(
            F.count("*").alias("line_count"),
            total_amount(net_amount()).alias("net_amount"),
        )
        .withColumn("window_start", F.to_date("window.start"))
        .drop("window")
    )

    def process_batch(mart: Draft, updates_df: DataFrame) -> None:
        mart.upsert(SLIDING_REVENUE, updates_df, _get_latest_totals)

    in_memory_options = replace(options, large_state=False)
    return [
        start_stream(
            totals_df,
            warehouse.mart,
            SLIDING_REVENUE.name,
            process_batch,
            in_memory_options,
            stateful=True,
        ),
        start_appending(
            lines.filter(~is_within_allowed_lateness()),
            warehouse.quarantine,
            UNTIMELY_LINES,
            options,
        ),
    ]


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    """Return the latest totals per window and city. `line_count` only increases, so the highest is the latest."""
    return totals.groupBy("window_start", "city_id").agg(
        F.max("line_count").alias("line_count"),
        F.max_by("net_amount", "line_count").alias("net_amount"),
    )
