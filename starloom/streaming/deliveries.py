"""Deduplicate streamed order lines, keeping the first record no matter how often or how late duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.frames import filter_not_null
from starloom.plans.warehouse import Warehouse
from starloom.schema import ORDERS
from starloom.storage.layer import Draft
from starloom.storage.table import Table
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    StreamOptions,
    start_appending,
    start_stream,
)

_LINE_COLUMNS = (
    "date_time",
    "customer_id",
    "item_id",
    "quantity",
    "payment_amount",
    "status",
)

FIRST_DELIVERIES = Table(
    "first_order_deliveries",
    {
        "uniq_id": "string",
        "report_date": "date",
        **{name: ORDERS.columns[name] for name in _LINE_COLUMNS},
    },
)
KEYLESS_LINES = Table("keyless_order_lines", {**ORDERS.columns, "report_date": "date"})


def start_first_deliveries(
    warehouse: Warehouse, lines: DataFrame, options: StreamOptions = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append one record per `uniq_id`, taken from its earliest extract, and quarantine lines with a null key.

    Previously seen keys are kept in the state store, so a batch's cost depends on its own size, not on the
    history. An aggregation is used instead of `dropDuplicates`, which would shuffle all duplicates of a hot key
    to one task and keep an arbitrary one. A key is new when its first and last batch times are equal.
    """
    record = F.struct("batch_time", "report_date", *_LINE_COLUMNS)
    first_seen_df = (
        filter_not_null(lines, "uniq_id")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("uniq_id")
        .agg(F.min(record).alias("first"), F.max("batch_time").alias("last_batch_time"))
    )

    def process_batch(stage: Draft, updates_df: DataFrame) -> None:
        new_df = updates_df.filter("first.batch_time = last_batch_time")
        stage.append(
            FIRST_DELIVERIES, new_df.select("uniq_id", "first.*").drop("batch_time")
        )

    return [
        start_stream(
            first_seen_df,
            warehouse.stage,
            FIRST_DELIVERIES.name,
            process_batch,
            options,
            stateful=True,
        ),
        start_appending(
            lines.filter("uniq_id IS NULL"),
            warehouse.quarantine,
            KEYLESS_LINES,
            options,
        ),
    ]
