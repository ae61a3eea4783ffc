"""Maintain the latest name of each item from a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.marts.items import LIFETIME_AGGREGATES, item_lifetimes
from starloom.plans.warehouse import Warehouse
from starloom.storage.layer import Draft
from starloom.storage.table import Table
from starloom.streaming.sink import AVAILABLE_NOW, StreamOptions, start_stream

CURRENT_ITEMS = Table(
    "d_item_current",
    {
        "item_id": "bigint",
        "item_name": "string",
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
    aggregates=LIFETIME_AGGREGATES,
)


def start_item_dimension(
    warehouse: Warehouse, lines: DataFrame, options: StreamOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert `d_item_current`. Names are selected by event time, so a late row cannot restore a stale name."""

    def process_batch(mart: Draft, batch_df: DataFrame) -> None:
        mart.upsert(CURRENT_ITEMS, item_lifetimes(batch_df))

    return start_stream(
        lines, warehouse.mart, CURRENT_ITEMS.name, process_batch, options
    )
