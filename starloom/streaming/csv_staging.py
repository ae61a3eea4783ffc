"""Stream incoming CSV files into the staging layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.warehouse import Warehouse
from starloom.schema import Feed
from starloom.session import run_concurrently
from starloom.sources.csv_files import (
    BAD_RECORD_COLUMNS,
    bad_records,
    filter_feed_files,
    parse_files,
    staged_records,
)
from starloom.storage.layer import Draft
from starloom.storage.scratch import cached
from starloom.storage.table import Table
from starloom.streaming.sink import AVAILABLE_NOW, StreamOptions, start_stream


def get_stream_stage_table(feed: Feed) -> Table:
    """Return the staging table for a feed's streamed files. Rows have no report date, so they store the file path."""
    return Table(f"landed_{feed.name}", {"file_path": "string", **feed.columns})


def get_stream_quarantine_table(feed: Feed) -> Table:
    """Return a feed's streaming quarantine table. It shares the staging table's layer so both commit together."""
    return Table(f"bad_landed_{feed.name}", BAD_RECORD_COLUMNS)


def start_csv_staging(
    warehouse: Warehouse,
    files_df: DataFrame,
    feed: Feed,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Stage a feed's files from a `read_whole_files` stream. Valid and bad records are committed together."""
    table = get_stream_stage_table(feed)

    def process_batch(stage: Draft, batch_df: DataFrame) -> None:
        with cached(parse_files(batch_df, feed)) as parsed_df:
            run_concurrently(
                warehouse.spark,
                partial(
                    stage.append,
                    table,
                    staged_records(parsed_df, feed).select(*table.columns),
                ),
                partial(
                    stage.append,
                    get_stream_quarantine_table(feed),
                    bad_records(parsed_df),
                ),
            )

    return start_stream(
        filter_feed_files(files_df, feed),
        warehouse.stage,
        table.name,
        process_batch,
        options,
    )
