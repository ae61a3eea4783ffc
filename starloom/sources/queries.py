"""Query entry points for the archived responses and CSV files in a deliveries folder."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_all
from starloom.plans.warehouse import Warehouse
from starloom.schema import FEEDS, ORDERS
from starloom.sources.csv_files import (
    bad_records,
    filter_feed_files,
    detect_header_drift,
    parse_files,
    staged_records,
)
from starloom.sources.extracts import Deliveries
from starloom.sources.manifests import resolve_requests
from starloom.storage.scratch import materialize


def resolve_report_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file to load for each request and feed, or the reason it is unavailable."""
    deliveries = Deliveries(spark, data_dir)
    return resolve_requests(deliveries.responses(), deliveries.files())


def read_order_csv_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the staged rows of all order files, quarantining bad records in `bad_order_records`."""
    parsed_df = materialize(
        parse_files(
            filter_feed_files(Deliveries(spark, data_dir).files(), ORDERS), ORDERS
        )
    )
    Warehouse(spark, target).quarantine.publish(
        "bad_order_records", bad_records(parsed_df)
    )
    return staged_records(parsed_df, ORDERS).select("file_path", *ORDERS.columns)


def quarantine_bad_csv_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine bad records from all files in `bad_archived_records`; return their locations and rejection reasons."""
    files = Deliveries(spark, data_dir).files()
    bad_records_df = union_all(
        bad_records(parse_files(filter_feed_files(files, feed), feed)) for feed in FEEDS
    )
    return (
        Warehouse(spark, target)
        .quarantine.publish("bad_archived_records", bad_records_df)
        .drop("record", "report_date")
    )


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each file's header and its staging table."""
    return detect_header_drift(Deliveries(spark, data_dir).files())
