"""Clean extracts for staging, and read extracts delivered as Parquet tables.

An *extract* is one delivery of a feed: either the full report or the increment for one report date.
*Staged* rows are cleaned rows with a `report_date` (null for the full report) and an event date, `day`.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.errors import DeliveryError
from starloom.operators.dedup import (
    filter_and_drop_duplicate_keys,
    drop_repeated_keys,
    screen_repeated_keys,
)
from starloom.operators.frames import union_all
from starloom.schema import DELIVERED_TABLES, FEEDS, ORDERS, Feed
from starloom.storage.location import Location
from starloom.storage.table import to_ddl

StagedFeeds = Mapping[Feed, DataFrame]

# The expected unique key of a raw log row: its ID and the extract it arrived in.
DELIVERY_KEY = ("uniq_id", "report_date")


def with_dates(df: DataFrame, feed: Feed) -> DataFrame:
    """Derive `day` from the feed's time column, and add a null `report_date` if that column is missing."""
    report_date_exprs = (
        [] if "report_date" in df.columns else ["cast(NULL AS date) AS report_date"]
    )
    return df.drop("day").selectExpr(
        "*", *report_date_exprs, f"cast({feed.time_column} AS date) AS day"
    )


def clean_extracts(df: DataFrame, feed: Feed, *, screened: bool = False) -> DataFrame:
    """Transform raw rows into staged rows.

    If the rows have a delivery key, all rows whose key is duplicated within their extract are dropped, because
    there is no way to tell which one is correct. Defaults apply only to missing columns, not to null values.
    `uniq_id` is retained for audits but is not stored in the staging tables.

    With `screened`, duplicate keys are computed eagerly so that the rows themselves are not shuffled. This is
    faster when the result is read more than once or with many text columns.
    """
    df = df.drop("id", "day")
    if "uniq_id" in df.columns:
        keys = [key for key in DELIVERY_KEY if key in df.columns]
        df = (
            screen_repeated_keys(df, keys) if screened else drop_repeated_keys(df, keys)
        )
    return with_dates(_with_defaults(df, feed), feed)


def clean_matching_rows(df: DataFrame, feed: Feed, condition: Column) -> DataFrame:
    """Stage only the raw log rows that match a highly selective condition."""
    return filter_and_drop_duplicate_keys(
        with_dates(_with_defaults(df.drop("id"), feed), feed), DELIVERY_KEY, condition
    )


def in_extracts(report_dates: Collection[date | None]) -> Column:
    """Build a predicate matching staged rows from the given extracts; None selects the full report."""
    in_increments = F.col("report_date").isin(
        [report_date for report_date in report_dates if report_date]
    )
    return (
        in_increments | F.isnull("report_date")
        if None in report_dates
        else in_increments
    )


def report_dates_of(*frames: DataFrame) -> list[date]:
    """Return the distinct report dates across the DataFrames in ascending order, one per daily run."""
    dates_df = union_all(df.select("report_date") for df in frames).filter(
        "report_date IS NOT NULL"
    )
    return sorted(row.report_date for row in dates_df.distinct().collect())


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that accepts files with old modification times, which Spark skips by default."""
    return spark.readStream.option("maxFileAge", "36500d")


@dataclass(frozen=True)
class Deliveries:
    """A folder of Parquet tables: `<feed>` holds the full report and `<feed>_inc` the increments.

    `report_responses` and `extract_files` archive the service's responses and the CSV files they reference.
    With `streaming`, each table is read as a stream of its existing and newly arriving files.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    def full(self, feed: Feed) -> DataFrame:
        """Read the raw full report."""
        return self._read(feed.name)

    def increments(self, feed: Feed) -> DataFrame:
        """Read all raw daily increments, each identified by its `report_date`."""
        return self._read(feed.increment_name)

    def delivered(self, feed: Feed) -> DataFrame:
        """Return all raw rows, including duplicates, with `report_date` and `day`."""
        return with_dates(
            union_all([_with_defaults(self.full(feed), feed), self.increments(feed)]),
            feed,
        )

    def staged_full(self, feed: Feed, *, screened: bool = False) -> DataFrame:
        """Return the staged rows of the full report; see `clean_extracts` for `screened`."""
        return clean_extracts(self.full(feed), feed, screened=screened)

    def staged_increments(self, feed: Feed) -> DataFrame:
        """Return the staged rows of the increments. Filters on `report_date` are pushed down to the scan."""
        return clean_extracts(self.increments(feed), feed)

    def staged(self, feed: Feed, *, screened: bool = False) -> DataFrame:
        """Return the staged rows of all extracts; `screened` applies only to the full report, by far the largest."""
        return self.staged_full(feed, screened=screened).unionByName(
            self.staged_increments(feed)
        )

    def full_report(self, feeds: tuple[Feed, ...] = FEEDS) -> StagedFeeds:
        """Return the staged full report for each feed."""
        return {feed: self.staged_full(feed) for feed in feeds}

    def report_to_load(self, feeds: tuple[Feed, ...] = FEEDS) -> StagedFeeds:
        """Return `full_report` for jobs that write every column, using `screened` for the text-heavy order lines."""
        return {feed: self.staged_full(feed, screened=feed is ORDERS) for feed in feeds}

    def daily_reports(self, feeds: tuple[Feed, ...] = FEEDS) -> StagedFeeds:
        """Return the staged increments for each feed."""
        return {feed: self.staged_increments(feed) for feed in feeds}

    def report_dates(self, feeds: tuple[Feed, ...] = FEEDS) -> list[date]:
        """Return the dates for which any of the feeds delivered an increment, in ascending order."""
        return report_dates_of(*(self.increments(feed) for feed in feeds))

    def responses(self) -> DataFrame:
        """Read the report service's responses, one row per poll."""
        return self._read("report_responses")

    def files(self) -> DataFrame:
        """Read the archived CSV files, one row per file."""
        return self._read("extract_files")

    def check_columns(self, table: str) -> None:
        """Raise `DeliveryError` if a table is absent, has an unknown column, or lacks a part of its delivery key.

        Tables are read with their declared columns, so a load would otherwise lose values or rows unnoticed.
        """
        if not self._location(table).exists():
            raise DeliveryError(f"{self.folder} has no table {table}")
        actual_cols = set(self.spark.read.parquet(self._location(table).path).columns)
        expected_schema = DELIVERED_TABLES[table]
        if unknown_cols := sorted(actual_cols - expected_schema.keys()):
            raise DeliveryError(
                f"{table} has the unknown column {', '.join(unknown_cols)}"
            )
        if missing_cols := [
            key
            for key in DELIVERY_KEY
            if key in expected_schema and key not in actual_cols
        ]:
            raise DeliveryError(f"{table} lacks the column {', '.join(missing_cols)}")

    def _location(self, table: str) -> Location:
        return Location(self.spark, self.folder) / f"{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        location = self._location(table)
        schema = to_ddl(DELIVERED_TABLES[table])
        if not self.streaming:
            return self.spark.read.schema(schema).parquet(location.path)
        # A file stream source accepts a directory or a glob pattern, but not a single file.
        stream_location = (
            self._location("{" + table + "}") if location.is_file() else location
        )
        return (
            create_file_stream_reader(self.spark)
            .schema(schema)
            .parquet(stream_location.path)
        )


def _with_defaults(df: DataFrame, feed: Feed) -> DataFrame:
    missing_cols = {
        name: F.lit(value)
        for name, value in feed.defaults.items()
        if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df
