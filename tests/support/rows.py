"""Test data builders. Each row builder provides valid defaults, so tests override only the relevant values."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starloom.schema import ACTIVITY, DELIVERED_TABLES, FEEDS, ORDERS, RESEARCH, Feed
from starloom.sources.extracts import StagedFeeds, clean_extracts

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(14,2)": Decimal,
}


def order(date_time: str | None = "2024-01-01", **values) -> dict:
    """Build an order line record with a fictional customer name."""
    return {
        "uniq_id": uuid4().hex,
        "date_time": date_time,
        "city_id": 1,
        "city_name": "Northport",
        "customer_id": 10,
        "first_name": "Ann",
        "last_name": "Lee",
        "item_id": 100,
        "item_name": "bolt",
        "quantity": 1,
        "payment_amount": "1.00",
        "status": "shipped",
        **values,
    }


def visit(date_time: str | None = "2024-01-01", **values) -> dict:
    """Build a site activity record."""
    return {
        "uniq_id": uuid4().hex,
        "date_time": date_time,
        "action_id": 1,
        "customer_id": 10,
        "quantity": 1,
        **values,
    }


def make_research_record(date_id: str | None = "2024-01-01", **values) -> dict:
    """Build a market research record."""
    return {
        "date_id": date_id,
        "category_id": 1,
        "geo_id": 1,
        "sales_qty": 10,
        "sales_amt": 100,
        **values,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a schema such as 'key int, day date'. Dates and decimals may be strings."""
    columns = dict(column.split() for column in schema.split(", "))
    return _records_to_df(
        spark, columns, [dict(zip(columns, row, strict=True)) for row in rows]
    )


def delivered(spark: SparkSession, feed: Feed, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of raw feed records. Records without a `report_date` belong to the full report."""
    return _records_to_df(
        spark, {**feed.delivered_columns, "report_date": "date"}, records
    )


def staged(spark: SparkSession, feed: Feed, records: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame of cleaned feed records."""
    return clean_extracts(delivered(spark, feed, records), feed)


def make_staged_feeds(
    spark: SparkSession, orders=(), activity=(), research=()
) -> StagedFeeds:
    """Create staged DataFrames for all three feeds."""
    records_by_feed = {ORDERS: orders, ACTIVITY: activity, RESEARCH: research}
    return {feed: staged(spark, feed, records_by_feed[feed]) for feed in FEEDS}


def write_deliveries(output_dir: Path, **records: Iterable[Mapping]) -> str:
    """Write each delivered table to Parquet from records keyed by table name. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in DELIVERED_TABLES.items():
        pq.write_table(
            _records_to_arrow_table(columns, records.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with dates and decimals as strings. Midnight timestamps are formatted as dates."""
    return [
        tuple(map(_normalize_value, row))
        for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def assert_rows(df: DataFrame, expected_rows: Iterable[tuple], *columns: str) -> None:
    """Assert that the DataFrame, or the selected columns, matches the expected rows, ignoring row order."""
    actual = Counter(collect_rows(df, *columns))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {list((actual - expected).elements())}, missing: {list(expected - actual)}"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "minutes").removesuffix(" 00:00")
    return str(value) if isinstance(value, date | Decimal) else value


def _records_to_df(
    spark: SparkSession, columns: Mapping[str, str], records: Iterable[Mapping]
) -> DataFrame:
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    return spark.createDataFrame(_records_to_arrow_table(columns, records), schema)


def _records_to_arrow_table(
    columns: Mapping[str, str], records: Iterable[Mapping]
) -> pa.Table:
    def parse_value(value, sql_type: str):
        return (
            _STRING_PARSERS[sql_type](value)
            if isinstance(value, str) and sql_type in _STRING_PARSERS
            else value
        )

    rows = [
        {
            name: parse_value(record.get(name), sql_type)
            for name, sql_type in columns.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}),
    )
