"""Helpers for querying delivered tables with DuckDB and comparing the results with Spark output."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.specification import with_shared_definitions


def run_sql(deliveries_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a self-contained SQL query and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(deliveries_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def select(deliveries_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference shared definitions, such as `staged_orders`, and return its rows."""
    return run_sql(deliveries_dir, with_shared_definitions(query))[1]


def assert_matches_sql(df: DataFrame, deliveries_dir: str, query: str) -> None:
    """Assert that column names and rows match, ignoring row order. Doubles are compared to ten significant digits."""
    columns, rows = run_sql(deliveries_dir, query)
    assert df.columns == columns
    actual = _count_normalized_rows(df.collect())
    expected = _count_normalized_rows(rows)
    assert (
        actual == expected
    ), f"unexpected: {list(actual - expected)[:5]}, missing: {list(expected - actual)[:5]}"


def _count_normalized_rows(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(
            f"{value + 0:.10g}" if isinstance(value, float) else value for value in row
        )
        for row in rows
    )
