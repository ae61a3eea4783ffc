"""Intermediate table helpers for jobs with wide rows and corpus-sized shuffles."""

from pyspark.sql import DataFrame, GroupedData

from starloom.session import session_settings
from starloom.storage.scratch import materialize

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Default-sized batches hold thousands of full texts and leave large buffers allocated on the executors.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Use small row groups and check their size from the first row, so multi-megabyte rows don't exhaust the heap.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared scratch storage and have Spark clean up the upstream shuffle files immediately."""
    with session_settings(rows.sparkSession, _SETTINGS):
        return materialize(rows, _WIDE_ROW_PARQUET_OPTIONS)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` for expensive Python UDFs. A fixed partition count stops AQE from coalescing by byte size."""
    return rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(*keys)
