"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Cap file listing parallelism: by default, Spark starts one task per input file just to look up its size.
MANY_FILES_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

RECOMMENDED_SETTINGS = {
    **MANY_FILES_SETTINGS,
    # Numeric overflow in amounts must fail the load instead of producing nulls.
    "spark.sql.ansi.enabled": "true",
    # Let AQE split skewed join partitions and oversized output partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load runs more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def derive_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session that inherits the SQL settings of `spark`, with `settings` as overrides.

    Use this for DataFrames that must keep these settings wherever they are later evaluated.
    """
    new_session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. All actions finish before the first exception is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
