"""An exactly-once streaming sink that writes to a layer's tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.session import session_settings
from starloom.storage.layer import Draft, Layer
from starloom.storage.table import Table

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state store options for a streaming query.

    With an `interval`, such as '5 minutes', the query polls until stopped. Without one, it processes the
    available data and terminates. `state_partitions` is fixed when a stateful query first starts, so size it
    for future state growth; the default is one per core. `large_state` keeps the state on disk in RocksDB
    instead of on the heap.
    """

    interval: str | None = None
    state_partitions: int | None = None
    large_state: bool = True

    def state_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the Spark SQL settings used to start a stateful query."""
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        settings = {"spark.sql.shuffle.partitions": str(num_partitions)}
        if self.large_state:
            settings["spark.sql.streaming.stateStore.providerClass"] = _ROCKSDB
            settings[
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
            ] = "true"
        return settings


AVAILABLE_NOW = StreamOptions()


def start_stream(
    stream_df: DataFrame,
    layer: Layer,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    options: StreamOptions = AVAILABLE_NOW,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start or resume a query that passes each micro-batch to `process_batch` and commits the draft.

    The batch ID is committed together with the data. If Spark replays a batch that was committed just before
    a crash, the stored ID is used to skip it. A `stateful` query is an aggregation whose batches contain the
    updated rows. Recreating the layer restarts the query with a new checkpoint.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with layer.draft() as draft:
            if batch_id > draft.notes.get(last_batch_key, -1):
                process_batch(draft, batch_df)
                draft.notes[last_batch_key] = batch_id
            elif stateful:
                # A skipped batch must still be consumed for the state store to advance.
                batch_df.write.format("noop").mode("append").save()

    checkpoint = layer.location / f"_streams/{name}-{layer.snapshot().generation}"
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
    )
    with session_settings(
        layer.spark, options.state_settings(layer.spark) if stateful else {}
    ):
        return writer.start()


def start_appending(
    stream_df: DataFrame,
    layer: Layer,
    table: Table,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that selects the table's columns and appends each row exactly once."""
    projected_df = stream_df.select(*table.columns)
    return start_stream(
        projected_df,
        layer,
        table.name,
        lambda draft, batch_df: draft.append(table, batch_df),
        options,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
