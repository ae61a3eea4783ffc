"""Helpers for collecting Spark task metrics from the session's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark settings that write the event log to a single uncompressed file in `log_dir`."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        # Exclude query plan events, which would otherwise make up most of the log.
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
            for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
        ),
    }


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the `with` block's `rows_read`, `rows_shuffled` and `bytes_shuffled`, populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    totals = Counter()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield totals
        listener_bus.waitUntilEmpty()
        for line in log_file:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                metrics := json.loads(line).get("Task Metrics")
            ):
                totals["rows_read"] += metrics["Input Metrics"]["Records Read"]
                totals["rows_shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["bytes_shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
