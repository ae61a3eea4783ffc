"""Write the staging tables and read them back with partition pruning.

Each daily extract has its own partition: staging a new report date appends, and restaging one overwrites it. The
full report and compacted extracts are stored in monthly partitions. An extract log tracks the days in each extract.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.errors import DeliveryError
from starloom.operators.frames import create_literal_df
from starloom.schema import (
    FEEDS,
    FULL_EXTRACT,
    ORDERS,
    Feed,
    extract_date,
    extract_label,
    extract_labels,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import Deliveries, StagedFeeds, in_extracts
from starloom.storage.layer import Draft, Layer, Snapshot

logger = logging.getLogger(__name__)

_EPOCH = date(1970, 1, 1)


def get_extract_log(stage: Snapshot, feed: Feed) -> dict[str, dict]:
    """Return the metadata for each staged extract of a feed.

    `rows` is the row count. `days` and `timed_days` are the epoch-day ranges with any rows and with non-midnight
    rows, respectively. `undated` flags rows with a null date. `serial` increases whenever the extract is written.
    """
    return stage.notes.setdefault(f"extracts of {feed.name}", {})


def get_extracts_through(
    stage: Snapshot, feed: Feed, end_date: date
) -> dict[str, dict]:
    """Return the log entries for the full report and for report dates up to and including `end_date`."""
    log = get_extract_log(stage, feed)
    return {
        label: entry
        for label, entry in log.items()
        if (extract_date(label) or date.min) <= end_date
    }


def get_staged_dates(stage: Snapshot) -> list[date]:
    """Return the report dates staged for any feed, in ascending order."""
    return sorted(
        {
            extract_date(label)
            for feed in FEEDS
            for label in get_extract_log(stage, feed)
        }
        - {None}
    )


def contains_day(entry: dict, day: date) -> bool:
    """Return whether an extract has rows for `day`, according to its log entry."""
    return any(start <= (day - _EPOCH).days <= end for start, end in entry["days"])


def read_staged_days(stage: Snapshot, feed: Feed, days: Sequence[date]) -> DataFrame:
    """Read a feed's staged rows for these days, pruning irrelevant months and extracts before listing files."""
    log = get_extract_log(stage, feed)
    extract_days = [
        (label, day)
        for label, entry in log.items()
        for day in days
        if contains_day(entry, day)
    ]
    labels = {label for label, _ in extract_days}
    months = {
        day.replace(day=1).isoformat()
        for label, day in extract_days
        if log[label].get("in_months")
    }
    folders = stage.partitions(feed.stage_table, labels) + stage.partitions(
        feed.stage_months, months
    )
    return stage.scan(feed.stage_table, folders).filter(F.col("day").isin(list(days)))


def read_staged_extracts(
    stage: Snapshot, feed: Feed, labels: Sequence[str]
) -> DataFrame:
    """Read a feed's staged rows for these extracts, scanning monthly partitions only if an extract is stored there."""
    daily_df = stage.read(feed.stage_table, labels)
    log = get_extract_log(stage, feed)
    if compacted_dates := [
        extract_date(label) for label in labels if log.get(label, {}).get("in_months")
    ]:
        return daily_df.union(
            stage.read(feed.stage_months, stage.labels(feed.stage_months)).filter(
                in_extracts(compacted_dates)
            )
        )
    return daily_df


def get_logged_days(stage: Snapshot, end_date: date = date.max) -> StagedFeeds:
    """Build placeholder rows for the days logged in extracts through `end_date`, plus 01:00 rows for `timed_days`."""
    entries = [
        entry
        for feed in FEEDS
        for entry in get_extracts_through(stage, feed, end_date).values()
    ]
    spans = [
        {"start": start, "end": end, "hours": hours}
        for span_key, hours in (("days", 0), ("timed_days", 1))
        for start, end in _merge_spans(
            span for entry in entries for span in entry[span_key]
        )
    ]
    null_date_rows = [{}] * any(entry["undated"] for entry in entries)
    days_df = (
        create_literal_df(
            stage.spark, spans + null_date_rows, "start int, end int, hours int"
        )
        .selectExpr("hours", "explode_outer(sequence(start, end)) AS number")
        .withColumn("day", F.date_from_unix_date("number"))
    )
    return {
        ORDERS: days_df.selectExpr(
            "day", "timestampadd(HOUR, hours, cast(day AS timestamp_ntz)) AS date_time"
        )
    }


def stage_full_report(stage: Draft, staged: StagedFeeds) -> None:
    """Overwrite each feed's entire staging table."""

    def write_feed(feed: Feed, df: DataFrame) -> None:
        stage.replace(feed.stage_months, _drop_technical_columns(df))
        get_extract_log(stage, feed).clear()
        _log_last_write(stage, feed, [FULL_EXTRACT])
        get_extract_log(stage, feed)[FULL_EXTRACT]["in_months"] = True

    run_concurrently(
        stage.spark, *(partial(write_feed, feed, df) for feed, df in staged.items())
    )


def stage_increments(
    stage: Draft,
    staged: StagedFeeds,
    report_dates: Sequence[date],
    *,
    add: bool = False,
) -> None:
    """Write the extracts for these report dates, leaving all others unchanged.

    Overwrites the data already staged for those dates, or appends to it if `add` is true.
    """
    labels = extract_labels(report_dates)

    def write_feed(feed: Feed, df: DataFrame) -> None:
        if not add:
            _drop_staged_extracts(stage, feed, labels)
        stage.append_partitions(
            feed.stage_table,
            _drop_technical_columns(df.filter(in_extracts(report_dates))),
            labels,
        )
        _log_last_write(stage, feed, labels)

    run_concurrently(
        stage.spark, *(partial(write_feed, feed, df) for feed, df in staged.items())
    )


def stage_deliveries(
    layer: Layer, deliveries: Deliveries, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Stage the full report and all increments for feeds that have no staging table yet."""
    with layer.draft() as stage:
        if missing_feeds := tuple(
            feed for feed in feeds if not stage.has(feed.stage_table)
        ):
            stage_full_report(stage, deliveries.report_to_load(missing_feeds))
            stage_increments(
                stage,
                deliveries.daily_reports(missing_feeds),
                deliveries.report_dates(missing_feeds),
            )


def _drop_technical_columns(df: DataFrame) -> DataFrame:
    return df.drop("uniq_id", "file_path")


def _drop_staged_extracts(stage: Draft, feed: Feed, labels: Sequence[str]) -> None:
    for label in labels:
        if get_extract_log(stage, feed).pop(label, {}).get("in_months"):
            raise DeliveryError(
                f"{feed.name}: extract {label} was compacted and cannot be replaced on its own"
            )
    stage.drop_partitions(feed.stage_table, labels)


def _log_last_write(stage: Draft, feed: Feed, labels: Sequence[str]) -> None:
    grouped_by_day = stage.last_written(feed.stage_table).groupBy(
        "report_date", F.expr("unix_date(day) AS number")
    )
    has_time_component = F.expr(
        f"bool_or({feed.time_column} != cast(day AS timestamp_ntz)) AS is_timed"
    )
    stats_by_extract: dict[str, list[Row]] = defaultdict(list)
    for day_stats in grouped_by_day.agg(
        F.expr("count(*) AS rows"), has_time_component
    ).collect():
        stats_by_extract[extract_label(day_stats.report_date)].append(day_stats)

    write_version = stage.notes[f"writes of {feed.name}"] = (
        stage.notes.get(f"writes of {feed.name}", 0) + 1
    )
    for label in labels:
        entry = get_extract_log(stage, feed).setdefault(
            label, {"rows": 0, "days": [], "timed_days": [], "undated": False}
        )
        row_count = sum(day_stats.rows for day_stats in stats_by_extract[label])
        dated_stats = [
            day_stats
            for day_stats in stats_by_extract[label]
            if day_stats.number is not None
        ]
        entry.update(
            serial=write_version,
            rows=entry["rows"] + row_count,
            days=_merge_spans(
                entry["days"] + [[day_stats.number] * 2 for day_stats in dated_stats]
            ),
            timed_days=_merge_spans(
                entry["timed_days"]
                + [
                    [day_stats.number] * 2
                    for day_stats in dated_stats
                    if day_stats.is_timed
                ]
            ),
            undated=entry["undated"] or len(dated_stats) < len(stats_by_extract[label]),
        )
        logger.info("%s: extract %s inserted %d rows", feed.name, label, row_count)


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent inclusive [start, end] intervals."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
