"""Full and daily loads driven by report service responses and the CSV files they reference.

Responses that cannot be loaded go to the quarantine table `rejected_manifests`, and records that cannot be
staged to `bad_records`. Both are partitioned by extract, so rerunning a load doesn't create duplicates.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.errors import DeliveryError
from starloom.operators.frames import create_literal_df, union_all
from starloom.plans.daily_load import DailyLoad
from starloom.plans.full_load import run_full_load
from starloom.plans.matching import MatchingMode
from starloom.plans.staging import (
    get_extract_log,
    stage_full_report,
    stage_increments,
    get_staged_dates,
)
from starloom.plans.warehouse import Warehouse
from starloom.schema import (
    BY_EXTRACT,
    FEEDS,
    FULL_EXTRACT,
    RESPONSE_COLUMNS,
    Feed,
    extract_labels,
)
from starloom.session import run_concurrently
from starloom.sources.csv_files import (
    BAD_RECORD_COLUMNS,
    bad_records,
    parse_files,
    parse_large_file,
    staged_records,
)
from starloom.sources.extracts import StagedFeeds, in_extracts, report_dates_of
from starloom.sources.manifests import (
    filter_complete_manifests,
    filter_terminal_responses,
    get_files_to_load,
    locate_files,
)
from starloom.storage.layer import Snapshot
from starloom.storage.location import Location
from starloom.storage.scratch import materialize, materialize_all
from starloom.storage.table import Table, to_ddl

BAD_RECORDS = Table("bad_records", BAD_RECORD_COLUMNS, BY_EXTRACT)
REJECTED_MANIFESTS = Table(
    "rejected_manifests",
    {
        "request_id": "bigint",
        "table_name": "string",
        "attempt": "int",
        "outcome": "string",
        "file_path": "string",
        "report_date": "date",
    },
    BY_EXTRACT,
)

# Tracks the daily files that have been staged. Committed atomically with their rows.
LOADED_FILES = Table(
    "loaded_files",
    {"table_name": "string", "file_path": "string", "report_date": "date"},
)

# Record count reconciliation for the last full report loaded by `stage_report`.
RECORD_RECONCILIATION = Table(
    "record_accounts",
    {
        "table_name": "string",
        "records": "bigint",
        "staged": "bigint",
        "repeated": "bigint",
        "quarantined": "bigint",
    },
)

ParsedFeeds = Mapping[Feed, DataFrame]

# Metrics observed while parsing each feed's file.
_RECORD_COUNT_EXPRS = {
    "records": "count(*)",
    "quarantined": "count(reason)",
    "keyed": "count_if(has_uniq_id)",
}
RecordCounts = Mapping[Feed, Mapping[str, int]]


@dataclass(frozen=True, kw_only=True)
class _FileLoad(DailyLoad):
    """A daily load that appends the rows of `new_files` to the data already staged for their report dates."""

    new_files: DataFrame
    new_dates: Sequence[date]

    def dates_to_stage(self, report_dates: Sequence[date]) -> list[date]:
        return sorted(
            {
                *super().dates_to_stage(report_dates),
                *(set(report_dates) & set(self.new_dates)),
            }
        )

    def stage(self, report_dates: Sequence[date]) -> None:
        with self.warehouse.stage.draft() as stage:
            stage_increments(stage, self.increments, report_dates, add=True)
            stage.append(LOADED_FILES, self.new_files.filter(in_extracts(report_dates)))


def load_full_reports(
    warehouse: Warehouse,
    responses_df: DataFrame,
    files_df: DataFrame,
    matching: MatchingMode = MatchingMode.EXACT,
) -> None:
    """Recreate the warehouse from the files of all complete full-report manifests.

    If there are none and the warehouse is already loaded, leave it unchanged and raise `DeliveryError`.
    """
    manifest_files_df = materialize(
        locate_files(
            filter_terminal_responses(responses_df.filter("report_date IS NULL")),
            files_df,
        )
    )
    if (
        warehouse.stage.snapshot().tables()
        and filter_complete_manifests(manifest_files_df).isEmpty()
    ):
        raise DeliveryError("no full report has all of its three files")
    parsed = _parse_archived(
        files_df, get_files_to_load(filter_complete_manifests(manifest_files_df))
    )
    _write_quarantine(
        warehouse,
        _union_bad_records(parsed),
        manifest_files_df.filter("outcome != 'ready'"),
        [None],
    )
    run_full_load(warehouse, _get_staged_records(parsed), matching)


def load_daily_reports(
    warehouse: Warehouse,
    responses_df: DataFrame,
    files_df: DataFrame,
    report_dates: Iterable[date] | None = None,
    matching: MatchingMode = MatchingMode.MIDNIGHT,
) -> None:
    """Incrementally load the files of complete manifests for `report_dates` (all dates by default).

    Previously loaded files are skipped. A new file for an already loaded date is appended to that date, whose
    dimensions and facts are then refreshed.
    """
    date_filter = (
        F.isnotnull("report_date")
        if report_dates is None
        else F.col("report_date").isin(list(report_dates))
    )
    manifest_files_df = materialize(
        locate_files(
            filter_terminal_responses(responses_df.filter(date_filter)), files_df
        )
    )
    candidate_files_df = get_files_to_load(filter_complete_manifests(manifest_files_df))
    loaded_files_df = warehouse.stage.read(LOADED_FILES)
    new_files_df = materialize(
        candidate_files_df.join(
            loaded_files_df, ["table_name", "file_path"], "left_anti"
        )
    )
    file_dfs = (
        manifest_files_df,
        filter_complete_manifests(manifest_files_df),
        new_files_df,
    )
    response_dates, complete_dates, new_dates = run_concurrently(
        warehouse.spark, *(partial(report_dates_of, df) for df in file_dfs)
    )

    parsed = _parse_archived(files_df, new_files_df)
    existing_bad_records_df = warehouse.quarantine.read(
        BAD_RECORDS, extract_labels(response_dates)
    ).join(loaded_files_df, "file_path", "left_semi")
    _write_quarantine(
        warehouse,
        _union_bad_records(parsed).unionByName(existing_bad_records_df),
        manifest_files_df.filter("outcome != 'ready'"),
        response_dates,
    )
    load = _FileLoad(
        warehouse,
        _get_staged_records(parsed),
        matching,
        new_files=new_files_df,
        new_dates=new_dates,
    )
    load.catch_up([*complete_dates, *get_staged_dates(warehouse.stage.snapshot())])


def read_manifest(spark: SparkSession, path: str) -> str:
    """Return the JSON text of a manifest file."""
    if not Location(spark, path).is_file():
        raise DeliveryError(f"there is no manifest at {path}")
    return Location(spark, path).read_text()


def read_report(
    warehouse: Warehouse, manifest_json: str, report_date: date | None = None
) -> StagedFeeds:
    """Read the three CSV extracts referenced by a JSON manifest. Supports files of any size.

    The result is the input to `run_full_load` or, with a `report_date`, to a `DailyLoad`. An
    unsuccessful response, a missing key or a missing file raises `DeliveryError`.
    """
    parsed, _ = _parse_report(warehouse, manifest_json, report_date)
    return _get_staged_records_from_large_files(warehouse.spark, parsed)


def stage_report(warehouse: Warehouse, manifest_path: str) -> DataFrame:
    """Overwrite the three staging tables with a manifest's full report and return their rows tagged with `table_name`.

    Each record is staged, dropped as a duplicate, or quarantined. The counts are written to `record_accounts`.
    """
    parsed, record_counts = _parse_report(
        warehouse, read_manifest(warehouse.spark, manifest_path), None
    )
    with warehouse.stage.draft() as stage:
        stage_full_report(
            stage, _get_staged_records_from_large_files(warehouse.spark, parsed)
        )
        stage.truncate(LOADED_FILES)
        staged_df = union_all(
            stage.read(feed.stage_table).withColumn("table_name", F.lit(feed.name))
            for feed in FEEDS
        )
        stage.replace(
            RECORD_RECONCILIATION, _reconcile_record_counts(record_counts, stage)
        )
    return staged_df


def _reconcile_record_counts(record_counts: RecordCounts, stage: Snapshot) -> DataFrame:
    """Return one reconciliation row per non-empty feed, taking the staged row counts from the extract log."""
    count_rows = [
        {
            "table_name": feed.name,
            "staged": get_extract_log(stage, feed)[FULL_EXTRACT]["rows"],
            **feed_counts,
        }
        for feed, feed_counts in record_counts.items()
        if feed_counts["records"]
    ]
    counts_df = create_literal_df(
        stage.spark, count_rows, to_ddl(RECORD_RECONCILIATION.columns)
    )
    return counts_df.withColumn("repeated", F.expr("records - staged - quarantined"))


def _parse_report(
    warehouse: Warehouse, manifest_json: str, report_date: date | None
) -> tuple[ParsedFeeds, RecordCounts]:
    spark = warehouse.spark
    response_df = create_literal_df(
        spark,
        [{"body": manifest_json, "report_date": report_date}],
        to_ddl(RESPONSE_COLUMNS),
    )
    response = filter_terminal_responses(response_df).first()
    if response is None or response.verdict != "success":
        raise DeliveryError(
            f"the report cannot be loaded: {response.verdict if response else 'not ready'}"
        )

    observations = {feed: Observation() for feed in FEEDS}

    def parse_feed(feed: Feed) -> DataFrame:
        key = feed.increment_name if report_date else feed.name
        path = (response.paths or {}).get(key)
        if not path:
            raise DeliveryError(f"the manifest names no file for {key}")
        if not Location(spark, path).is_file():
            raise DeliveryError(
                f"the manifest names {path}, but that file does not exist"
            )
        count_exprs = (
            F.expr(expr).alias(name) for name, expr in _RECORD_COUNT_EXPRS.items()
        )
        return parse_large_file(spark, path, feed, report_date).observe(
            observations[feed], *count_exprs
        )

    parsed = _parse_and_materialize(spark, parse_feed)
    record_counts = {
        feed: observation.get for feed, observation in observations.items()
    }
    # Literal flags let Spark skip scans that would return no rows. A file has keys in all of its records or in none.
    feeds_with_errors = {
        feed: parsed[feed].filter(F.lit(record_counts[feed]["quarantined"] > 0))
        for feed in FEEDS
    }
    parsed = {
        feed: parsed[feed].withColumn(
            "has_uniq_id", F.lit(record_counts[feed]["keyed"] > 0)
        )
        for feed in FEEDS
    }
    _write_quarantine(
        warehouse,
        _union_bad_records(feeds_with_errors),
        REJECTED_MANIFESTS.empty(spark),
        [report_date],
    )
    return parsed, record_counts


def _parse_archived(files_df: DataFrame, files_to_load_df: DataFrame) -> ParsedFeeds:
    def parse_feed(feed: Feed) -> DataFrame:
        return parse_files(
            files_df.join(
                files_to_load_df.filter(F.col("table_name") == feed.name), "file_path"
            ),
            feed,
        )

    return _parse_and_materialize(files_df.sparkSession, parse_feed)


def _parse_and_materialize(
    spark: SparkSession, parse_feed: Callable[[Feed], DataFrame]
) -> ParsedFeeds:
    parsed_dfs = run_concurrently(spark, *(partial(parse_feed, feed) for feed in FEEDS))
    return materialize_all(dict(zip(FEEDS, parsed_dfs, strict=True)))


def _get_staged_records(parsed: ParsedFeeds) -> StagedFeeds:
    return {feed: staged_records(df, feed) for feed, df in parsed.items()}


def _get_staged_records_from_large_files(
    spark: SparkSession, parsed: ParsedFeeds
) -> StagedFeeds:
    """Return the same rows as `_get_staged_records`, for files of any size."""
    staged_dfs = run_concurrently(
        spark,
        *(partial(staged_records, parsed[feed], feed, sifted=True) for feed in parsed),
    )
    return dict(zip(parsed, staged_dfs, strict=True))


def _union_bad_records(parsed: ParsedFeeds) -> DataFrame:
    return union_all(map(bad_records, parsed.values()))


def _write_quarantine(
    warehouse: Warehouse,
    bad_records_df: DataFrame,
    rejected_manifests_df: DataFrame,
    report_dates: Sequence[date | None],
) -> None:
    labels = extract_labels(report_dates)
    with warehouse.quarantine.draft() as quarantine:
        run_concurrently(
            warehouse.spark,
            partial(quarantine.replace_partitions, BAD_RECORDS, bad_records_df, labels),
            partial(
                quarantine.replace_partitions,
                REJECTED_MANIFESTS,
                rejected_manifests_df,
                labels,
            ),
        )
