"""Command-line interface. `daily-load` is scheduled nightly; the other commands are run manually."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc, signature

from pyspark.sql import DataFrame, SparkSession

from starloom.catalog import QUERIES
from starloom.errors import (
    ConfigurationError,
    DeliveryError,
    IntegrityError,
    WarehouseError,
)
from starloom.plans.daily_load import DailyLoad, yesterday
from starloom.plans.export import export_tables
from starloom.plans.file_loads import read_manifest, read_report
from starloom.plans.full_load import run_full_load
from starloom.plans.maintenance import compact_appended_tables, compact_stage
from starloom.plans.matching import MatchingMode
from starloom.plans.run_log import get_failed_runs, build_run_report
from starloom.plans.warehouse import Warehouse
from starloom.schema import FEEDS, STAR_TABLES
from starloom.session import build_session
from starloom.sources.database import URL_SETTING, Database
from starloom.sources.extracts import Deliveries, StagedFeeds

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `WarehouseError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:34}{getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except WarehouseError as error:
        logger.error("%s failed: %s", options.command, error)
        return 1
    return 0


def _full_load(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the stage and mart layers from a full report."""
    warehouse = _create_warehouse(spark, options)
    if options.manifest:
        report = read_report(warehouse, read_manifest(spark, options.manifest))
    else:
        report = _load_validated_deliveries(
            spark, options, daily=False
        ).report_to_load()
    run_full_load(warehouse, report, options.matching, strict=options.strict)
    warehouse.control_totals().show(truncate=False)


def _daily_load(spark: SparkSession, options: Namespace) -> None:
    """Load one report date, overwriting any previous run for that date."""
    warehouse = _create_warehouse(spark, options)
    if options.manifest:
        increments = read_report(
            warehouse, read_manifest(spark, options.manifest), options.date
        )
    else:
        deliveries = _load_validated_deliveries(spark, options, daily=True)
        if options.date not in deliveries.report_dates():
            raise DeliveryError(f"nothing was delivered for {options.date}")
        increments = deliveries.daily_reports()
    snapshots_before = warehouse.snapshots()
    _create_daily_load(warehouse, increments, options).run(options.date)
    warehouse.control_totals(since=snapshots_before).show(truncate=False)
    _raise_if_aborted(warehouse, [options.date])


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the delivered report dates in a range, skipping completed dates."""
    warehouse = _create_warehouse(spark, options)
    deliveries = _load_validated_deliveries(spark, options, daily=True)
    report_dates = [
        day for day in deliveries.report_dates() if options.first <= day <= options.last
    ]
    _create_daily_load(warehouse, deliveries.daily_reports(), options).catch_up(
        report_dates
    )
    build_run_report(warehouse, report_dates).orderBy("report_date").show(
        len(report_dates), truncate=False
    )
    _raise_if_aborted(warehouse, report_dates)


def _extend_dimensions(spark: SparkSession, options: Namespace) -> None:
    """Load only the dimensions from staged data."""
    warehouse = _create_warehouse(spark, options)
    snapshots_before = warehouse.snapshots()
    _create_daily_load(warehouse, {}, options).admit_stage()
    warehouse.control_totals(since=snapshots_before).show(truncate=False)


def _book_facts(spark: SparkSession, options: Namespace) -> None:
    """Load only the facts for one report date from staged data."""
    warehouse = _create_warehouse(spark, options)
    snapshots_before = warehouse.snapshots()
    _create_daily_load(warehouse, {}, options).book_facts([options.date])
    warehouse.control_totals(since=snapshots_before).show(truncate=False)
    _raise_if_aborted(warehouse, [options.date])


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact daily extracts into monthly partitions, and compact other tables that have accumulated appends."""
    warehouse = _create_warehouse(spark, options)
    for feed in FEEDS:
        compact_stage(warehouse, feed)
    for layer in (warehouse.stage, warehouse.mart, warehouse.quarantine):
        compact_appended_tables(layer)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the star schema to the database configured in spark.starloom.database.url."""
    if not spark.conf.get(URL_SETTING, None):
        raise ConfigurationError(f"set {URL_SETTING} to the JDBC URL of the database")
    export_tables(
        _create_warehouse(spark, options).mart.snapshot(),
        STAR_TABLES,
        Database.from_settings(spark),
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement over tables such as mart.f_daily_sales."""
    _create_warehouse(spark, options).register_views()
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a registered query against a deliveries directory."""
    query = QUERIES[options.name]
    writes_tables = "target" in signature(query).parameters
    _write_or_show(
        query(
            spark,
            options.deliveries,
            **({"target": options.warehouse} if writes_tables else {}),
        ),
        options,
    )


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.stage, options.mart)


def _load_validated_deliveries(
    spark: SparkSession, options: Namespace, *, daily: bool
) -> Deliveries:
    deliveries = Deliveries(spark, options.deliveries)
    for feed in FEEDS:
        deliveries.check_columns(feed.increment_name if daily else feed.name)
    return deliveries


def _create_daily_load(
    warehouse: Warehouse, increments: StagedFeeds, options: Namespace
) -> DailyLoad:
    return DailyLoad(
        warehouse,
        increments,
        options.matching,
        options.strict,
        options.text_limits,
        options.late_rows,
    )


def _raise_if_aborted(warehouse: Warehouse, report_dates: Sequence[date]) -> None:
    if aborted := [
        f"{day} ({reason})"
        for day, reason in get_failed_runs(warehouse).items()
        if day in report_dates
    ]:
        raise IntegrityError(f"no facts were booked for {', '.join(aborted)}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "starloom", description="Load, audit and query a retail warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "full-load",
        _full_load,
        _add_warehouse_options,
        _add_report_options,
        _add_load_options,
    )
    add_command(
        "daily-load",
        _daily_load,
        _add_warehouse_options,
        _add_report_options,
        _add_daily_options,
        _add_date_option,
    )
    add_command(
        "extend-dimensions",
        _extend_dimensions,
        _add_warehouse_options,
        _add_daily_options,
    )
    add_command(
        "book-facts",
        _book_facts,
        _add_warehouse_options,
        _add_daily_options,
        _add_date_option,
    )
    backfill_parser = add_command(
        "backfill", _backfill, _add_warehouse_options, _add_daily_options
    )
    backfill_parser.add_argument(
        "--deliveries", required=True, help="a folder of delivered Parquet tables"
    )
    backfill_parser.add_argument(
        "--first",
        type=date.fromisoformat,
        default=date.min,
        help="the earliest by default",
    )
    backfill_parser.add_argument(
        "--last",
        type=date.fromisoformat,
        default=yesterday(),
        help="yesterday by default",
    )
    add_command("compact", _compact, _add_warehouse_options)
    add_command("export", _export, _add_warehouse_options)
    add_command("sql", _sql, _add_warehouse_options, _add_output_options).add_argument(
        "statement"
    )
    query_parser = add_command("query", _query, _add_output_options)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--deliveries", required=True, help="a folder of delivered Parquet tables"
    )
    query_parser.add_argument(
        "--warehouse",
        help="where to keep the tables that it writes; by default they are discarded",
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _add_warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument("--stage", default="stage", help="the name of the stage layer")
    parser.add_argument("--mart", default="mart", help="the name of the mart layer")


def _add_report_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--manifest",
        help="a JSON answer of the report service that names three CSV files",
    )
    source_group.add_argument(
        "--deliveries", help="a folder of delivered Parquet tables"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--matching",
        type=MatchingMode,
        choices=list(MatchingMode),
        default=MatchingMode.EXACT,
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on paid lines whose quantity is zero",
    )


def _add_daily_options(parser: ArgumentParser) -> None:
    _add_load_options(parser)
    parser.add_argument(
        "--text-limits",
        action="store_true",
        help="fail a step that would write over-long text",
    )
    parser.add_argument(
        "--late-rows",
        action="store_true",
        help="also book a day's rows that were delivered later",
    )


def _add_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=yesterday(),
        help="yesterday by default",
    )


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; by default its top is shown",
    )
