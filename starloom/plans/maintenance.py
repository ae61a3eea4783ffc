"""Warehouse maintenance: deleting days, updating calendar keys and compacting tables."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame

from starloom.errors import IntegrityError
from starloom.operators.keys import cascade_delete, cascade_update
from starloom.plans.staging import get_extract_log
from starloom.plans.warehouse import Warehouse, check_calendar_keys
from starloom.schema import D_CALENDAR, FACTS, Feed
from starloom.session import run_concurrently
from starloom.storage.layer import Draft, Layer, get_partition_labels
from starloom.storage.table import Table, by_period

_ChangeFn = Callable[[DataFrame, DataFrame, str], DataFrame]


def delete_days(warehouse: Warehouse, condition: Column) -> None:
    """Delete the calendar rows matching `condition` and cascade the delete to the fact rows that reference them."""
    _cascade_calendar_change(
        warehouse, cascade_delete, lambda calendar_df: calendar_df.filter(condition)
    )


def update_date_keys(warehouse: Warehouse, new_key: Column) -> DataFrame:
    """Set calendar keys to `new_key` where it is not null, and cascade the update to both fact tables.

    Returns the mapping from `date_id` to `new_key`. If the new keys aren't unique, nothing is committed.
    """

    def build_key_mapping(calendar_df: DataFrame) -> DataFrame:
        return calendar_df.select("date_id", new_key.alias("new_key")).filter(
            "new_key IS NOT NULL"
        )

    return _cascade_calendar_change(warehouse, cascade_update, build_key_mapping)


def compact_stage(warehouse: Warehouse, feed: Feed) -> None:
    """Compact a staging table's daily extracts into monthly partitions, moving late rows to their event month.

    Only the months that receive new rows are rewritten. A compacted extract can no longer be replaced.
    """
    monthly_table = replace(
        feed.stage_table, partitioning=by_period("month", "day"), sort_by=("day",)
    )
    with warehouse.stage.draft() as stage:
        extracts = stage.labels(feed.stage_table)
        extracts_df = stage.read(feed.stage_table, extracts)
        months = get_partition_labels(extracts_df, monthly_table)
        combined_df = stage.read(monthly_table, months).union(extracts_df)
        stage.drop_partitions(feed.stage_table, extracts)
        stage.replace_partitions(monthly_table, combined_df, months)
        expected, actual = run_concurrently(
            warehouse.spark, combined_df.count, stage.last_written(monthly_table).count
        )
        if actual != expected:
            raise IntegrityError(
                f"{feed.name}: compaction wrote {actual} rows instead of {expected}"
            )
        for entry in get_extract_log(stage, feed).values():
            entry["in_months"] = True


def compact_appended_tables(layer: Layer) -> None:
    """Compact each unpartitioned table with appended data, such as a dimension or streaming sink, into one folder."""
    with layer.draft() as draft:
        for table in draft.tables():
            folders = draft.folders[table.name]
            if len(folders) > 1 and not any("=" in folder for folder in folders):
                draft.compact(table)


def _cascade_calendar_change(
    warehouse: Warehouse,
    change: _ChangeFn,
    select_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `change` to the selected date keys in the calendar and both fact tables, and commit all three."""
    with warehouse.mart.draft() as mart:
        calendar_df = mart.read(D_CALENDAR)
        keys = select_keys(calendar_df)
        run_concurrently(
            warehouse.spark,
            partial(mart.replace, D_CALENDAR, change(calendar_df, keys, "date_id")),
            *(partial(_rewrite_fact, mart, fact, change, keys) for fact in FACTS),
        )
        check_calendar_keys(mart)
    return keys


def _rewrite_fact(mart: Draft, fact: Table, change: _ChangeFn, keys: DataFrame) -> None:
    """Rewrite only the partitions that contain any of the keys."""
    if labels := get_partition_labels(
        mart.read(fact).join(keys, "date_id", "left_semi"), fact
    ):
        updated_df = change(mart.read(fact, labels), keys, "date_id")
        mart.drop_partitions(fact, labels)
        mart.append(fact, updated_df)
