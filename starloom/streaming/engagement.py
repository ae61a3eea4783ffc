"""Streaming customer engagement jobs: activity sessions and visits preceding an order.

Each job stores its state in its own time-partitioned table and rewrites only the partitions that a batch
can affect. This avoids rereading old state while still handling arbitrarily late rows correctly.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import is_within_allowed_lateness
from starloom.operators.frames import filter_not_null
from starloom.operators.intervals import merge_intervals
from starloom.operators.joins import broadcast_if_small
from starloom.plans.warehouse import Warehouse
from starloom.schema import ACTIVITY, ORDERS
from starloom.sources.extracts import with_dates
from starloom.storage.layer import Draft, Layer, get_partition_labels
from starloom.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_and_count,
)
from starloom.storage.table import Table, by_period
from starloom.streaming.sink import AVAILABLE_NOW, StreamOptions, start_stream

SESSION_GAP = timedelta(hours=36)
LOOKBACK_DAYS = 3

VISIT_SESSIONS = Table(
    "f_visit_spells",
    {
        "customer_id": "bigint",
        "spell_start": "timestamp_ntz",
        "spell_end": "timestamp_ntz",
        "activity_rows": "bigint",
        "click_total": "bigint",
    },
    by_period("month", "spell_end"),
)

# Bit n of active_bits is set if the customer was active n days before order_day.
CUSTOMER_DAYS = Table(
    "f_customer_days",
    {
        "customer_id": "bigint",
        "order_day": "date",
        "ordered": "boolean",
        "active_bits": "int",
    },
    by_period("week", "order_day"),
)


def start_visit_spells(
    warehouse: Warehouse,
    activity: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain `f_visit_spells`. Inactivity longer than `gap` ends a session; a late row may merge two sessions."""

    def process_batch(mart: Draft, batch_df: DataFrame) -> None:
        events_df = filter_not_null(batch_df, "customer_id", "date_time").selectExpr(
            "customer_id",
            "date_time AS spell_start",
            "date_time AS spell_end",
            "1L AS activity_rows",
            "coalesce(quantity, 0) AS click_total",
        )
        if mart.labels(VISIT_SESSIONS):
            _upsert_sessions(mart, events_df, gap)
        else:
            mart.append(VISIT_SESSIONS, _sessionize(events_df, gap))

    return start_stream(
        activity, warehouse.mart, VISIT_SESSIONS.name, process_batch, options
    )


def start_order_visits(
    warehouse: Warehouse,
    lines: DataFrame,
    activity: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Match the order and activity streams by customer and day. Read the result with `read_order_visits`.

    A visit flags every day whose lookback window contains it, and an order flags its own day. Flags are
    combined with OR, so no stream-stream join is needed and either stream may run ahead of the other.
    """
    orders_df = with_dates(lines, ORDERS).filter(is_within_allowed_lateness())
    day_offset = F.expr(f"explode(sequence(0, {LOOKBACK_DAYS}))")
    visits_df = (
        with_dates(activity, ACTIVITY)
        .filter(is_within_allowed_lateness())
        .withColumn("age", day_offset)
    )
    flags_df = orders_df.selectExpr(
        "customer_id", "day AS order_day", "true AS ordered", "0 AS active_bits"
    ).union(
        visits_df.selectExpr(
            "customer_id", "date_add(day, age)", "false", "shiftleft(1, age)"
        )
    )

    def process_batch(mart: Draft, batch_df: DataFrame) -> None:
        mart.upsert(CUSTOMER_DAYS, _merge_day_flags(batch_df), _merge_day_flags)

    return start_stream(
        filter_not_null(flags_df, "customer_id"),
        warehouse.mart,
        CUSTOMER_DAYS.name,
        process_batch,
        options,
    )


def read_order_visits(mart: Layer) -> DataFrame:
    """Return each customer's order days with the active day count and last active day in the lookback window."""
    when_clauses = " ".join(
        f"WHEN bit_get(active_bits, {age}) = 1 THEN {age}"
        for age in range(LOOKBACK_DAYS + 1)
    )
    return (
        mart.read(CUSTOMER_DAYS)
        .filter("ordered")
        .selectExpr(
            "customer_id",
            "order_day",
            "bit_count(active_bits) AS active_days",
            f"date_sub(order_day, CASE {when_clauses} END) AS last_active_day",
        )
    )


def _merge_day_flags(marks: DataFrame) -> DataFrame:
    return marks.groupBy("customer_id", "order_day").agg(
        F.bool_or("ordered").alias("ordered"),
        F.bit_or("active_bits").alias("active_bits"),
    )


def _sessionize(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    return merge_intervals(
        intervals_df, ["customer_id"], "spell_start", "spell_end", gap
    )


def _upsert_sessions(mart: Draft, events_df: DataFrame, gap: timedelta) -> None:
    """Recompute sessions for the batch's customers, rewriting only month partitions that contain a stale session."""
    new_df, new_count = materialize_and_count(_sessionize(events_df, gap))
    customers_df = broadcast_if_small(new_df.select("customer_id"), new_count)
    candidates_df = mart.read(VISIT_SESSIONS, _find_candidate_months(mart, new_df, gap))
    existing_df = materialize(
        candidates_df.join(customers_df, "customer_id", "left_semi")
    )
    merged_df = materialize(_sessionize(existing_df.unionByName(new_df), gap))
    stale_df = existing_df.subtract(merged_df)
    affected_months = get_partition_labels(stale_df, VISIT_SESSIONS)
    unchanged_df = mart.read(VISIT_SESSIONS, affected_months).join(
        stale_df, ["customer_id", "spell_start"], "left_anti"
    )
    mart.drop_partitions(VISIT_SESSIONS, affected_months)
    mart.append(
        VISIT_SESSIONS, unchanged_df.unionByName(merged_df.subtract(existing_df))
    )
    drop_materialized(new_df, existing_df, merged_df)


def _find_candidate_months(mart: Draft, new_df: DataFrame, gap: timedelta) -> list[str]:
    """Return the month partitions that may hold sessions ending no earlier than `gap` before a new session starts."""
    cutoff_months = get_partition_labels(
        new_df.select((F.col("spell_start") - F.lit(gap)).alias("spell_end")),
        VISIT_SESSIONS,
    )
    return [
        month
        for month in mart.labels(VISIT_SESSIONS)
        if cutoff_months and month >= min(cutoff_months)
    ]
