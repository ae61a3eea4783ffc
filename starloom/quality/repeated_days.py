"""Find duplicate calendar days caused by exact matching, simulating all runs at once without loading any tables.

A non-midnight timestamp never equals a calendar day's midnight. Starting with the run that first sees one, every
run inserts that day again, and the day's own run loads its orders under every key the day has at that point.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import midnight
from starloom.functions.money import net_amount, total_amount
from starloom.marts.facts import select_rows_to_load
from starloom.operators.frames import filter_not_null, union_all
from starloom.operators.running_totals import add_running_totals
from starloom.schema import ORDERS
from starloom.sources.extracts import StagedFeeds
from starloom.storage.scratch import materialize


def find_extra_calendar_keys(
    staged: StagedFeeds, report_dates: Sequence[date]
) -> DataFrame:
    """Return every calendar key after a day's first, with the fact count and amount duplicated under it.

    `report_dates` lists the runs to simulate and must be in ascending order.
    """
    run_dates = F.lit(list(report_dates)).cast("array<date>")
    day_window = Window.partitionBy("day")
    keys_df = add_running_totals(
        _get_calendar_additions(staged, report_dates),
        ["run", "day"],
        {"keys": F.lit(1)},
    ).select(
        F.col("running_keys").alias("date_id"),
        midnight("day").alias("fact_date"),
        F.min("running_keys").over(day_window).alias("first_date_id"),
        F.count("*").over(day_window).alias("day_keys"),
        F.get(run_dates, F.col("run") - 1).alias("added_on"),
    )
    loaded_sales_df = (
        select_rows_to_load(staged[ORDERS], report_dates)
        .groupBy("date_time", "report_date")
        .agg(
            F.count_distinct(F.struct("item_id", "customer_id", "status")).alias(
                "sales_facts"
            ),
            total_amount(net_amount()).alias("rebooked_amount"),
        )
    )
    extra_keys_df = keys_df.filter("date_id > first_date_id")
    joined_df = extra_keys_df.join(
        loaded_sales_df,
        F.expr("fact_date = date_time AND added_on <= report_date"),
        "left",
    )
    return joined_df.drop("date_time", "report_date").fillna(0)


def _get_calendar_additions(
    staged: StagedFeeds, report_dates: Sequence[date]
) -> DataFrame:
    """Return one row for each `day` that each `run` adds to the calendar. Run 0 is the full load."""
    run_index = F.coalesce(
        F.array_position(
            F.lit(list(report_dates)).cast("array<date>"), F.col("report_date")
        ),
        F.lit(0),
    )
    event_days_df = union_all(
        df.select(
            "report_date",
            "day",
            (F.col(feed.time_column) != midnight("day")).alias("is_timed"),
        )
        for feed, df in staged.items()
    )
    runs_by_day = (
        event_days_df.distinct().withColumn("run", run_index.cast("int")).groupBy("day")
    )
    first_seen_df = materialize(
        runs_by_day.agg(
            F.expr("min(run) AS seen"), F.expr("min(if(is_timed, run, NULL)) AS timed")
        )
    )

    last_run = len(report_dates)
    first_run, first_null_day_run = first_seen_df.selectExpr(
        "min(seen)", "min(if(day IS NULL, seen, NULL))"
    ).first()
    if first_null_day_run is not None and first_null_day_run == first_run:
        # An empty calendar accepts a null date, after which NOT IN rejects all further inserts.
        last_run = first_run
    repeat_runs_expr = (
        f"filter(sequence(0, {last_run}), run -> run > 0 AND run >= timed)"
    )
    additions_df = filter_not_null(first_seen_df, "day").selectExpr(
        "day", f"explode(array_union(array(seen), {repeat_runs_expr})) AS run"
    )
    return additions_df.filter(F.col("run") <= last_run)
