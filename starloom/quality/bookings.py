"""Reconcile daily loads with a full reload.

A daily run loads only the rows that are timestamped at midnight and have been delivered by its report date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import midnight
from starloom.functions.money import is_refund, net_amount, total_amount


def find_unloaded_lines(
    orders_df: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Return the staged incremental order lines that no run in `report_dates` loads, each with a `reason`."""
    return orders_df.select(
        "report_date",
        "uniq_id",
        "date_time",
        "status",
        "payment_amount",
        _unloaded_reason(report_dates).alias("reason"),
        F.datediff("report_date", "day").alias("days_late"),
    ).filter("reason IS NOT NULL")


def reconcile_daily_loads(
    orders_df: DataFrame, report_dates: Sequence[date]
) -> DataFrame:
    """Compare full reload and daily load totals per day. They differ by `missed_amount` plus twice `refund_amount`."""
    is_loaded = F.col("booked")
    payment = F.col("payment_amount")
    return (
        orders_df.withColumn("booked", F.isnull(_unloaded_reason(report_dates)))
        .groupBy("day")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_loaded).alias("booked_lines"),
            total_amount(payment).alias("reload_amount"),
            total_amount(F.when(is_loaded, net_amount())).alias("daily_amount"),
            total_amount(F.when(~is_loaded, payment)).alias("missed_amount"),
            total_amount(F.when(is_loaded & is_refund(), payment)).alias(
                "refund_amount"
            ),
        )
    )


def _unloaded_reason(report_dates: Sequence[date]) -> Column:
    return (
        F.when(F.isnull("date_time"), "no_date")
        .when(F.expr("day < report_date"), "late")
        .when(F.col("date_time") != midnight("day"), "time_of_day")
        .when(~F.col("day").isin(list(report_dates)), "no_run")
    )
