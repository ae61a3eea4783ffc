"""The customer dimension in three forms: all distinct names, current state (SCD Type 1) and history (SCD Type 2)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null

TRACKED_COLUMNS = ("first_name", "last_name", "city_id")


def get_customer_names(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per customer, name and `group_cols` value, with the group's maximum `city_id`."""
    return lines.groupBy("customer_id", "first_name", "last_name", *group_cols).agg(
        F.max("city_id").alias("city_id")
    )


def latest_sightings(lines: DataFrame) -> DataFrame:
    """Each customer's `latest` line, and their latest line in the full report as `loaded`."""
    return (
        filter_not_null(lines, "customer_id", "date_time")
        .groupBy("customer_id")
        .agg(
            F.max(_customer_snapshot()).alias("latest"),
            F.max(F.when(F.isnull("report_date"), _customer_snapshot())).alias(
                "loaded"
            ),
        )
    )


def get_current_customers(snapshots: DataFrame) -> DataFrame:
    """Return each customer's current name and city, with the change type relative to the full report."""
    is_unchanged = " AND ".join(
        f"latest.{name} <=> loaded.{name}" for name in TRACKED_COLUMNS
    )
    return snapshots.selectExpr(
        "customer_id",
        *(f"latest.{name}" for name in TRACKED_COLUMNS),
        "latest.date_time AS last_seen",
        f"CASE WHEN loaded IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS change",
    )


def build_customer_versions(lines: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each customer's name and city; `valid_to` is exclusive.

    Each day's state comes from its last order line, so the windows process one row per customer and day.
    """
    daily_states = (
        filter_not_null(lines, "customer_id", "date_time")
        .groupBy("customer_id", "day")
        .agg(F.max(_customer_snapshot()).alias("last"))
        .select(
            "customer_id",
            "day",
            F.struct(*(f"last.{name}" for name in TRACKED_COLUMNS)).alias("state"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    changes = daily_states.withColumn(
        "before", F.lag("state").over(customer_window)
    ).filter("NOT (state <=> before)")
    return changes.select(
        "customer_id",
        F.row_number().over(customer_window).alias("version"),
        "state.*",
        F.col("day").alias("valid_from"),
        F.lead("day").over(customer_window).alias("valid_to"),
    )


def _customer_snapshot() -> Column:
    """Return a struct of customer attributes that sorts by time, then extract (full report first), then `uniq_id`."""
    return F.struct("date_time", "report_date", "uniq_id", *TRACKED_COLUMNS)
