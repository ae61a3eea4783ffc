"""Conversion and attribution reports that link site activity to purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import month_start, week_start
from starloom.functions.money import is_purchase, total_amount
from starloom.operators.as_of import forward_fill
from starloom.operators.frames import filter_not_null, union_all


def compute_conversion_rates(
    activity_df: DataFrame, lines_df: DataFrame, within_days: int = 3
) -> DataFrame:
    """Compute visit-to-purchase conversion rates per week and action.

    A visit converts if the customer purchases on the same day or up to `within_days` days later.
    Each customer-week is encoded as 7-bit masks, one for visit days and one for days within a purchase's
    conversion window. This turns the range join into an equi-join with one row per key on the purchase side.
    """
    join_keys = ("customer_id", "week_start")
    # `offset` is the number of days to the purchase from the Monday of each week its conversion window overlaps.
    conversion_mask = f"shiftleft(2, least(offset, 6)) - shiftleft(1, greatest(offset - {within_days}, 0))"
    purchases_df = (
        filter_not_null(lines_df, "customer_id", "day")
        .filter(is_purchase())
        .withColumn(
            "offset", F.expr(f"explode(sequence(weekday(day), {within_days} + 6, 7))")
        )
        .withColumn("week_start", F.date_sub("day", "offset"))
        .groupBy(*join_keys)
        .agg(F.expr(f"bit_or({conversion_mask}) AS converted_days"))
    )
    return (
        filter_not_null(activity_df, "customer_id", "day", "action_id")
        .withColumn("week_start", week_start("day"))
        .groupBy(*join_keys, "action_id")
        .agg(F.expr("bit_or(shiftleft(1, weekday(day))) AS visit_days"))
        .join(purchases_df, list(join_keys), "left")
        .groupBy("week_start", "action_id")
        .agg(
            F.expr("sum(bit_count(visit_days)) AS visits"),
            F.expr(
                "sum(bit_count(visit_days & coalesce(converted_days, 0))) AS converted"
            ),
        )
        .withColumn("conversion_rate", F.expr("converted / visits"))
    )


def attribute_last_touch_revenue(
    activity_df: DataFrame, lines_df: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Attribute each purchase to the customer's last action in the preceding `within_hours`, and aggregate by month.

    Unattributed purchases are reported under a null `action_id`.
    """
    event_keys = ("customer_id", "date_time")
    touchpoints_df = filter_not_null(activity_df, *event_keys, "action_id").select(
        *event_keys, "action_id"
    )
    purchases_df = (
        filter_not_null(lines_df, "date_time")
        .filter(is_purchase())
        .selectExpr(*event_keys, "payment_amount", "1 AS line")
    )
    events_df = union_all([touchpoints_df, purchases_df])
    timeline_df = events_df.groupBy(*event_keys).agg(
        F.max("action_id").alias("action_id"),
        F.count("line").alias("lines"),
        F.sum("payment_amount").alias("amount"),
    )
    touchpoint = F.expr("if(action_id IS NULL, NULL, struct(date_time, action_id))")
    attributed_action = F.expr(
        f"if(latest.date_time >= date_time - INTERVAL {within_hours} HOURS, latest.action_id, NULL)"
    )
    return (
        forward_fill(timeline_df, ["customer_id"], "date_time", touchpoint)
        .filter("lines > 0")
        .groupBy(
            month_start(F.to_date("date_time")).alias("month"),
            attributed_action.alias("action_id"),
        )
        .agg(
            F.sum("lines").alias("purchase_lines"),
            total_amount("amount").alias("revenue"),
        )
    )
