"""Customer retention reports. Order lines are aggregated per customer and period before window functions run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, month_start, week_start
from starloom.functions.money import is_purchase, is_refund, total_amount
from starloom.operators.frames import filter_not_null


def compute_weekly_retention(lines_df: DataFrame) -> DataFrame:
    """Count new, returning and refunding customers per week, with their revenue and refund totals."""
    payment = F.col("payment_amount")
    first_purchase_week = F.min(F.expr("if(purchased, week_start, NULL)")).over(
        Window.partitionBy("customer_id")
    )
    return (
        filter_not_null(lines_df, "day", "customer_id")
        .groupBy("customer_id", week_start("day").alias("week_start"))
        .agg(
            F.bool_or(is_purchase()).alias("purchased"),
            F.bool_or(is_refund()).alias("refunded"),
            F.sum(F.when(is_purchase(), payment)).alias("revenue"),
            F.sum(F.when(is_refund(), payment)).alias("refunds"),
        )
        .withColumn("first_week", first_purchase_week)
        .groupBy("week_start")
        .agg(
            F.expr("count_if(week_start = first_week) AS new_customers"),
            F.expr(
                "count_if(purchased AND week_start > first_week) AS returning_customers"
            ),
            F.count_if("refunded").alias("refunding_customers"),
            total_amount(F.expr("if(week_start = first_week, revenue, NULL)")).alias(
                "new_revenue"
            ),
            total_amount(F.expr("if(week_start > first_week, revenue, NULL)")).alias(
                "returning_revenue"
            ),
            total_amount("refunds").alias("refunded_amount"),
        )
    )


def compute_monthly_cohorts(lines_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    return (
        filter_not_null(lines_df, "day", "customer_id")
        .filter(is_purchase())
        .groupBy("customer_id", month_start("day").alias("month"))
        .agg(F.sum("payment_amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            total_amount("amount").alias("revenue"),
        )
        # The whole cohort is active in its first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.expr("active_customers / cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )
