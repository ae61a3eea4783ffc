"""Sales reports by period and city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_start
from starloom.functions.money import is_purchase, is_refund, net_amount, total_amount
from starloom.operators.frames import filter_not_null, union_all
from starloom.storage.scratch import materialize


def rollup_sales(lines_df: DataFrame) -> DataFrame:
    """Roll up sales and distinct customers from year, month and city (`level` 3) to the grand total (`level` 0).

    Order lines are pre-aggregated per customer so that the rollup expands far fewer rows.
    """
    rollup_cols = ("year_num", "month_num", "city_id")
    customer_sales_df = (
        lines_df.withColumns({"year_num": F.year("day"), "month_num": F.month("day")})
        .groupBy(*rollup_cols, "customer_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.when(is_purchase(), F.col("payment_amount"))).alias("gross"),
            F.sum(F.when(is_refund(), F.col("payment_amount"))).alias("refunded"),
        )
    )
    return (
        customer_sales_df.rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("lines").alias("line_count"),
            total_amount("gross").alias("gross_amount"),
            total_amount("refunded").alias("refunded_amount"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .withColumn("net_amount", F.expr("gross_amount - refunded_amount"))
        .select(
            "level",
            *rollup_cols,
            "line_count",
            "gross_amount",
            "refunded_amount",
            "net_amount",
            "customers"
        )
    )


def rank_best_sellers(lines_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` items by net sales per month and city, using each item's latest name.

    Spark also applies the rank filter before the shuffle, so a large city doesn't cause a skewed partition.
    """
    item_sales_df = materialize(
        filter_not_null(lines_df, "date_time", "city_id", "item_id", "payment_amount")
        .groupBy(month_start("day").alias("month"), "city_id", "item_id", "item_name")
        .agg(F.sum(net_amount()).alias("amount"), F.max("date_time").alias("last_seen"))
    )
    latest_names_df = item_sales_df.groupBy("item_id").agg(
        F.expr("max(struct(last_seen, item_name)).item_name AS item_name")
    )
    rank_window = Window.partitionBy("month", "city_id").orderBy(
        F.desc("net_amount"), "item_id"
    )
    return (
        item_sales_df.groupBy("month", "city_id", "item_id")
        .agg(total_amount("amount").alias("net_amount"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(latest_names_df, "item_id")
        .select("month", "city_id", "position", "item_id", "item_name", "net_amount")
    )


def compute_moving_totals(lines_df: DataFrame) -> DataFrame:
    """Compute net sales for every city and trading day, with rolling 7-day, 28-day and month-to-date totals."""
    valid_df = filter_not_null(lines_df, "day", "city_id")
    daily_df = materialize(
        valid_df.groupBy("city_id", "day").agg(F.sum(net_amount()).alias("amount"))
    )
    # A single array is safe here: its size depends on the number of distinct dates, not the row count.
    trading_days = daily_df.agg(F.collect_set("day")).scalar()
    cities_df = daily_df.select("city_id").distinct()
    date_spine_df = cities_df.withColumn("days", trading_days).selectExpr(
        "city_id", "explode(days) AS day"
    )

    rolling_window = Window.partitionBy("city_id").orderBy(F.unix_date("day"))
    month_to_date_window = Window.partitionBy("city_id", month_start("day")).orderBy(
        "day"
    )
    return (
        union_all([daily_df, date_spine_df])
        .groupBy("city_id", "day")
        .agg(total_amount("amount").alias("net_amount"))
        .withColumns(
            {
                "net_7d": F.sum("net_amount").over(rolling_window.rangeBetween(-6, 0)),
                "net_28d": F.sum("net_amount").over(
                    rolling_window.rangeBetween(-27, 0)
                ),
                "net_month_to_date": F.sum("net_amount").over(month_to_date_window),
            }
        )
    )
