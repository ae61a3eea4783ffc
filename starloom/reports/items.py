"""Item-level reports: ABC classification, daily prices and price changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    from_cents,
    is_purchase,
    net_amount,
    ratio,
    total_amount,
    unit_price_cents,
)
from starloom.operators.frames import filter_not_null
from starloom.operators.running_totals import add_running_totals


def assign_abc_classes(
    orders_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive net sales and classify each by the cumulative sales share of higher-ranked items."""
    sales_df = (
        filter_not_null(orders_df, "item_id")
        .groupBy("item_id")
        .agg(total_amount(net_amount()).alias("net_amount"))
    )
    ranked_df = add_running_totals(
        sales_df.filter("net_amount > 0"),
        order=[F.desc("net_amount"), "item_id"],
        measures={"items": F.lit(1), "amount": F.col("net_amount")},
    )
    abc_class_expr = f"""CASE WHEN 100 * (running_amount - net_amount) < {a_percent} * total_amount THEN 'A'
                         WHEN 100 * (running_amount - net_amount) < {b_percent} * total_amount THEN 'B'
                         ELSE 'C' END"""
    return ranked_df.select(
        "item_id",
        "net_amount",
        F.col("running_items").alias("position"),
        ratio(F.col("running_amount"), F.col("total_amount")).alias("cumulative_share"),
        F.expr(abc_class_expr).alias("abc_class"),
    )


def compute_daily_prices(orders_df: DataFrame) -> DataFrame:
    """Compute each item's lower median unit price per day, over purchases with a positive quantity and payment.

    The median is computed from a histogram, so the window sees one row per distinct price instead of per line.
    """
    purchases_df = (
        filter_not_null(orders_df, "day", "item_id")
        .filter(is_purchase())
        .filter("quantity > 0 AND payment_amount > 0")
    )
    item_day_window = Window.partitionBy("item_id", "day")
    return (
        purchases_df.groupBy("item_id", "day", unit_price_cents().alias("cents"))
        .agg(F.count("*").alias("lines"))
        .withColumn("up_to_here", F.sum("lines").over(item_day_window.orderBy("cents")))
        .withColumn("line_count", F.sum("lines").over(item_day_window))
        .filter("(line_count + 1) div 2 BETWEEN up_to_here - lines + 1 AND up_to_here")
        .select("item_id", "day", from_cents("cents").alias("price"), "line_count")
    )


def detect_price_changes(orders_df: DataFrame) -> DataFrame:
    """Return the days on which an item's median price differs from that of its previous day with sales."""
    item_window = Window.partitionBy("item_id").orderBy("day")
    lagged_prices_df = compute_daily_prices(orders_df).select(
        "item_id",
        "day",
        "price",
        F.lag("day").over(item_window).alias("previous_day"),
        F.lag("price").over(item_window).alias("previous_price"),
        "line_count",
    )
    return lagged_prices_df.filter("price != previous_price")
