"""Refund rates and refund-to-purchase matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import (
    TOTAL,
    is_purchase,
    is_refund,
    ratio,
    sum_or_zero,
    total_amount,
)
from starloom.operators.as_of import forward_fill
from starloom.operators.frames import filter_not_null
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize

_MATCH_KEYS = ("customer_id", "item_id")


def compute_refund_rates(lines_df: DataFrame) -> DataFrame:
    """Compute each item's sold and refunded units and amounts, and its refund rate by amount."""
    quantity = F.col("quantity")
    payment = F.col("payment_amount")
    return (
        filter_not_null(lines_df, "item_id")
        .groupBy("item_id")
        .agg(
            sum_or_zero(F.when(is_purchase(), quantity)).alias("sold_units"),
            total_amount(F.when(is_purchase(), payment)).alias("sold_amount"),
            sum_or_zero(F.when(is_refund(), quantity)).alias("refunded_units"),
            total_amount(F.when(is_refund(), payment)).alias("refunded_amount"),
            F.count_distinct(F.when(is_refund(), F.col("customer_id"))).alias(
                "refunding_customers"
            ),
        )
        .withColumn(
            "refund_rate", ratio(F.col("refunded_amount"), F.col("sold_amount"))
        )
    )


def match_refunds(lines_df: DataFrame) -> DataFrame:
    """Match each refund to the customer's latest purchase of the same item as of the refund time.

    Unmatched refunds are kept, with null purchase columns.
    """
    event_keys = [*_MATCH_KEYS, "date_time"]
    refunds_df = materialize(
        lines_df.filter(is_refund()).select(
            "report_date", "uniq_id", *event_keys, "payment_amount"
        )
    )
    timeline_df = (
        lookup_join(
            filter_not_null(lines_df, *event_keys),
            refunds_df.select(*_MATCH_KEYS).distinct(),
            _MATCH_KEYS,
            "left_semi",
        )
        .groupBy(*event_keys)
        .agg(
            F.bool_or(is_refund()).alias("refunded"),
            F.bool_or(is_purchase()).alias("purchased"),
            F.sum(F.when(is_purchase(), F.col("payment_amount")))
            .cast(TOTAL)
            .alias("amount"),
        )
    )
    purchase = F.expr("if(purchased, struct(date_time, amount), NULL)")
    matches_df = forward_fill(timeline_df, _MATCH_KEYS, "date_time", purchase).filter(
        "refunded"
    )
    return lookup_join(refunds_df, matches_df, event_keys, "left").selectExpr(
        "report_date",
        "uniq_id",
        *_MATCH_KEYS,
        "payment_amount",
        "date_time AS refund_time",
        "latest.date_time AS purchase_time",
        "latest.amount AS purchased_amount",
        "datediff(date(date_time), date(latest.date_time)) AS days_between",
    )
