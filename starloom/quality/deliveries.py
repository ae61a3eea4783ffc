"""Audits of delivered extracts: row counts, duplicate keys, redeliveries and column profiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL, sum_or_zero, total_amount
from starloom.operators.frames import filter_not_null, union_all
from starloom.schema import ORDERS, Feed

# Columns compared to detect whether an order line changed between deliveries.
_PAYLOAD_COLUMNS = (
    "date_time",
    "customer_id",
    "item_id",
    "quantity",
    "payment_amount",
    "status",
)


def reconcile_staging_counts(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows read, dropped and inserted per table and extract, with the cumulative stage row count."""
    extract_counts_df = union_all(
        _count_extract_rows(feed, df) for feed, df in raw_feeds.items()
    )
    cumulative_window = Window.partitionBy("table_name").orderBy(
        F.asc_nulls_first("report_date")
    )
    insert_counts_df = extract_counts_df.withColumn(
        "rows_inserted", F.expr("rows_read - rows_dropped")
    )
    return insert_counts_df.withColumn(
        "stage_rows", F.sum("rows_inserted").over(cumulative_window)
    )


def summarize_duplicate_keys(duplicates_df: DataFrame) -> DataFrame:
    """Return the row count, distinct version count and total payment per extract and duplicate delivery key."""
    versions_df = duplicates_df.groupBy("report_date", "uniq_id", *ORDERS.columns).agg(
        F.count("*").alias("copies"), F.sum("payment_amount").alias("amount")
    )
    return versions_df.groupBy("report_date", "uniq_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.sum("amount").cast(TOTAL).alias("dropped_amount"),
    )


def find_redeliveries(full_report_df: DataFrame, increments_df: DataFrame) -> DataFrame:
    """Return the delivery keys staged from multiple extracts, with the payment amounts overcounted as a result.

    Only the full report's keys that also appear in an increment are needed. After staging, a key has at most
    one row per extract, which bounds the window partition size.
    """
    orders_df = full_report_df.join(increments_df, "uniq_id", "left_semi").unionByName(
        increments_df
    )
    key_window = Window.partitionBy("uniq_id").orderBy(F.asc_nulls_first("report_date"))
    numbered_df = filter_not_null(orders_df, "uniq_id").withColumns(
        {
            "delivery": F.row_number().over(key_window),
            "sent_again": F.lead(F.lit(True)).over(key_window),
        }
    )
    payload = F.struct(*_PAYLOAD_COLUMNS)
    return (
        numbered_df.filter("delivery > 1 OR sent_again")
        .groupBy("uniq_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.min_by("report_date", "delivery").alias("first_report_date"),
            F.max("report_date").alias("last_report_date"),
            (F.min(payload) != F.max(payload)).alias("changed"),
            total_amount(F.expr("if(delivery > 1, payment_amount, NULL)")).alias(
                "excess_amount"
            ),
        )
    )


def profile_columns(df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Group by `per` and profile the other columns: nulls, exact distinct count, top frequency and max string length.

    All columns are profiled in one scan. Values are unpivoted into one column per data type to preserve their types.
    """
    dtypes = {name: sql_type for name, sql_type in df.dtypes if name not in per}
    value_cols = {
        sql_type: f"slot_{i}"
        for i, sql_type in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }
    stack_args = (
        ", ".join(
            [
                str(index),
                *(
                    f"`{name}`" if dtype == sql_type else f"cast(NULL AS {dtype})"
                    for dtype in value_cols
                ),
            ]
        )
        for index, (name, sql_type) in enumerate(dtypes.items())
    )
    unpivoted_df = df.selectExpr(
        *per,
        f"stack({len(dtypes)}, {', '.join(stack_args)}) AS (index, {', '.join(value_cols.values())})",
    )
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .withColumn(
            "is_null",
            F.expr(
                " AND ".join(
                    f"{value_col} IS NULL" for value_col in value_cols.values()
                )
            ),
        )
        .groupBy(*per, F.get(F.lit(list(dtypes)), "index").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.expr("max(if(is_null, 0, count)) AS top_count"),
            F.max(F.char_length(value_cols["string"])).alias("max_length"),
        )
    )


def _count_extract_rows(feed: Feed, df: DataFrame) -> DataFrame:
    if feed.has_delivery_key:
        key_counts_df = df.groupBy("report_date", "uniq_id").agg(
            F.count("*").alias("copies")
        )
    else:
        key_counts_df = df.selectExpr("report_date", "1L AS copies")
    return key_counts_df.groupBy(
        F.lit(feed.name).alias("table_name"), "report_date"
    ).agg(
        F.sum("copies").alias("rows_read"),
        sum_or_zero(F.expr("nullif(copies, 1)")).alias("rows_dropped"),
        F.expr("count_if(copies > 1) AS repeated_keys"),
    )
