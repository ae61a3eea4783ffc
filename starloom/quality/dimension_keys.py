"""Validate dimension keys against the staged rows that reference them.

Each check unpivots the key columns first, so a staged feed is scanned once for all of its keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null, union_all
from starloom.schema import ACTIVITY, D_CUSTOMER, D_ITEM, ORDERS, RESEARCH, Feed
from starloom.sources.extracts import StagedFeeds
from starloom.storage.scratch import materialize

# The numeric SQL expression for each kind of key, and the label for each feed in audit output.
_KEY_EXPRS = {
    "day": "cast(unix_date(day) AS bigint)",
    "customer": "customer_id",
    "item": "item_id",
}
_FEED_LABELS = {ORDERS: "order", ACTIVITY: "activity", RESEARCH: "research"}


def find_ambiguous_keys(orders_df: DataFrame) -> DataFrame:
    """Return the null IDs and IDs with multiple names that daily loads would insert into the dimensions.

    Joining to the dimension would fan out each of an ID's `order_lines` into `dimension_rows` rows.
    """
    members_df = orders_df.selectExpr(
        f"""stack(2, '{D_CUSTOMER.name}', customer_id, first_name, last_name, '{D_ITEM.name}', item_id, item_name, NULL)
            AS (table_name, key_value, name, second_name)"""
    )
    key_counts_df = (
        members_df.groupBy(*members_df.columns)
        .count()
        .groupBy(
            "table_name",
            "key_value",
            F.expr("if(key_value IS NULL, 'null_key', 'repeated_key') AS problem"),
        )
        .agg(F.count("*").alias("dimension_rows"), F.sum("count").alias("order_lines"))
    )
    return key_counts_df.filter("key_value IS NULL OR dimension_rows > 1")


def find_missing_keys(full_report: StagedFeeds, increments: StagedFeeds) -> DataFrame:
    """Return the day, customer and item keys in `increments` missing from dimensions built from `full_report`."""
    existing_df = _unpivot_keys(
        full_report,
        {ORDERS: ("day", "customer", "item"), ACTIVITY: ("day",), RESEARCH: ("day",)},
    )
    referenced_df = _unpivot_keys(
        increments, {ORDERS: ("day", "customer", "item"), ACTIVITY: ("day", "customer")}
    )
    return (
        filter_not_null(referenced_df, "key_value")
        .groupBy("key_name", "kind", "key_value")
        .agg(
            F.count("*").alias("orphan_rows"),
            F.min("report_date").alias("first_report_date"),
        )
        .join(
            existing_df.select("kind", "key_value").distinct(),
            ["kind", "key_value"],
            "left_anti",
        )
        .selectExpr(
            "key_name AS check_name",
            "if(kind = 'day', string(date_from_unix_date(key_value)), string(key_value)) AS missing_key",
            "orphan_rows",
            "first_report_date",
        )
    )


def classify_new_keys(full_report: StagedFeeds, increments: StagedFeeds) -> DataFrame:
    """Classify each null or new key in `increments` under NOT IN semantics: 'admitted', 'null_value' or 'blocked'."""
    key_kinds = {ORDERS: ("customer", "item"), ACTIVITY: ("customer",)}
    keys_df = union_all(
        [
            _unpivot_keys(full_report, key_kinds).withColumn("loaded", F.lit(True)),
            _unpivot_keys(increments, key_kinds),
        ]
    )
    key_counts_df = materialize(
        keys_df.groupBy("key_name", "key_value").agg(
            F.expr("count_if(loaded IS NULL) AS row_count"),
            F.expr("count(loaded) > 0 AS known"),
        )
    )
    # Safe to broadcast: at most three rows, one per key name with existing values.
    null_flags_df = (
        key_counts_df.filter("known")
        .groupBy("key_name")
        .agg(F.bool_or(F.isnull("key_value")).alias("null_known"))
    )
    return (
        key_counts_df.filter("row_count > 0 AND (key_value IS NULL OR NOT known)")
        .join(F.broadcast(null_flags_df), "key_name", "left")
        .selectExpr(
            "key_name",
            "key_value",
            "row_count",
            """CASE WHEN null_known IS NULL THEN 'admitted'
                    WHEN key_value IS NULL THEN 'null_value'
                    WHEN null_known THEN 'blocked'
                    ELSE 'admitted' END AS verdict""",
        )
    )


def _unpivot_keys(
    staged: StagedFeeds, key_kinds: Mapping[Feed, Sequence[str]]
) -> DataFrame:
    """Unpivot the key columns into one row per staged row and requested kind of key."""

    def unpivot_feed(feed: Feed) -> DataFrame:
        stack_args = ", ".join(
            f"'{_FEED_LABELS[feed]}_{kind}', '{kind}', {_KEY_EXPRS[kind]}"
            for kind in key_kinds[feed]
        )
        stack_expr = f"stack({len(key_kinds[feed])}, {stack_args}) AS (key_name, kind, key_value)"
        return staged[feed].selectExpr("report_date", stack_expr)

    return union_all(map(unpivot_feed, key_kinds))
