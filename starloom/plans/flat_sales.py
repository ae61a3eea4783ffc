"""A denormalized table of sales facts with calendar, item and customer attributes, for tools that cannot join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import IntegrityError
from starloom.functions.money import AMOUNT
from starloom.marts.customers import TRACKED_COLUMNS
from starloom.operators.frames import filter_not_null
from starloom.operators.joins import lookup_join
from starloom.plans.warehouse import Warehouse
from starloom.schema import D_CALENDAR, D_CUSTOMER, D_ITEM, F_DAILY_SALES
from starloom.session import run_concurrently
from starloom.storage.layer import Snapshot
from starloom.storage.table import Table

FLAT_SALES = Table(
    "flat_sales",
    {
        "fact_date": "timestamp_ntz",
        "year_num": "int",
        "month_num": "int",
        "item_id": "bigint",
        "item_name": "string",
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city_id": "bigint",
        "customer_rows": "bigint",
        "quantity": "bigint",
        "payment_amount": AMOUNT,
    },
)


def flatten_sales(warehouse: Warehouse) -> None:
    """Overwrite `flat_sales`, failing if its row count, total quantity or total amount differs from the sales fact."""
    with warehouse.mart.draft() as mart:
        mart.replace(FLAT_SALES, _denormalize_sales(mart))
        totals_queries = (
            mart.read(table)
            .selectExpr("count(*)", "sum(quantity)", "sum(payment_amount)")
            .first
            for table in (F_DAILY_SALES, FLAT_SALES)
        )
        expected, actual = run_concurrently(mart.spark, *totals_queries)
        if actual != expected:
            raise IntegrityError(
                f"{FLAT_SALES.name} has the totals {tuple(actual)} instead of {tuple(expected)}"
            )


def _denormalize_sales(mart: Snapshot) -> DataFrame:
    """Join sales facts to their dimensions, keeping the row with the greatest name per ID to avoid join fan-out."""
    items_df = (
        filter_not_null(mart.read(D_ITEM), "item_id")
        .groupBy("item_id")
        .agg(F.max("item_name").alias("item_name"))
    )
    customers_df = (
        filter_not_null(mart.read(D_CUSTOMER), "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(*TRACKED_COLUMNS)).alias("shown"),
            F.count("*").alias("customer_rows"),
        )
        .select("customer_id", "shown.*", "customer_rows")
    )
    sales_df = mart.read(F_DAILY_SALES).join(mart.read(D_CALENDAR), "date_id", "left")
    sales_df = lookup_join(
        lookup_join(sales_df, items_df, ["item_id"], "left"),
        customers_df,
        ["customer_id"],
        "left",
    )
    return sales_df.select(*FLAT_SALES.columns).fillna({"customer_rows": 0})
