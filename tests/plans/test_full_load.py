"""Tests for building the warehouse from a single full report."""

import pytest
from pyspark.errors import PySparkException

from starloom.errors import IntegrityError
from starloom.plans.full_load import load_calendar, run_full_load
from starloom.plans.warehouse import Warehouse, check_calendar_keys
from starloom.schema import (
    D_CALENDAR,
    D_CUSTOMER,
    D_ITEM,
    F_ACTIVITY,
    F_DAILY_SALES,
    ZERO_QUANTITY_LINES,
)
from tests.support.rows import (
    assert_rows,
    make_research_record,
    make_df,
    order,
    make_staged_feeds,
    collect_rows,
    visit,
)

NUT_ORDER_FIELDS = {
    "customer_id": 11,
    "first_name": "Bo",
    "item_id": 101,
    "item_name": "nut",
}
ORDER_LINES = [
    order("2023-02-19", quantity=2, payment_amount="10.01"),
    order(
        "2023-02-20 09:30",
        city_id=2,
        item_name="bolt M8",
        quantity=4,
        payment_amount="30.00",
    ),
    order("2023-02-20", **NUT_ORDER_FIELDS, payment_amount="5.00", status="refunded"),
    order("2023-02-20", **NUT_ORDER_FIELDS, quantity=3, payment_amount="6.00"),
    order("2023-02-20", **NUT_ORDER_FIELDS, quantity=0, payment_amount="8.00"),
    *[order("2023-02-21", customer_id=12, item_id=102)] * 2,
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse = Warehouse(
        spark, tmp_path_factory.mktemp("full"), stage="raw", mart="star"
    )
    run_full_load(warehouse, make_staged_feeds(spark, [order("2020-01-01", item_id=1)]))
    run_full_load(
        warehouse,
        make_staged_feeds(
            spark,
            ORDER_LINES,
            [visit("2023-02-20", quantity=9)],
            [make_research_record("2023-02-18")],
        ),
    )
    return warehouse


def test_star_schema_contains_only_latest_report(loaded):
    mart = loaded.mart.snapshot()
    assert_rows(
        mart.read(D_CALENDAR), [(1, 18), (2, 19), (3, 20)], "date_id", "day_num"
    )
    assert_rows(mart.read(D_CUSTOMER), [(10, "Ann", "Lee", 2), (11, "Bo", "Lee", 1)])
    assert_rows(mart.read(D_ITEM), [(100, "bolt M8"), (101, "nut")])
    assert_rows(mart.read(F_ACTIVITY), [(1, 3, 9, None)])


def test_full_load_treats_refunds_as_shipped_and_records_zero_quantity_lines(loaded):
    expected = [
        (2, 100, 10, "5.01", 2, "10.01", "shipped", None),
        (3, 100, 10, "7.50", 4, "30.00", "shipped", None),
        (3, 101, 11, "3.50", 4, "19.00", "shipped", None),
    ]
    assert_rows(loaded.mart.read(F_DAILY_SALES), expected)
    assert_rows(
        loaded.mart.read(ZERO_QUANTITY_LINES), [("2023-02-20", 101, 11, "8.00", None)]
    )


@pytest.mark.parametrize(
    ("lines", "error", "message"),
    [
        (
            [order(quantity=0)],
            IntegrityError,
            "zero_divisor: quantity on 1 order lines",
        ),
        ([order(item_name="x" * 151)], IntegrityError, "too_long: item_name"),
        (
            [order(payment_amount="999999999999.99"), order()],
            PySparkException,
            "OUT_OF_RANGE",
        ),
    ],
)
def test_failed_load_leaves_warehouse_unchanged(spark, loaded, lines, error, message):
    totals_before = collect_rows(loaded.control_totals())
    with pytest.raises(error, match=message):
        run_full_load(loaded, make_staged_feeds(spark, lines), strict=True)
    assert_rows(loaded.control_totals(), totals_before)


@pytest.mark.parametrize(
    ("table", "date_id", "message"),
    [(D_CALENDAR, 1, "null or repeated"), (F_ACTIVITY, 9, "not in the calendar")],
)
def test_invalid_calendar_keys_are_not_published(
    spark, loaded, table, date_id, message
):
    with pytest.raises(IntegrityError, match=message), loaded.mart.draft() as mart:
        mart.append(table, make_df(spark, "date_id bigint", [(date_id,)]))
        check_calendar_keys(mart)
    check_calendar_keys(loaded.mart.snapshot())


def test_calendar_reload_cannot_change_keys_referenced_by_facts(spark, loaded):
    with pytest.raises(
        IntegrityError, match="changes the keys"
    ), loaded.mart.draft() as mart:
        load_calendar(mart, make_staged_feeds(spark, ORDER_LINES))


def test_registered_views_are_queryable_by_layer_name(spark, loaded):
    loaded.register_views()
    quantity_sql = "SELECT item_name, sum(quantity) FROM star.f_daily_sales JOIN star.d_item USING (item_id) GROUP BY 1"
    assert_rows(spark.sql(quantity_sql), [("bolt M8", 6), ("nut", 4)])
    assert spark.table("raw.user_order_log").count() == 5
    assert spark.table("star.f_daily_sales").columns == list(F_DAILY_SALES.columns)
