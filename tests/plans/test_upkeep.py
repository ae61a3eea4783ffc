"""Tests for merges, cascading updates and deletes, and compaction."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starloom.errors import IntegrityError
from starloom.marts.customers import get_current_customers
from starloom.plans.full_load import run_full_load
from starloom.plans.maintenance import update_date_keys, delete_days
from starloom.plans.merges import CURRENT_CUSTOMERS, RUNNING_SALES
from starloom.schema import D_CALENDAR, F_ACTIVITY, F_DAILY_SALES, ORDERS
from tests.support.rows import assert_rows, delivered, order, make_staged_feeds, visit

MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)
ORDER_LINES = [
    order("2024-01-20", quantity=3, payment_amount="0.01"),
    order("2024-02-06", report_date=MONDAY, city_id=2, status="refunded"),
    order(
        "2024-01-20 18:00",
        report_date=TUESDAY,
        city_id=3,
        quantity=3,
        payment_amount="0.02",
    ),
    order(None, report_date=TUESDAY),
]


def test_extract_merges_are_order_independent_and_idempotent(spark, warehouse):
    for report_date in (TUESDAY, None, MONDAY, TUESDAY):
        with warehouse.mart.draft() as mart:
            for target in (RUNNING_SALES, CURRENT_CUSTOMERS):
                target.merge(mart, delivered(spark, ORDERS, ORDER_LINES), [report_date])
    expected = [("2024-01-20", 2, "0.01", "0.03"), ("2024-02-06", 1, "1.00", "-1.00")]
    assert_rows(
        mart.read(RUNNING_SALES.table),
        expected,
        "fact_date",
        "line_count",
        "price",
        "payment_amount",
    )
    assert_rows(
        mart.read(RUNNING_SALES.quarantine.table),
        [(None, "2024-02-06")],
        "date_time",
        "report_date",
    )
    assert_rows(
        get_current_customers(mart.read(CURRENT_CUSTOMERS.table)),
        [(10, "Ann", "Lee", 2, "2024-02-06", "updated")],
    )


def test_calendar_changes_cascade_atomically_to_both_fact_tables(spark, warehouse):
    dates = ["2024-01-01", "2024-02-01", None]
    run_full_load(
        warehouse, make_staged_feeds(spark, map(order, dates), map(visit, dates))
    )
    with pytest.raises(IntegrityError, match="repeated"):
        update_date_keys(warehouse, F.col("year_num"))
    delete_days(warehouse, F.col("date_id") == 1)
    update_date_keys(warehouse, F.col("month_num") * 100)
    assert_rows(warehouse.mart.read(D_CALENDAR), [(200,), (3,)], "date_id")
    for fact_table in (F_ACTIVITY, F_DAILY_SALES):
        assert_rows(warehouse.mart.read(fact_table), [(200,), (None,)], "date_id")


def test_deleting_old_days_does_not_rewrite_unaffected_files(spark, warehouse):
    run_full_load(
        warehouse,
        make_staged_feeds(
            spark, [order(str(MONDAY - timedelta(days=age))) for age in range(100)]
        ),
    )
    snapshot_before = warehouse.mart.snapshot()
    delete_days(warehouse, F.col("date_id") < 60)
    snapshot_after = warehouse.mart.snapshot()
    assert_rows(snapshot_after.read(F_DAILY_SALES), zip(range(60, 101)), "date_id")
    assert_rows(
        snapshot_after.written_since(snapshot_before, F_DAILY_SALES),
        zip(range(60, 64)),
        "date_id",
    )
