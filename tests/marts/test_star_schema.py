"""Tests for dimension and fact table logic, using datasets small enough to verify by hand."""

from datetime import date

import pytest

from starloom.marts.calendar import (
    absent_days,
    build_calendar,
    days_of_unknown_timestamps,
)
from starloom.marts.customers import get_customer_names, build_customer_versions
from starloom.marts.facts import (
    build_activity_fact,
    select_rows_to_load,
    build_sales_fact,
)
from starloom.marts.research import latest_figures
from starloom.schema import ACTIVITY, ORDERS, RESEARCH
from tests.support.rows import (
    assert_rows,
    make_research_record,
    make_df,
    order,
    make_staged_feeds,
    staged,
    visit,
)


def make_calendar_df(spark, *dates):
    return make_df(
        spark, "date_id bigint, fact_date timestamp_ntz", enumerate(dates, 1)
    )


def test_calendar_assigns_keys_to_dates_from_all_feeds_with_nulls_last(spark):
    feeds = make_staged_feeds(
        spark,
        [order("2024-05-02 09:30"), order(None)],
        [visit("2024-05-02")],
        [make_research_record("2023-09-03")],
    )
    expected = [
        (1, "2023-09-03", 3, 9, "September", 2023),
        (2, "2024-05-02", 2, 5, "May      ", 2024),
        (3, None, None, None, None, None),
    ]
    assert_rows(build_calendar(feeds), expected)


@pytest.mark.parametrize(
    ("new_days", "known", "added"),
    [
        (
            days_of_unknown_timestamps,
            ["2024-01-01", "2024-01-02"],
            [(3, "2024-01-02"), (4, "2024-01-03")],
        ),
        (days_of_unknown_timestamps, ["2024-01-01", None], []),
        (
            days_of_unknown_timestamps,
            [],
            [(1, "2024-01-01"), (2, "2024-01-02"), (3, "2024-01-03"), (4, None)],
        ),
        (absent_days, ["2024-01-01", "2024-01-02", None], [(4, "2024-01-03")]),
    ],
    ids=[
        "time_of_day_repeats_a_day",
        "null_blocks",
        "empty_admits_all",
        "each_day_once",
    ],
)
def test_new_calendar_rows_continue_surrogate_key_sequence(
    spark, new_days, known, added
):
    lines = [
        order(time)
        for time in ("2024-01-01", "2024-01-02", "2024-01-02 09:30", "2024-01-03", None)
    ]
    assert_rows(
        new_days(make_staged_feeds(spark, lines), make_calendar_df(spark, *known)),
        added,
        "date_id",
        "fact_date",
    )


def test_customer_has_one_row_per_name_with_max_city_id(spark):
    orders_df = staged(
        spark,
        ORDERS,
        [order(city_id=3), order(city_id=None), order(last_name="Roe", city_id=2)],
    )
    assert_rows(
        get_customer_names(orders_df), [(10, "Ann", "Lee", 3), (10, "Ann", "Roe", 2)]
    )


def test_returning_to_previous_city_creates_new_customer_version(spark):
    history = [
        ("2024-01-01", 1),
        ("2024-01-02", 9),
        ("2024-01-02 18:00", 1),
        ("2024-01-05", None),
        ("2024-01-09", 1),
    ]
    versions_df = build_customer_versions(
        staged(spark, ORDERS, [order(time, city_id=city) for time, city in history])
    )
    expected = [
        (1, 1, "2024-01-01", "2024-01-05"),
        (2, None, "2024-01-05", "2024-01-09"),
        (3, 1, "2024-01-09", None),
    ]
    assert_rows(versions_df, expected, "version", "city_id", "valid_from", "valid_to")


def test_price_is_unweighted_average_and_refunds_negate_only_amount(spark):
    lines = [
        order(quantity=3, payment_amount="6.00"),
        order(quantity=2, payment_amount="8.00"),
    ]
    lines.append(order(payment_amount="5.00", status="refunded"))
    sales_df = build_sales_fact(
        staged(spark, ORDERS, lines), make_calendar_df(spark, "2024-01-01")
    )
    expected = [("3.00", 5, "14.00", "shipped"), ("5.00", 1, "-5.00", "refunded")]
    assert_rows(sales_df, expected, "price", "quantity", "payment_amount", "status")


def test_fact_has_one_row_per_calendar_match_or_null_date_key(spark):
    activity_df = staged(
        spark,
        ACTIVITY,
        [visit("2024-01-01 09:30", quantity=4), visit(None, quantity=7)],
    )
    clicks_df = build_activity_fact(
        activity_df, make_calendar_df(spark, "2024-01-01", "2024-01-01", None)
    )
    assert_rows(clicks_df, [(1, 4), (2, 4), (None, 7)], "date_id", "click_number")


@pytest.mark.parametrize(("whole_day", "also"), [(False, []), (True, ["timed"])])
def test_selects_rows_for_run_date_excluding_late_arrivals(spark, whole_day, also):
    cases = {
        "on time": ("2024-02-05", "2024-02-05"),
        "early": ("2024-02-05", "2024-02-04"),
        "in the full report": ("2024-02-05", None),
        "timed": ("2024-02-05 09:30", "2024-02-05"),
        "late": ("2024-02-05", "2024-02-06"),
        "another day": ("2024-02-04", "2024-02-05"),
        "undated": (None, "2024-02-05"),
    }
    lines = [
        order(time, report_date=report_date, item_name=name)
        for name, (time, report_date) in cases.items()
    ]
    selected_df = select_rows_to_load(
        staged(spark, ORDERS, lines), [date(2024, 2, 5)], whole_day=whole_day
    )
    assert_rows(
        selected_df, zip(["on time", "early", "in the full report", *also]), "item_name"
    )


def test_later_extract_overwrites_research_values_even_with_null(spark):
    restated = make_research_record(
        sales_amt=None, sales_qty=2, report_date="2024-01-03"
    )
    records = [
        make_research_record(sales_amt=900),
        restated,
        make_research_record(geo_id=None),
    ]
    assert_rows(
        latest_figures(staged(spark, RESEARCH, records)),
        [("2024-01-01", 1, 1, 2, None, "2024-01-03", 2)],
    )
