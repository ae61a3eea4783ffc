"""Tests for report boundary conditions, using inputs small enough to verify by hand."""

from starloom.reports.customers import resolve_identities, compute_rfm_scores
from starloom.reports.items import assign_abc_classes, detect_price_changes
from starloom.reports.journeys import (
    compute_conversion_rates,
    attribute_last_touch_revenue,
)
from starloom.reports.refunds import match_refunds
from starloom.reports.sales import compute_moving_totals, rollup_sales
from starloom.schema import ACTIVITY, ORDERS
from tests.support.rows import assert_rows, order, staged, visit


def test_attribution_window_is_168_hours_and_ties_use_highest_action_id(spark):
    activity_df = staged(
        spark,
        ACTIVITY,
        [visit("2024-01-01 12:00", action_id=action) for action in (2, 5)],
    )
    times = [
        "2024-01-01 11:59",
        "2024-01-01 12:00",
        "2024-01-08 12:00",
        "2024-01-08 12:01",
    ]
    attributed_df = attribute_last_touch_revenue(
        activity_df, staged(spark, ORDERS, map(order, times))
    )
    assert_rows(attributed_df, [(5, 2), (None, 2)], "action_id", "purchase_lines")


def test_conversion_window_covers_purchase_day_and_previous_three_days(spark):
    activity_df = staged(
        spark, ACTIVITY, [visit(f"2024-01-0{day} 23:00") for day in range(1, 8)]
    )
    orders_df = staged(
        spark, ORDERS, [order("2024-01-05"), order("2024-01-07", status="refunded")]
    )
    assert_rows(
        compute_conversion_rates(activity_df, orders_df),
        [("2024-01-01", 1, 7, 4, 4 / 7)],
    )


def test_conversion_window_spans_week_boundaries(spark):
    activity_df = staged(
        spark, ACTIVITY, [visit(f"2024-01-{day:02}") for day in range(1, 22)]
    )
    rates_df = compute_conversion_rates(
        activity_df, staged(spark, ORDERS, [order("2024-01-16")]), within_days=10
    )
    assert_rows(
        rates_df,
        [("2024-01-01", 2), ("2024-01-08", 7), ("2024-01-15", 2)],
        "week_start",
        "converted",
    )


def test_refund_matches_all_purchases_at_latest_prior_timestamp(spark):
    purchases = map(order, ["2024-01-01", "2024-01-03", "2024-01-03", "2024-01-09"])
    refunds = [
        order(time, status="refunded") for time in ("2023-12-31", "2024-01-05", None)
    ]
    matched_df = match_refunds(staged(spark, ORDERS, [*purchases, *refunds]))
    expected = [
        ("2023-12-31", None, None),
        ("2024-01-05", "2.00", 2),
        (None, None, None),
    ]
    assert_rows(matched_df, expected, "refund_time", "purchased_amount", "days_between")


def test_item_starting_at_abc_threshold_is_assigned_to_next_class(spark):
    lines = [
        order(item_id=item, payment_amount=amount)
        for item, amount in enumerate(["80", "15", "5", "0"])
    ]
    assert_rows(
        assign_abc_classes(staged(spark, ORDERS, lines)),
        [(0, "A"), (1, "B"), (2, "C")],
        "item_id",
        "abc_class",
    )


def test_daily_price_is_lower_median(spark):
    prices = {
        "2024-01-01": ["2", "9"],
        "2024-01-02": ["1", "2", "3"],
        "2024-03-01": ["1", "3", "4", "5"],
    }
    lines = [
        order(day, payment_amount=price)
        for day, day_prices in prices.items()
        for price in day_prices
    ]
    assert_rows(
        detect_price_changes(staged(spark, ORDERS, lines)),
        [(100, "2024-03-01", "3.00", "2024-01-02", "2.00", 4)],
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    lines = [
        order(customer_id=customer, payment_amount=amount)
        for customer, amount in enumerate("12229")
    ]
    expected = [(0, 1, 1), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 5)]
    assert_rows(
        compute_rfm_scores(staged(spark, ORDERS, lines)),
        expected,
        "customer_id",
        "r_score",
        "m_score",
    )


def test_identities_are_linked_across_city_changes_but_not_on_nulls(spark):
    customer_cities = [(3, 1), (2, 1), (2, 5), (1, 5), (8, None), (9, None)]
    identities_df = resolve_identities(
        staged(
            spark,
            ORDERS,
            [
                order(customer_id=customer, city_id=city)
                for customer, city in customer_cities
            ],
        )
    )
    assert_rows(identities_df, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (8, 8, 1), (9, 9, 1)])


def test_moving_totals_span_calendar_days_rather_than_rows(spark):
    totals_df = compute_moving_totals(
        staged(spark, ORDERS, map(order, ["2024-01-25", "2024-01-31", "2024-02-01"]))
    )
    assert_rows(
        totals_df.filter("day = '2024-02-01'"),
        [("2.00", "3.00", "1.00")],
        *totals_df.columns[3:],
    )


def test_rollup_level_distinguishes_null_group_from_subtotal(spark):
    totals_df = rollup_sales(staged(spark, ORDERS, [order(), order(city_id=None)]))
    assert_rows(
        totals_df.filter("city_id IS NULL"),
        [(3, 1), (2, 2), (1, 2), (0, 2)],
        "level",
        "line_count",
    )
