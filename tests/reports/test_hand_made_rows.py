"""Tests for reports on small inputs, with hand-computed results for ties, nulls and boundaries."""

from tests.support.rows import assert_rows, make_research_record, order, visit

MONDAY, TUESDAY = "2024-02-05", "2024-02-06"


def make_order_line(date_time, payment_amount, **overrides):
    return order(
        date_time,
        **{"payment_amount": payment_amount, "report_date": MONDAY, **overrides}
    )


def make_refund(date_time, payment_amount, **overrides):
    return make_order_line(date_time, payment_amount, status="refunded", **overrides)


def test_cohort_starts_at_first_purchase_and_omits_inactive_months(run_query):
    lines = [
        make_refund("2023-11-01", "9.00"),
        make_order_line("2023-12-31 23:59", "1.00", status=None),
        make_order_line("2024-02-01", "2.00", status="Refunded"),
        make_order_line("2024-02-29", "3.00"),
        make_order_line("2023-12-01", "4.00", customer_id=11),
        make_order_line("2024-01-01", None, customer_id=12),
        make_order_line(None, "9.00"),
        make_order_line("2024-01-01", "9.00", customer_id=None),
    ]
    expected = [
        ("2023-12-01", 0, 2, 2, 1.0, "5.00"),
        ("2023-12-01", 2, 2, 1, 0.5, "5.00"),
        ("2024-01-01", 0, 1, 1, 1.0, "0.00"),
    ]
    assert_rows(run_query("cohort_retention", user_order_log_inc=lines), expected)


def test_customer_is_new_through_sunday_and_refunds_count_in_any_week(run_query):
    lines = [
        make_refund("2023-12-31", "7.00"),
        make_order_line("2024-01-01", "1.00"),
        make_order_line("2024-01-07 23:59", "2.00", status=None),
        make_order_line("2024-01-08", "4.00"),
        make_refund("2024-01-09", "0.50"),
        make_refund("2024-01-09", None),
        make_order_line("2024-01-15", "9.00", customer_id=None),
    ]
    expected = [
        ("2023-12-25", 0, 0, 1, "0.00", "0.00", "7.00"),
        ("2024-01-01", 1, 0, 0, "3.00", "0.00", "0.00"),
        ("2024-01-08", 0, 1, 1, "0.00", "4.00", "0.50"),
    ]
    assert_rows(
        run_query("weekly_customer_retention", user_order_log_inc=lines), expected
    )


def test_summary_includes_undated_rows_and_customers_from_either_log(run_query):
    lines = [
        make_order_line("2024-01-02", "5.00"),
        make_refund(None, "2.00"),
        make_order_line(None, None, customer_id=11, item_id=None),
    ]
    visits = [
        visit("2024-01-03", quantity=4),
        visit(customer_id=12, quantity=None),
        visit(customer_id=None),
    ]
    expected = [
        (10, "both", 2, 1, "3.00", 1, 4, "2024-01-02", "2024-01-03"),
        (11, "orders_only", 1, 0, "0.00", 0, 0, None, None),
        (12, "activity_only", 0, 0, "0.00", 1, 0, "2024-01-01", "2024-01-01"),
    ]
    assert_rows(
        run_query(
            "customer_summary", user_order_log_inc=lines, user_activity_log=visits
        ),
        expected,
    )


def test_market_share_requires_sales_and_positive_restated_market_total(run_query):
    lines = [
        make_order_line("2024-01-31", "30.00"),
        make_refund("2024-01-01", "5.00"),
        make_order_line("2024-01-01", "9.00", city_id=None),
    ]
    lines += [make_order_line("2024-01-01", "1.00", city_id=city) for city in (2, 3)]
    research = [
        make_research_record(sales_amt=999),
        make_research_record(category_id=2, sales_amt=40),
        make_research_record(category_id=None),
    ]
    research += [
        make_research_record(geo_id=2, sales_amt=0),
        make_research_record(geo_id=4),
    ]
    restated = [
        make_research_record(sales_amt=amount, report_date=MONDAY)
        for amount in (None, 60, 50)
    ]
    shares_df = run_query(
        "market_share_by_city",
        user_order_log_inc=lines,
        customer_research=research,
        customer_research_inc=restated,
    )
    expected = [
        (1, "25.00", 100, 0.25),
        (2, "1.00", 0, None),
        (3, "1.00", None, None),
        (4, None, 100, None),
    ]
    assert_rows(shares_df, [("2024-01-01", *row) for row in expected])


def test_growth_compares_calendar_months_rather_than_adjacent_rows(run_query):
    amounts = {
        "2023-01-31": 100,
        "2023-02-01": None,
        "2023-03-01": 50,
        "2024-01-01": 300,
        "2024-02-01": 150,
    }
    research = [
        make_research_record(day, sales_amt=amount) for day, amount in amounts.items()
    ]
    research += [
        make_research_record("2024-01-01", sales_amt=300, sales_qty=11),
        make_research_record("2024-01-02", category_id=2),
    ]
    expected = [
        ("2023-01-01", 1, 10, 100, 1.0, None, None),
        ("2023-02-01", 1, 10, 0, None, 0.0, None),
        ("2023-03-01", 1, 10, 50, 1.0, None, None),
        ("2024-01-01", 1, 11, 300, 0.75, None, 3.0),
        ("2024-01-01", 2, 10, 100, 0.25, None, None),
        ("2024-02-01", 1, 10, 150, 1.0, 0.5, None),
    ]
    assert_rows(
        run_query("research_category_growth", customer_research=research), expected
    )


def test_refund_rate_can_exceed_one_and_is_null_without_sales(run_query):
    lines = [
        make_order_line(None, "2.00", status="refunded "),
        make_refund(MONDAY, "1.00", item_id=101, quantity=None),
    ]
    lines += [
        make_refund(MONDAY, "1.00", customer_id=customer) for customer in (10, 10, None)
    ]
    rates_df = run_query(
        "item_refund_rates",
        user_order_log_inc=[*lines, make_order_line(MONDAY, "9.00", item_id=None)],
    )
    assert_rows(
        rates_df,
        [(100, 1, "2.00", 3, "3.00", 1, 1.5), (101, 0, "0.00", 0, "1.00", 1, None)],
    )


def test_top_items_break_ties_by_id_and_use_latest_name_from_valid_rows(run_query):
    lines = [
        make_order_line("2024-01-05", "1.00", item_id=item, item_name="old")
        for item in range(6, 0, -1)
    ]
    lines += [
        make_refund("2024-02-01", "1.00", item_id=1, item_name=name)
        for name in ("Z", "a", None)
    ]
    lines += [make_order_line("2024-03-01", None, item_id=1, item_name="unpaid")]
    expected_january = [
        ("2024-01-01", 1, item, item, "a" if item == 1 else "old", "1.00")
        for item in range(1, 6)
    ]
    top_items_df = run_query("top_items_by_city", user_order_log_inc=lines)
    assert_rows(
        top_items_df, [*expected_january, ("2024-02-01", 1, 1, 1, "a", "-3.00")]
    )


def test_point_in_time_sales_match_customer_version_by_date_not_attributes(run_query):
    lines = [
        make_order_line("2024-01-01", "1.00"),
        make_order_line("2024-01-02 08:00", "2.00"),
        make_order_line("2024-01-02 09:00", "4.00", city_id=7, uniq_id="z"),
        make_refund(
            "2024-01-02 09:00", "0.50", city_id=None, uniq_id="a", report_date=TUESDAY
        ),
        make_order_line("2024-01-03", None, city_id=None),
        make_order_line("2024-01-04", None),
        make_order_line(None, "8.00"),
        make_order_line("2024-01-04", "16.00", customer_id=None),
    ]
    expected = [
        (10, 1, "Ann", "Lee", 1, "2024-01-01", 1, "1.00"),
        (10, 2, "Ann", "Lee", None, "2024-01-02", 4, "5.50"),
        (10, 3, "Ann", "Lee", 1, "2024-01-04", 1, "0.00"),
        (10, None, None, None, None, None, 1, "8.00"),
        (None, None, None, None, None, None, 1, "16.00"),
    ]
    assert_rows(run_query("point_in_time_sales", user_order_log_inc=lines), expected)


def test_stream_join_matches_visits_within_three_days_and_drops_late_arrivals(
    run_query,
):
    lines = [
        make_order_line("2024-02-05 00:01", None),
        make_refund(MONDAY, None),
        make_order_line("2024-02-02", None, customer_id=11),
    ]
    lines += [make_order_line("2024-02-01", None)]
    on_time = [
        ("2024-02-01", "2024-02-01"),
        ("2024-02-02", MONDAY),
        ("2024-02-05 23:00", MONDAY),
        (TUESDAY, TUESDAY),
    ]
    visits = [
        visit(time, report_date=day)
        for time, day in [*on_time, *on_time, ("2024-02-03", "2024-02-07")]
    ]
    matched_df = run_query(
        "stream_activity_to_order",
        user_order_log_inc=lines,
        user_activity_log_inc=visits,
    )
    assert_rows(matched_df, [(10, MONDAY, 2, MONDAY), (11, "2024-02-02", 0, None)])
