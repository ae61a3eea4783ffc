"""Tests for data quality audits on small synthetic inputs, with hand-computed results for ties, nulls and boundaries."""

import json
from datetime import date
from tests.support.rows import assert_rows, make_research_record, order, visit

MONDAY = "2024-02-05"
TUESDAY = "2024-02-06"
WEDNESDAY = "2024-02-07"


def make_response(request_id, attempt, received_at, status, **paths):
    body = json.dumps({"status": status, "data": {"s3_path": paths}})
    return {
        "request_id": request_id,
        "attempt": attempt,
        "received_at": received_at,
        "body": body,
    }


def test_load_audit_treats_nulls_as_one_key_and_accumulates_from_full_report(run_query):
    audit_df = run_query(
        "stage_load_audit",
        user_order_log=[order(uniq_id=key) for key in ("a", "a", "a", None, None, "A")],
        user_order_log_inc=[
            order(uniq_id=key, report_date=day)
            for key in ("a", None)
            for day in (MONDAY, TUESDAY)
        ],
        customer_research=[make_research_record(), make_research_record()],
    )
    order_counts = [
        (None, 6, 5, 2, 1, 1),
        (MONDAY, 2, 0, 0, 2, 3),
        (TUESDAY, 2, 0, 0, 2, 5),
    ]
    assert_rows(
        audit_df,
        [
            *(("user_order_log", *row) for row in order_counts),
            ("customer_research", None, 2, 0, 0, 2, 2),
        ],
    )


def test_redelivered_orders_report_excess_and_compare_only_fact_columns(run_query):
    full = [order(uniq_id=key) for key in ("same", "dropped", "dropped", None)]
    incremental = [
        order(uniq_id=key, report_date=MONDAY, city_id=2)
        for key in ("same", "dropped", None)
    ]
    incremental += [
        order(uniq_id="same", report_date=TUESDAY),
        order(uniq_id="fixed", report_date=MONDAY),
    ]
    incremental += [order(uniq_id="fixed", report_date=TUESDAY, payment_amount=None)]
    expected = [
        ("same", 3, None, TUESDAY, False, "2.00"),
        ("fixed", 2, MONDAY, TUESDAY, True, "0.00"),
    ]
    assert_rows(
        run_query(
            "redelivered_orders", user_order_log=full, user_order_log_inc=incremental
        ),
        expected,
    )


def test_profile_distinguishes_empty_from_null_and_counts_code_points(run_query):
    names = ["", "", None, None, None, "é", "e\u0301", "😀😀😀"]
    lines = [order(uniq_id="a", first_name=name, city_name=None) for name in names]
    profile_df = run_query(
        "profile_order_extracts",
        user_order_log=lines,
        user_order_log_inc=[order(report_date=MONDAY)],
    )
    assert_rows(profile_df.groupBy("report_date").count(), [(None, 12), (MONDAY, 13)])
    filtered_df = profile_df.filter(
        "report_date IS NULL AND column_name IN ('first_name', 'city_name', 'quantity')"
    )
    expected = [
        ("first_name", 8, 3, 4, 2, 3),
        ("city_name", 8, 8, 0, 0, None),
        ("quantity", 8, 0, 1, 8, None),
    ]
    assert_rows(filtered_df.drop("report_date"), expected)


def test_null_name_duplicates_dimension_key_but_city_change_does_not(run_query):
    lines = [
        order(),
        order(),
        order(last_name=None),
        order(customer_id=11, item_id=None),
    ]
    violations_df = run_query(
        "dimension_key_check", user_order_log=[*lines, order(customer_id=11, city_id=2)]
    )
    assert_rows(
        violations_df,
        [("d_customer", 10, "repeated_key", 2, 3), ("d_item", None, "null_key", 1, 1)],
    )


def test_null_keys_are_not_orphans_and_do_not_mask_orphans(run_query):
    lines = [
        order(f"{day} 10:00", customer_id=12, item_id=None, report_date=day)
        for day in (MONDAY, TUESDAY)
    ]
    orphans_df = run_query(
        "foreign_key_check",
        user_order_log=[order(), order(None, customer_id=None)],
        user_activity_log=[visit(customer_id=11)],
        customer_research=[make_research_record(MONDAY)],
        user_order_log_inc=lines,
        user_activity_log_inc=[visit(None, customer_id=11, report_date=TUESDAY)],
    )
    expected = [("order_day", TUESDAY, 1, TUESDAY), ("order_customer", "12", 2, MONDAY)]
    assert_rows(orphans_df, [*expected, ("activity_customer", "11", 1, TUESDAY)])


def test_existing_null_blocks_new_keys_and_empty_table_admits_null(run_query):
    outcomes_df = run_query(
        "null_aware_new_keys",
        user_order_log=[order(customer_id=None)],
        user_order_log_inc=[
            order(item_id=item, report_date=MONDAY) for item in (100, 101, None)
        ],
        user_activity_log_inc=[visit(customer_id=None, report_date=MONDAY)],
    )
    expected = [
        ("order_customer", 10, 3, "blocked"),
        ("order_item", 101, 1, "admitted"),
        ("order_item", None, 1, "null_value"),
        ("activity_customer", None, 1, "admitted"),
    ]
    assert_rows(outcomes_df, expected)


def test_reload_difference_equals_missed_lines_plus_twice_the_refunds(run_query):
    amounts = {
        MONDAY: "1.00",
        f"{MONDAY} 09:00": "4.00",
        WEDNESDAY: "16.00",
        None: None,
    }
    lines = [
        order(time, payment_amount=amount, report_date=MONDAY)
        for time, amount in amounts.items()
    ]
    lines += [
        order(MONDAY, payment_amount="2.00", status="refunded", report_date=day)
        for day in (MONDAY, TUESDAY)
    ]
    expected = [
        (MONDAY, 4, 2, "9.00", "-1.00", "6.00", "2.00"),
        (WEDNESDAY, 1, 0, "16.00", "0.00", "16.00", "0.00"),
        (None, 1, 0, "0.00", "0.00", "0.00", "0.00"),
    ]
    assert_rows(
        run_query("reconcile_reload_and_daily", user_order_log_inc=lines), expected
    )


def test_cumulative_lateness_share_starts_with_early_rows_and_excludes_undated_rows(
    run_query,
):
    lines = [
        order(time, report_date=TUESDAY)
        for time in (WEDNESDAY, TUESDAY, TUESDAY, f"{MONDAY} 23:59", None)
    ]
    lateness_df = run_query("delivery_lateness", user_order_log_inc=lines).drop(
        "table_name"
    )
    assert_rows(
        lateness_df, [(-1, 1, 0.25), (0, 2, 0.75), (1, 1, 1.0), (None, 1, None)]
    )


def test_request_is_counted_on_first_response_date(run_query):
    responses = [
        make_response(1, 1, f"{MONDAY} 23:59", "RUNNING"),
        make_response(1, 2, f"{TUESDAY} 00:01", "SUCCESS"),
        make_response(2, 1, MONDAY, "SUCCESS"),
        {**make_response(3, 1, TUESDAY, "NOT FOUND"), "report_date": MONDAY},
        make_response(4, 1, TUESDAY, "RUNNING"),
        {**make_response(5, 1, TUESDAY, "SUCCESS"), "body": "{"},
    ]
    expected = [(MONDAY, 2, 2, 0, 0, 0, 1.5, 120), (TUESDAY, 3, 0, 1, 1, 1, None, None)]
    assert_rows(
        run_query("report_service_health", report_responses=responses), expected
    )


def test_file_is_unclaimed_unless_referenced_by_successful_response(run_query):
    statuses = {"claimed": "SUCCESS", "awaited": "RUNNING", "refused": "NOT FOUND"}
    responses = [
        make_response(n, 1, MONDAY, status, user_order_log=path)
        for n, (path, status) in enumerate(statuses.items())
    ]
    files = [
        {"file_path": path, "stored_at": MONDAY, "file_text": ""}
        for path in [*statuses, "unnamed"]
    ]
    unclaimed_df = run_query(
        "unclaimed_extract_files", report_responses=responses, extract_files=files
    )
    assert_rows(unclaimed_df, zip(["awaited", "refused", "unnamed"]), "file_path")
