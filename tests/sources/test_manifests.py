"""Tests for resolving request outcomes from report service responses. All responses are synthetic."""

import json

from starloom.sources.manifests import resolve_requests
from tests.support.rows import assert_rows, make_df

RUNNING = '{"status": "RUNNING"}'
NOT_FOUND = '{"status": "NOT FOUND"}'


def make_success_body(**paths):
    return json.dumps({"data": {"s3_path": paths}, "status": "SUCCESS"})


def resolve(spark, requests):
    """Resolve requests given as `(report_date, *response_bodies)` tuples."""
    rows = [
        (request_id, attempt, report_date, "2024-02-06 01:00", body)
        for request_id, (report_date, *bodies) in enumerate(requests)
        for attempt, body in enumerate(bodies, 1)
    ]
    schema = "request_id bigint, attempt int, report_date date, received_at timestamp_ntz, body string"
    return resolve_requests(
        make_df(spark, schema, rows),
        make_df(spark, "file_path string", [("stored.csv",)]),
    )


def test_each_feed_is_resolved_by_its_manifest_key(spark):
    body = make_success_body(
        user_order_log_inc="stored.csv",
        user_activity_log_inc="lost.csv",
        customer_research="stored.csv",
    )
    expected = [
        ("user_order_log", 2, "ready", "stored.csv"),
        ("user_activity_log", 2, "missing_file", "lost.csv"),
        ("customer_research", 2, "missing_key", None),
    ]
    assert_rows(
        resolve(spark, [("2024-02-05", RUNNING, body)]).drop("request_id"), expected
    )


def test_first_terminal_response_within_eight_polls_resolves_request(spark):
    success_body = make_success_body(
        user_order_log="stored.csv",
        user_order_log_inc="stored.csv",
        extra={"nested": [1]},
    )
    cases = [
        (("2024-02-05", NOT_FOUND, success_body), (1, "not_found")),
        ((None, NOT_FOUND, success_body), (2, "ready")),
        ((None, *[RUNNING] * 7, success_body), (8, "ready")),
        ((None, *[RUNNING] * 8, success_body), (None, "timed_out")),
        (
            (None, "{}", '{"data": {"status": "SUCCESS"}}', '{"status": "success"}'),
            (None, "timed_out"),
        ),
        ((None, '{"status": "SUCCESS", "data": 5}'), (1, "missing_key")),
    ]
    resolved_df = resolve(spark, [request for request, _ in cases]).filter(
        "table_name = 'user_order_log'"
    )
    assert_rows(
        resolved_df,
        [(index, *result) for index, (_, result) in enumerate(cases)],
        "request_id",
        "attempt",
        "outcome",
    )


def test_body_other_than_single_valid_json_object_is_bad_response(spark):
    bodies = [
        None,
        "",
        "null",
        "7",
        "<html>",
        RUNNING[:-1],
        "{'status': 'RUNNING'}",
        f"[{RUNNING}]",
    ]
    bodies += [RUNNING + suffix for suffix in ("x", RUNNING, f",{RUNNING}", "]", "}")]
    resolved_df = (
        resolve(spark, [(None, body) for body in bodies])
        .select("request_id", "outcome")
        .distinct()
    )
    assert_rows(
        resolved_df, [(request_id, "bad_response") for request_id in range(len(bodies))]
    )
