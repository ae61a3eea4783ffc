"""Tests for audit rule edge cases and the quarantine tables that the audits write."""

from datetime import date, timedelta
from starloom.quality.bookings import find_unloaded_lines
from starloom.quality.volumes import detect_volume_anomalies
from starloom.schema import ACTIVITY, ORDERS
from tests.support.rows import assert_rows, order, staged, visit


def test_volume_anomalies_use_same_weekday_baseline(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(13)]
    row_counts = [10] * 8 + [5, 15, 4, 16, 10]
    visits = [
        visit(str(day))
        for day, count in zip(mondays, row_counts, strict=True)
        for _ in range(count)
    ]
    result_df = detect_volume_anomalies({ACTIVITY: staged(spark, ACTIVITY, visits)})
    expected = [
        *zip(
            row_counts,
            ["unknown"] * 8 + ["normal", "normal", "low", "high", "normal"],
            strict=True,
        )
    ]
    assert_rows(result_df, expected + [(0, "missing")] * 12 * 6, "row_count", "verdict")


def test_unloaded_line_gets_first_matching_reason(spark):
    timestamps = [
        None,
        "2024-02-04 09:30",
        "2024-02-06 09:30",
        "2024-02-06",
        "2024-02-05",
    ]
    orders_df = staged(
        spark, ORDERS, [order(ts, report_date="2024-02-05") for ts in timestamps]
    )
    expected = [("no_date", None), ("late", 1), ("time_of_day", -1), ("no_run", -1)]
    assert_rows(
        find_unloaded_lines(orders_df, [date(2024, 2, 5)]),
        expected,
        "reason",
        "days_late",
    )
