"""Tests for how streaming jobs handle late, duplicate and invalid rows."""

import pytest

from starloom.plans.maintenance import compact_appended_tables
from starloom.plans.merges import RUNNING_SALES
from starloom.schema import ACTIVITY, ORDERS
from starloom.streaming.csv_staging import (
    get_stream_quarantine_table,
    get_stream_stage_table,
    start_csv_staging,
)
from starloom.streaming.deliveries import (
    FIRST_DELIVERIES,
    KEYLESS_LINES,
    start_first_deliveries,
)
from starloom.streaming.engagement import VISIT_SESSIONS, start_visit_spells
from starloom.streaming.facts import start_daily_sales
from starloom.streaming.items import CURRENT_ITEMS, start_item_dimension
from starloom.streaming.landing import LandingZone
from starloom.streaming.revenue import (
    SLIDING_REVENUE,
    UNTIMELY_LINES,
    start_sliding_revenue,
)
from starloom.streaming.sink import StreamOptions, await_all
from tests.support.rows import assert_rows, delivered, make_df, order, visit


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def feed_to(spark, warehouse, landing):
    def deliver_and_process(start_job, feed, *records):
        df = delivered(spark, feed, records)
        landing.deliver_rows(df)
        queries = start_job(warehouse, landing.rows(df.schema))
        await_all(*(queries if isinstance(queries, list) else [queries]))

    return deliver_and_process


def test_redelivered_extract_is_staged_and_merged_once(warehouse, feed_to):
    for _ in range(2):
        feed_to(
            start_daily_sales,
            ORDERS,
            order(report_date="2024-02-05"),
            order(None, report_date="2024-02-05"),
        )
    assert_rows(
        warehouse.mart.read(RUNNING_SALES.table),
        [("2024-01-01", 1)],
        "fact_date",
        "quantity",
    )
    assert warehouse.mart.read(RUNNING_SALES.quarantine.table).count() == 1
    assert warehouse.stage.read(ORDERS.stage_table).count() == 2


def test_duplicate_arriving_one_year_later_is_dropped(warehouse, feed_to):
    feed_to(
        start_first_deliveries,
        ORDERS,
        *[order(uniq_id="a", report_date="2024-02-05")] * 2,
        order(uniq_id=None),
    )
    feed_to(
        start_first_deliveries,
        ORDERS,
        *(order(uniq_id=key, report_date="2025-02-05") for key in "ab"),
    )
    deduplicated_df = warehouse.stage.read(FIRST_DELIVERIES)
    assert_rows(
        deduplicated_df,
        [("a", "2024-02-05"), ("b", "2025-02-05")],
        "uniq_id",
        "report_date",
    )
    assert warehouse.quarantine.read(KEYLESS_LINES).count() == 1


def test_future_dated_row_does_not_make_other_rows_late(warehouse, feed_to):
    feed_to(
        start_sliding_revenue,
        ORDERS,
        order("2030-01-01", report_date="2024-02-05", city_id=2),
    )
    feed_to(
        start_sliding_revenue,
        ORDERS,
        *(order(f"2024-02-0{day}", report_date="2024-02-06") for day in (3, 2)),
    )
    windows_df = warehouse.mart.read(SLIDING_REVENUE).filter("city_id = 1")
    assert_rows(
        windows_df,
        [("2024-01-28", "2024-02-03", 7)],
        "min(window_start)",
        "max(window_start)",
        "sum(line_count)",
    )
    assert_rows(warehouse.quarantine.read(UNTIMELY_LINES), [("2024-02-02",)], "day")


def test_late_visit_merges_sessions_across_month_boundary(warehouse, feed_to):
    feed_to(
        start_visit_spells,
        ACTIVITY,
        visit("2023-11-05"),
        visit("2024-01-31"),
        visit("2024-02-03"),
    )
    feed_to(start_visit_spells, ACTIVITY, visit("2024-02-01 12:00"))
    expected = [
        (10, "2023-11-05", "2023-11-05", 1, 1),
        (10, "2024-01-31", "2024-02-03", 3, 3),
    ]
    assert_rows(warehouse.mart.read(VISIT_SESSIONS), expected)


def test_stream_reprocesses_all_input_when_layer_is_recreated(warehouse, feed_to):
    feed_to(start_item_dimension, ORDERS, order("2024-02-01", item_name="new"))
    with warehouse.mart.draft(recreate=True):
        pass
    feed_to(start_item_dimension, ORDERS, order("2024-01-01", item_name="old"))
    assert_rows(
        warehouse.mart.read(CURRENT_ITEMS), [(100, "new", "2024-01-01", "2024-02-01")]
    )


def test_running_stream_stages_files_added_to_watched_folder(warehouse, landing):
    query = start_csv_staging(
        warehouse, landing.files(), ACTIVITY, StreamOptions(interval="1 second")
    )
    try:
        # The second record is intentionally malformed.
        landing.watched.create_file(
            "user_activity_log_inc.csv", "quantity,action_id\n5,1\nmany,1\n"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.stage.read(get_stream_stage_table(ACTIVITY)),
        [(1, 5)],
        "action_id",
        "quantity",
    )
    assert_rows(
        warehouse.stage.read(get_stream_quarantine_table(ACTIVITY)),
        [(2, "many,1")],
        "record_number",
        "record",
    )


def test_redelivered_file_with_long_path_is_staged_once(spark, warehouse, landing):
    path = f"reports/{'ж' * 1000}/user_activity_log.csv"
    for _ in range(2):
        landing.deliver_files(
            make_df(
                spark,
                "file_path string, file_text string",
                [(path, "\ufeffquantity\n5")],
            )
        )
    await_all(start_csv_staging(warehouse, landing.files(), ACTIVITY))
    assert_rows(
        warehouse.stage.read(get_stream_stage_table(ACTIVITY)),
        [(path, 5)],
        "file_path",
        "quantity",
    )


def test_item_update_writes_one_row_and_compaction_preserves_results(
    spark, warehouse, feed_to
):
    feed_to(start_item_dimension, ORDERS, order(), order(item_id=101))
    initial_snapshot = warehouse.mart.snapshot()
    feed_to(start_item_dimension, ORDERS, order("2024-02-01", item_name="a new name"))
    assert (
        warehouse.mart.snapshot().written_since(initial_snapshot, CURRENT_ITEMS).count()
        == 1
    )
    expected = [
        (100, "a new name", "2024-01-01", "2024-02-01"),
        (101, "bolt", "2024-01-01", "2024-01-01"),
    ]
    warehouse.register_views()
    assert_rows(spark.table("mart.d_item_current"), expected)
    compact_appended_tables(warehouse.mart)
    assert len(warehouse.mart.read(CURRENT_ITEMS).inputFiles()) == 1
    assert_rows(warehouse.mart.read(CURRENT_ITEMS), expected)


def test_late_visit_rewrites_only_month_partition_of_affected_session(
    warehouse, feed_to
):
    feed_to(
        start_visit_spells,
        ACTIVITY,
        *(visit(f"2024-0{month}-10") for month in (1, 2, 3)),
        visit(customer_id=11),
    )
    initial_snapshot = warehouse.mart.snapshot()
    feed_to(start_visit_spells, ACTIVITY, visit("2024-01-11"), visit("2024-02-20"))
    written_df = warehouse.mart.snapshot().written_since(
        initial_snapshot, VISIT_SESSIONS
    )
    assert_rows(
        written_df,
        [(10, "2024-01-11"), (11, "2024-01-01"), (10, "2024-02-20")],
        "customer_id",
        "spell_end",
    )
    assert warehouse.mart.read(VISIT_SESSIONS).count() == 5
