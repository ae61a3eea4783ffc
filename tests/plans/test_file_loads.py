"""Tests for loading from manifests and CSV files. The API responses are synthetic."""

import json

import pytest

from starloom.errors import DeliveryError
from starloom.plans.file_loads import (
    BAD_RECORDS,
    RECORD_RECONCILIATION,
    REJECTED_MANIFESTS,
    load_daily_reports,
    load_full_reports,
    read_report,
    stage_report,
)
from starloom.schema import FEEDS
from starloom.sources.extracts import Deliveries
from tests.support.rows import assert_rows
from tests.support.sql import select
from tests.support.work import work_done


def write_report(report_dir, csv_texts):
    """Write one CSV file per feed and a manifest listing them, and return the manifest path."""
    paths = {feed.name: report_dir / f"{feed.name}.csv" for feed in FEEDS}
    for path, text in zip(paths.values(), csv_texts, strict=True):
        path.write_text(text)
    (report_dir / "manifest.json").write_text(
        json.dumps({"status": "SUCCESS", "data": {"s3_path": paths}}, default=str)
    )
    return str(report_dir / "manifest.json")


@pytest.mark.parametrize(
    ("answer", "message"),
    [
        ({"status": "RUNNING"}, "not ready"),
        ({"status": "SUCCESS"}, "no file for user_order_log"),
        (
            {
                "status": "SUCCESS",
                "data": {"s3_path": {"user_order_log": "/nowhere.csv"}},
            },
            "does not exist",
        ),
    ],
)
def test_unusable_manifest_raises_delivery_error(warehouse, answer, message):
    with pytest.raises(DeliveryError, match=message):
        read_report(warehouse, json.dumps(answer))


def test_reload_without_full_report_leaves_warehouse_unchanged(
    spark, warehouse, empty_deliveries
):
    warehouse.stage.publish("earlier", spark.range(1))
    deliveries = Deliveries(spark, empty_deliveries)
    with pytest.raises(DeliveryError, match="no full report"):
        load_full_reports(warehouse, deliveries.responses(), deliveries.files())
    assert [table.name for table in warehouse.stage.snapshot().tables()] == ["earlier"]


def test_quarantining_bad_records_and_manifests_is_idempotent(
    spark, warehouse, odd_deliveries
):
    deliveries = Deliveries(spark, odd_deliveries)
    for _ in range(2):
        load_daily_reports(warehouse, deliveries.responses(), deliveries.files())
    bad_records_sql = """SELECT DISTINCT file_path, record_number FROM csv_cells JOIN loadable_entries USING (file_path)
             WHERE report_date IS NOT NULL AND (mistyped OR NOT complete)"""
    rejected_sql = """SELECT request_id, attempt, table_name FROM manifest_entries WHERE report_date IS NOT NULL
                  AND (malformed OR status = 'NOT FOUND' OR status = 'SUCCESS' AND NOT is_stored)"""
    quarantine = warehouse.quarantine.snapshot()
    assert_rows(
        quarantine.read(BAD_RECORDS),
        select(odd_deliveries, bad_records_sql),
        "file_path",
        "record_number",
    )
    assert_rows(
        quarantine.read(REJECTED_MANIFESTS),
        select(odd_deliveries, rejected_sql),
        "request_id",
        "attempt",
        "table_name",
    )


def test_reconciliation_counts_every_report_record(warehouse, tmp_path):
    csv_texts = [
        'uniq_id,item_name\na,5" nail\nb,bolt\nb,nut\nc\n',
        "uniq_id\nNA\nnull\n",
        "geo_id\n1\n1\n",
    ]
    staged_df = stage_report(warehouse, write_report(tmp_path, csv_texts))
    assert_rows(
        staged_df, [('5" nail', None), (None, 1), (None, 1)], "item_name", "geo_id"
    )
    expected = [
        ("user_order_log", 4, 1, 2, 1),
        ("user_activity_log", 2, 0, 2, 0),
        ("customer_research", 2, 2, 0, 0),
    ]
    assert_rows(warehouse.stage.read(RECORD_RECONCILIATION), expected)
    quarantined_df = warehouse.quarantine.read(BAD_RECORDS)
    assert_rows(
        quarantined_df,
        [(str(tmp_path / "user_order_log.csv"), 4)],
        "file_path",
        "record_number",
    )


# The malformed records in this test are synthetic.
@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        (["", "uniq_id\n", " \n"], []),
        (
            [
                "item_id\n1\n1\n",
                "uniq_id,quantity\na,x\nb\n",
                "uniq_id,geo_id\n,1\na,2\na,2\n",
            ],
            [
                ("user_order_log", 2, 2, 0, 0),
                ("user_activity_log", 2, 0, 0, 2),
                ("customer_research", 3, 1, 2, 0),
            ],
        ),
    ],
    ids=["no_records", "keyless_bad_and_repeated"],
)
def test_reconciliation_handles_edge_case_files(warehouse, tmp_path, texts, expected):
    staged_df = stage_report(warehouse, write_report(tmp_path, texts))
    assert_rows(warehouse.stage.read(RECORD_RECONCILIATION), expected)
    assert staged_df.count() == sum(feed_counts[2] for feed_counts in expected)
    assert warehouse.quarantine.read(BAD_RECORDS).count() == sum(
        feed_counts[4] for feed_counts in expected
    )


def test_reconciliation_does_not_rescan_records(spark, warehouse, tmp_path):
    manifest_path = write_report(tmp_path, ["item_id\n" + "1\n" * 5000, "", ""])
    with work_done(spark) as metrics:
        stage_report(warehouse, manifest_path)
    assert_rows(
        warehouse.stage.read(RECORD_RECONCILIATION),
        [("user_order_log", 5000, 5000, 0, 0)],
    )
    # Each record is read four times: for numbering, parsing, staging and logging.
    assert metrics["rows_read"] // 5000 == 4
