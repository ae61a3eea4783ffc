"""Tests for the physical plan properties that queries need to scale to very large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from starloom.catalog import QUERIES
from starloom.marts.facts import build_activity_fact
from starloom.models.recommendations import PurchaseHistory
from starloom.schema import ACTIVITY, ORDERS
from starloom.sources.extracts import Deliveries
from tests.support.plans import explain_plan
from tests.support.rows import make_df


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("sales_rollup", ["first_name", "item_id", "quantity"]),
        ("stage_load_audit", ["date_time", "customer_id"]),
        ("approx_heavy_keys", ["uniq_id"]),
        ("resolve_report_manifests", ["file_text"]),
        ("unclaimed_extract_files", ["file_text"]),
    ],
)
def test_unused_columns_are_pruned(spark, small_sample, name, unread):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", explain_plan(QUERIES[name](spark, small_sample)))
    )
    assert read_schemas
    assert not [column for column in unread if column in read_schemas]


def test_report_date_filter_is_pushed_down(spark, small_sample):
    staged_df = Deliveries(spark, small_sample).staged_increments(ORDERS)
    assert "EqualTo(report_date,2024-02-05)" in explain_plan(
        staged_df.filter(F.col("report_date") == date(2024, 2, 5))
    )


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_sample):
    plan = explain_plan(Deliveries(spark, small_sample).staged_full(ACTIVITY), "simple")
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_count" in pre_shuffle_plan


def test_screened_order_lines_are_not_shuffled(spark, small_sample):
    assert "hashpartitioning" not in explain_plan(
        Deliveries(spark, small_sample).report_to_load()[ORDERS]
    )


def test_facts_are_aggregated_before_calendar_join(spark, small_sample):
    calendar_df = make_df(
        spark, "date_id bigint, fact_date timestamp_ntz", [(1, "2024-01-01")]
    )
    plan = explain_plan(
        build_activity_fact(
            Deliveries(spark, small_sample).staged_full(ACTIVITY), calendar_df
        ),
        "simple",
    )
    assert plan.index("Join") < plan.index("sum(quantity")


def test_top_items_applies_window_group_limit_before_shuffle(spark, small_sample):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain_plan(QUERIES["top_items_by_city"](spark, small_sample), "simple"),
    )


def test_recommendation_candidates_are_never_broadcast(spark, small_sample):
    history = PurchaseHistory.of(Deliveries(spark, small_sample).staged_full(ORDERS))
    assert re.search("SortMergeJoin.*rank", explain_plan(history.recommend(), "simple"))
