"""Tests that each model beats a simple baseline on held-out data and that its published tables reflect this."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.models import queries
from starloom.models.recommendations import PurchaseHistory
from starloom.models.refund_status import predict_refund_probabilities
from starloom.models.segments import Segmentation
from starloom.schema import ORDERS
from starloom.sources.extracts import Deliveries
from tests.support.brute_force import compute_roc_auc
from tests.support.rows import assert_rows, collect_rows
from tests.support.sql import select


def test_five_segments_explain_most_of_the_variance(spark, sample, warehouse):
    segments_df = queries.customer_segments(spark, sample, warehouse.path)
    rows = segments_df.collect()
    points = np.array(
        [
            (
                row.recency_days,
                math.log1p(row.order_days),
                math.log1p(max(row.amount, 0)),
            )
            for row in rows
        ]
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), np.array(
        [row.segment for row in rows]
    )
    assert set(labels) == set(range(5))
    inertia = sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in range(5)
    )
    assert inertia <= 0.4 * (points**2).sum()

    reloaded_model = Segmentation.from_rows(
        warehouse.mart.published("m_customer_segments")
    )
    assert_rows(
        reloaded_model.assign(segments_df.drop("segment")), collect_rows(segments_df)
    )


def test_recommendations_exclude_purchased_items_and_beat_popularity_baseline(
    spark, sample, warehouse
):
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recs_by_customer = defaultdict(list)
    lines = select(
        sample,
        "SELECT customer_id, item_id, report_date FROM staged_orders WHERE NOT is_refund",
    )
    for customer, item, report_date in (line for line in lines if None not in line[:2]):
        (test_items if report_date else train_items)[customer].add(item)
    popularity = Counter(item for items in train_items.values() for item in items)
    for row in sorted(
        queries.item_recommendations(spark, sample, warehouse.path).collect()
    ):
        recs_by_customer[row.customer_id].append(row)

    assert recs_by_customer.keys() <= train_items.keys()
    hits = []
    for customer, purchased in train_items.items():
        candidates, recs = (
            sorted(
                popularity.keys() - purchased,
                key=lambda item: (-popularity[item], item),
            ),
            recs_by_customer[customer],
        )
        recommended_items = {row.item_id for row in recs}
        assert [row.position for row in recs] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert [row.score for row in recs] == sorted(
            (row.score for row in recs), reverse=True
        )
        assert len(recommended_items & set(candidates)) == len(recs)
        if relevant_items := test_items[customer] & set(candidates):
            hits.append(
                (
                    bool(relevant_items & recommended_items),
                    bool(relevant_items & set(candidates[:10])),
                )
            )
    hit_rate, baseline_hit_rate = np.mean(hits, axis=0)
    assert hit_rate > baseline_hit_rate
    published_metrics = warehouse.mart.published("q_recommendations").first()
    assert tuple(published_metrics) == pytest.approx(
        (len(hits), hit_rate, baseline_hit_rate)
    )


def test_refund_classifier_meets_auc_threshold(spark, sample, warehouse):
    rows = queries.missing_status_model(spark, sample, warehouse.path).collect()
    scores_and_labels = [
        (row.refund_probability, row.status == "refunded")
        for row in rows
        if row.status is not None
    ]
    assert compute_roc_auc(scores_and_labels) >= 0.7
    published_metrics = warehouse.mart.published("q_refund_status").first()
    assert published_metrics.auc == pytest.approx(
        compute_roc_auc(scores_and_labels), abs=0.001
    )


def test_refund_classifier_meets_auc_threshold_with_missing_values(spark, sample):
    orders_df = Deliveries(spark, sample).staged(ORDERS)
    input_cols = (
        "day",
        "customer_id",
        "item_id",
        "city_id",
        "quantity",
        "payment_amount",
    )
    masked_cols = {
        name: F.when(F.xxhash64("uniq_id", F.lit(name)) % 20 != 0, F.col(name))
        for name in input_cols
    }
    _, scored_df = predict_refund_probabilities(
        orders_df.withColumns(masked_cols), queries.FIRST_HELD_OUT_DATE
    )
    assert (
        compute_roc_auc(
            scored_df.selectExpr("refund_probability", "status = 'refunded'").collect()
        )
        >= 0.7
    )


def test_recommendations_beat_baseline_with_item_ordered_by_every_customer(
    spark, sample
):
    deliveries = Deliveries(spark, sample)
    orders_df = deliveries.staged_full(ORDERS)
    history = PurchaseHistory.of(
        orders_df.union(orders_df.withColumn("item_id", F.lit(-1)))
    )
    metrics = history.hit_rates(
        history.recommend(), deliveries.staged_increments(ORDERS)
    ).first()
    assert metrics.hit_rate > 1.2 * metrics.baseline_hit_rate
