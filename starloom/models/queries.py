"""Entry points that run the models on a directory of deliveries.

Models are trained on historical data, evaluated on held-out rows and published to the mart of the warehouse
at `target`, or of a temporary warehouse. `m_*` tables store models and `q_*` tables store evaluation metrics.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import REFUNDED
from starloom.models.demand_forecast import (
    evaluate_forecasts,
    forecast_units,
    with_actuals,
)
from starloom.models.logistic import evaluate_classifier
from starloom.models.recommendations import PurchaseHistory
from starloom.models.refund_status import predict_refund_probabilities
from starloom.models.repeat_purchase import (
    repeat_purchase_probabilities,
    add_purchase_labels,
)
from starloom.models.segments import Segmentation, compute_rfm_metrics
from starloom.models.unusual_orders import score_lines
from starloom.plans.warehouse import Warehouse
from starloom.schema import ACTIVITY, ORDERS, RESEARCH
from starloom.sources.extracts import Deliveries
from starloom.storage.layer import Layer

logger = logging.getLogger(__name__)

# By default, increments from this report date onwards form the refund model's holdout set.
FIRST_HELD_OUT_DATE = date(2024, 2, 26)


def customer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster the customers in the full report into five RFM segments."""
    rfm_metrics = compute_rfm_metrics(Deliveries(spark, data_dir).staged_full(ORDERS))
    segmentation = Segmentation.fit(rfm_metrics)
    Warehouse(spark, target).mart.publish(
        "m_customer_segments", segmentation.to_rows(spark)
    )
    return segmentation.assign(rfm_metrics)


def item_recommendations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recommend ten new items to each customer in the full report. Increments are used only for evaluation."""
    deliveries = Deliveries(spark, data_dir)
    mart = Warehouse(spark, target).mart
    history = PurchaseHistory.of(deliveries.staged_full(ORDERS))
    recommendations = mart.publish("f_recommendations", history.recommend())
    _publish_metrics(
        mart,
        "q_recommendations",
        history.hit_rates(recommendations, deliveries.staged_increments(ORDERS)),
    )
    return recommendations


def missing_status_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    learn_before: date = FIRST_HELD_OUT_DATE,
) -> DataFrame:
    """Predict the refund probability of increment lines that have no status or were held out."""
    mart = Warehouse(spark, target).mart
    model, predictions = predict_refund_probabilities(
        Deliveries(spark, data_dir).staged(ORDERS), learn_before
    )
    mart.publish("m_refund_status", model.to_rows(spark))
    labelled = predictions.withColumn("refund", F.col("status") == REFUNDED)
    _publish_metrics(
        mart,
        "q_refund_status",
        evaluate_classifier(labelled, "refund_probability", "refund"),
    )
    return predictions


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged order line for anomalies in price, quantity and city."""
    return score_lines(Deliveries(spark, data_dir).staged(ORDERS))


def _publish_metrics(mart: Layer, name: str, metrics: DataFrame) -> None:
    logger.info("%s: %s", name, mart.publish(name, metrics).first().asDict())
