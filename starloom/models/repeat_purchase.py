"""Predict the probability that an existing customer purchases again within the prediction horizon.

The model is trained at a cutoff one horizon earlier, for which the labels are already known.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import is_purchase
from starloom.models.logistic import LogisticModel
from starloom.operators.frames import filter_not_null, union_all
from starloom.storage.scratch import materialize

HORIZON_DAYS = 28

# Aggregates over a customer's active days before the cutoff; `age` is 1 for the day before the cutoff.
_FEATURES = {
    "since_last_order": "min(if(ordered, age, NULL))",
    "since_first_order": "max(if(ordered, age, NULL))",
    "since_last_seen": "min(age)",
    "order_days": "count_if(ordered AND age > 0)",
    "order_days_12_weeks": "count_if(ordered AND age <= 84)",
    "order_days_4_weeks": "count_if(ordered AND age <= 28)",
    "visit_days_12_weeks": "count_if(visited AND age <= 84)",
    "visit_days_4_weeks": "count_if(visited AND age <= 28)",
    "visit_days_3_days": "count_if(visited AND age <= 3)",
}


def repeat_purchase_probabilities(
    order_lines: DataFrame,
    activity: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
) -> tuple[LogisticModel, DataFrame]:
    """Train on rows dated before `as_of`; return the model and each existing customer's `probability`."""
    features_df = materialize(
        _build_customer_features(order_lines, activity, as_of, horizon_days)
    )
    model = LogisticModel.fit(
        features_df.filter("days_back > 0"), list(_FEATURES), "bought"
    )
    return model, features_df.filter("days_back = 0").select(
        "customer_id", model.probability().alias("probability")
    )


def add_purchase_labels(
    customers: DataFrame,
    order_lines: DataFrame,
    as_of: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add the `bought` label: whether the customer has a purchase in `order_lines` within the horizon."""
    in_horizon = F.col("day").between(as_of, as_of + timedelta(days=horizon_days - 1))
    buyers = (
        order_lines.filter(is_purchase() & in_horizon)
        .selectExpr("customer_id", "true AS bought")
        .distinct()
    )
    return customers.join(buyers, "customer_id", "left").fillna({"bought": False})


def _build_customer_features(
    order_lines: DataFrame, activity: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build customer features for scoring at `as_of` (`days_back` 0) and labeled training rows one horizon earlier."""
    events = union_all(
        [
            order_lines.filter(is_purchase()).selectExpr(
                "customer_id", "day", "true AS is_order"
            ),
            activity.selectExpr("customer_id", "day", "false AS is_order"),
        ]
    )
    days_before_cutoff = F.datediff(F.lit(as_of), "day") - F.col("days_back")
    return (
        filter_not_null(events, "customer_id")
        .filter(F.col("day") < as_of)
        .groupBy("customer_id", "day")
        .agg(F.expr("any(is_order) AS ordered"), F.expr("any(NOT is_order) AS visited"))
        .withColumn("days_back", F.explode(F.lit([0, horizon_days])))
        .withColumn("age", F.when(days_before_cutoff > 0, days_before_cutoff))
        .groupBy("customer_id", "days_back")
        .agg(
            F.expr("any(ordered AND age IS NULL) AS bought"),
            *(F.expr(f"log1p({expr}) AS {name}") for name, expr in _FEATURES.items()),
        )
        .filter("order_days > 0")
    )
