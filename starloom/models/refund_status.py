"""Predict the refund probability of order lines with a missing status.

A refund matches a recent purchase, in full or for one unit, and is more likely than a purchase to be a
standalone line. The features therefore count matching lines on the same day and in the preceding weeks.
Lines are matched on several keys, so a null value affects only some features. No feature uses any line's status.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import is_refund
from starloom.models.logistic import LogisticModel
from starloom.operators.frames import filter_not_null, union_all
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize

REFUND_PERIOD_DAYS = 21

# For each match key, the expressions that must be equal for two lines to match.
_MATCH_KEYS = {
    "customer": ("customer_id",),
    "item": ("customer_id", "item_id"),
    "price": (
        "customer_id",
        "rint(try_divide(double(payment_amount) * 100, quantity))",
    ),
    "payment": ("customer_id", "payment_amount"),
    "shipment": ("city_id", "item_id", "payment_amount"),
}

# Computed per match key from the counts of other matching lines on the `same_day` and in the refund period `before` it.
_SIGNAL_EXPRESSIONS = {
    "known": "1",
    "repeated": "before > 0",
    "habit": "log1p(before)",
    "accompanied": "same_day > 0",
}
_FEATURES = {
    f"{key_name}_{signal_name}": f"max(if(likeness = {key_index}, double({expr}), NULL))"
    for key_index, key_name in enumerate(_MATCH_KEYS)
    for signal_name, expr in _SIGNAL_EXPRESSIONS.items()
}

_LINE_COLUMNS = ("report_date", "uniq_id", "status")


def predict_refund_probabilities(
    lines: DataFrame, training_cutoff: date
) -> tuple[LogisticModel, DataFrame]:
    """Train on increment lines with a status reported before `training_cutoff`, and score all other increment lines.

    The full report has no real statuses, so its lines are used only as purchase history.
    """
    features = materialize(_build_features(lines))
    is_training_row = F.isnotnull("status") & (F.col("report_date") < training_cutoff)
    model = LogisticModel.fit(
        features.filter(is_training_row).withColumn("refund", is_refund()),
        list(_FEATURES),
        "refund",
    )
    return model, features.filter(~is_training_row).select(
        *_LINE_COLUMNS, model.probability().alias("refund_probability")
    )


def _build_features(lines: DataFrame) -> DataFrame:
    """Compute the features for every increment line."""
    increment_lines = materialize(
        _with_match_hashes(filter_not_null(lines, "report_date"))
    )
    lookback_start = increment_lines.agg(
        F.min("day_number") - REFUND_PERIOD_DAYS
    ).scalar()
    history = _with_match_hashes(lines.filter("report_date IS NULL")).filter(
        F.col("day_number") >= lookback_start
    )

    # Pre-aggregate so the window processes one row per match hash and day, however many lines share them.
    lookback_window = (
        Window.partitionBy("trait")
        .orderBy("day_number")
        .rangeBetween(-REFUND_PERIOD_DAYS, -1)
    )
    match_counts = (
        filter_not_null(
            union_all([history, increment_lines]).selectExpr(
                "explode(traits) AS trait", "day_number"
            ),
            "trait",
        )
        .groupBy("trait", "day_number")
        .count()
        .withColumns(
            {
                "same_day": F.col("count") - 1,
                "before": F.coalesce(F.sum("count").over(lookback_window), F.lit(0)),
            }
        )
    )
    line_hashes = increment_lines.selectExpr(
        *_LINE_COLUMNS, "day_number", "posexplode(traits) AS (place, trait)"
    )
    return (
        lookup_join(
            line_hashes, match_counts.hint("merge"), ["trait", "day_number"], "left"
        )
        .withColumn("likeness", F.expr("if(trait IS NULL, NULL, place)"))
        .groupBy(*_LINE_COLUMNS)
        .agg(
            *(
                F.expr(f"coalesce({expr}, 0) AS {name}")
                for name, expr in _FEATURES.items()
            )
        )
    )


def _with_match_hashes(lines: DataFrame) -> DataFrame:
    """Compute each line's `traits` array: one hash per match key, or null if any part of the key is null.

    `day_number` falls back to the report date for undated lines.
    """
    hash_exprs = (
        f"if({' OR '.join(f'{expr} IS NULL' for expr in key_exprs)}, NULL, xxhash64('{key_name}', {', '.join(key_exprs)}))"
        for key_name, key_exprs in _MATCH_KEYS.items()
    )
    day_number = "unix_date(coalesce(day, report_date)) AS day_number"
    return lines.selectExpr(
        *_LINE_COLUMNS, day_number, f"array({', '.join(hash_exprs)}) AS traits"
    )
