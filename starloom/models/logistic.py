"""Logistic regression, fitted with Spark ML and stored as a table of weights, and its evaluation metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.models.scaling import FeatureScale, fit_scales, settled
from starloom.operators.frames import filter_not_null, create_literal_df
from starloom.operators.running_totals import add_running_totals
from starloom.storage.scratch import cached

_SCHEMA = "feature string, mean double, deviation double, weight double"


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one weight per standardized feature."""

    intercept: float
    weights: dict[FeatureScale, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        reg_param: float = 0.01,
    ) -> LogisticModel:
        """Fit an L2-regularized model that predicts a boolean `label_col` from non-null features.

        If no feature varies or there is only one class, return an intercept-only model of the smoothed base rate.
        """
        with cached(
            examples.select(
                *feature_cols, F.col(label_col).cast("double").alias("label")
            )
        ) as training:
            row_count, positive_count = training.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            scales = [
                scale for scale in fit_scales(training, feature_cols) if scale.deviation
            ]
            if not scales or positive_count in (0, row_count):
                return cls(
                    math.log((positive_count + 1) / (row_count - positive_count + 1)),
                    {},
                )
            feature_vector = array_to_vector(
                F.array(*(scale.standardized() for scale in scales))
            )
            # Iteratively reweighted least squares (IRLS) needs a few passes over the data; L-BFGS needs dozens.
            estimator = GeneralizedLinearRegression(
                family="binomial", regParam=reg_param, tol=1e-3
            )
            model = estimator.fit(
                training.select("label", feature_vector.alias("features"))
            )
        return cls(
            settled(model.intercept),
            dict(zip(scales, map(settled, model.coefficients), strict=True)),
        )

    def probability(self) -> Column:
        """Return the predicted probability of the positive class as an expression over the feature columns."""
        terms = (
            scale.standardized() * weight for scale, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per feature, plus an intercept row with a null `feature`."""
        rows = [
            {**asdict(scale), "weight": weight}
            for scale, weight in self.weights.items()
        ]
        return create_literal_df(spark, [{"weight": self.intercept}, *rows], _SCHEMA)

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> LogisticModel:
        """Load a model from a DataFrame produced by `to_rows`."""
        rows = model_df.collect()
        weights = {
            FeatureScale(row.feature, row.mean, row.deviation): row.weight
            for row in rows
            if row.feature
        }
        return cls(next(row.weight for row in rows if not row.feature), weights)


def evaluate_classifier(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row with the ROC AUC and the predicted and actual positive rates. Null labels are skipped."""
    counts_by_score = (
        filter_not_null(predictions, label_col)
        .groupBy(F.col(probability_col).alias("level"))
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
    )
    mann_whitney_u = "sum(positives * (running_negatives - negatives / 2))"
    return add_running_totals(
        counts_by_score, ["level"], {"negatives": F.col("negatives")}
    ).selectExpr(
        "coalesce(sum(positives + negatives), 0) AS cases",
        f"try_divide({mann_whitney_u}, double(sum(positives)) * sum(negatives)) AS auc",
        "sum(level * (positives + negatives)) / sum(positives + negatives) AS predicted_rate",
        "sum(positives) / sum(positives + negatives) AS actual_rate",
    )
