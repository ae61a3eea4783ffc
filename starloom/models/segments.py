"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import total_amount
from starloom.models.scaling import FeatureScale, fit_scales, settled
from starloom.operators.frames import filter_not_null, create_literal_df
from starloom.storage.scratch import materialize

# Log transforms prevent a few outlier customers from each forming their own cluster.
_FEATURES = {
    "recency": "double(recency_days)",
    "log_frequency": "log1p(order_days)",
    "log_amount": "log1p(greatest(amount, 0))",
}
_SCHEMA = "feature string, mean double, deviation double, centres array<double>"


def compute_rfm_metrics(order_lines: DataFrame) -> DataFrame:
    """Compute each customer's recency (relative to the latest order overall), distinct order days and total amount."""
    customers = materialize(
        filter_not_null(order_lines, "customer_id", "day")
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            F.count_distinct("day").alias("order_days"),
            total_amount("payment_amount").alias("amount"),
        )
    )
    (latest_day,) = customers.agg(F.max(F.unix_date("last_day"))).first()
    recency = (F.lit(latest_day) - F.unix_date("last_day")).cast("int")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "order_days", "amount"
    )


@dataclass(frozen=True)
class Segmentation:
    """A fitted k-means model that maps each standardized feature to its coordinate in every centroid."""

    centres: dict[FeatureScale, list[float]]

    @classmethod
    def fit(
        cls, rfm_df: DataFrame, num_segments: int = 5, seed: int = 1
    ) -> Segmentation:
        """Fit on the output of `compute_rfm_metrics`. Segments are numbered from most to least recent."""
        features_df = _with_features(rfm_df)
        scales = fit_scales(features_df, list(_FEATURES))
        if not any(scale.deviation for scale in scales):
            return cls({scale: [0.0] for scale in scales})
        vector = array_to_vector(F.array(*(scale.standardized() for scale in scales)))
        model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(
            features_df.select(vector.alias("features"))
        )
        centroids = sorted(
            tuple(map(settled, centroid)) for centroid in model.clusterCenters()
        )
        return cls(
            {
                scale: [centroid[axis] for centroid in centroids]
                for axis, scale in enumerate(scales)
            }
        )

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add the `segment` of the nearest centroid, including for customers not seen in training."""
        squared_diffs = [
            [F.pow(scale.standardized() - coord, 2) for coord in coords]
            for scale, coords in self.centres.items()
        ]
        distances = F.array(
            *(sum(terms, F.lit(0.0)) for terms in zip(*squared_diffs, strict=True))
        )
        segment_expr = (
            "int(array_position(distances, array_min(distances)) - 1) AS segment"
        )
        return (
            _with_features(rfm_df)
            .withColumn("distances", distances)
            .selectExpr(*rfm_df.columns, segment_expr)
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per feature."""
        return create_literal_df(
            spark,
            (
                {**asdict(scale), "centres": coords}
                for scale, coords in self.centres.items()
            ),
            _SCHEMA,
        )

    @classmethod
    def from_rows(cls, model_df: DataFrame) -> Segmentation:
        """Load a model from a DataFrame produced by `to_rows`."""
        return cls(
            {
                FeatureScale(row.feature, row.mean, row.deviation): row.centres
                for row in model_df.collect()
            }
        )


def _with_features(rfm_df: DataFrame) -> DataFrame:
    return rfm_df.withColumns({name: F.expr(expr) for name, expr in _FEATURES.items()})
