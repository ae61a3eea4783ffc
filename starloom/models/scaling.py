"""Feature standardization to zero mean and unit variance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fitted parameters are rounded to this precision so that task completion order doesn't affect the model.
SIGNIFICANT_DIGITS = 7

# A feature whose standard deviation is at most this value is treated as constant.
_MIN_STDDEV = 1e-9


def settled(value: float) -> float:
    """Round a fitted value to `SIGNIFICANT_DIGITS` to remove floating-point noise."""
    return float(f"{value:.{SIGNIFICANT_DIGITS}g}")


@dataclass(frozen=True)
class FeatureScale:
    """A feature's mean and standard deviation in the training data."""

    feature: str
    mean: float
    deviation: float

    def standardized(self) -> Column:
        """Return the feature's z-score, or 0 if it was constant in the training data."""
        if not self.deviation:
            return F.lit(0.0)
        return F.expr(f"(`{self.feature}` - ({self.mean}D)) / {self.deviation}D")


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute the mean and standard deviation of every feature in a single pass."""
    stats = df.selectExpr(
        *(f"array(avg(double(`{name}`)), stddev_pop(`{name}`))" for name in features)
    ).first()
    return [
        FeatureScale(
            name,
            settled(mean or 0.0),
            settled(stddev) if (stddev or 0.0) > _MIN_STDDEV else 0.0,
        )
        for name, (mean, stddev) in zip(features, stats, strict=True)
    ]
