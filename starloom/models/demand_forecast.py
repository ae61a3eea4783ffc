"""Forecast daily market units as each series' recent level times its category's weekday seasonality factor.

A *series* is one category in one city. All series are fitted together using aggregations, and the only
window processes one row per series and day.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize

HORIZON_DAYS = 28
RECENT_DAYS = 28

# Half-life of the exponential decay weights used to estimate a series' level.
HALF_LIFE_DAYS = 10

_SERIES_KEY = ("category_id", "geo_id")


def aggregate_daily_units(research: DataFrame) -> DataFrame:
    """Return the mean reported `units` per series and day. Days with no rows are treated as missing, not zero."""
    valid_rows = filter_not_null(research, *_SERIES_KEY, "day", "sales_qty")
    return valid_rows.groupBy(*_SERIES_KEY, "day").agg(
        F.avg("sales_qty").alias("units")
    )


def forecast_units(
    research: DataFrame, start_date: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return a daily `forecast` from `start_date` per series with recent values; `baseline` is their simple mean."""
    history = materialize(
        aggregate_daily_units(research.filter(F.col("day") < start_date)).withColumn(
            "weekday", F.weekday("day")
        )
    )
    factors = materialize(_compute_weekday_factors(history))

    def with_weekday_factor(df: DataFrame) -> DataFrame:
        return lookup_join(df, factors, ["category_id", "weekday"], "left").fillna(
            {"factor": 1.0}
        )

    recent = history.filter(F.col("day") >= start_date - timedelta(days=RECENT_DAYS))
    levels = (
        with_weekday_factor(recent)
        .withColumn(
            "weight", F.pow(0.5, F.datediff(F.lit(start_date), "day") / HALF_LIFE_DAYS)
        )
        .groupBy(*_SERIES_KEY)
        .agg(
            F.expr("sum(weight * units) / sum(weight * factor) AS level"),
            F.avg("units").alias("baseline"),
        )
    )
    forecast_day = F.explode(
        F.sequence(
            F.lit(start_date), F.lit(start_date + timedelta(days=horizon_days - 1))
        )
    )
    horizon_rows = levels.withColumn("day", forecast_day).withColumn(
        "weekday", F.weekday("day")
    )
    return with_weekday_factor(horizon_rows).selectExpr(
        *_SERIES_KEY, "day", "greatest(level * factor, 0) AS forecast", "baseline"
    )


def with_actuals(forecasts: DataFrame, research: DataFrame) -> DataFrame:
    """Add each day's `actual` units from `research`, where available."""
    return forecasts.join(
        aggregate_daily_units(research).withColumnRenamed("units", "actual"),
        [*_SERIES_KEY, "day"],
        "left",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast and baseline mean absolute errors, and how often the forecast is closer."""
    return filter_not_null(forecasts, "actual").selectExpr(
        "count(*) AS actuals",
        "avg(abs(forecast - actual)) AS forecast_error",
        "avg(abs(baseline - actual)) AS baseline_error",
        "avg(int(abs(forecast - actual) < abs(baseline - actual))) AS closer_share",
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute the mean ratio of units to their centred 21-day moving average, per category and weekday.

    Each factor is smoothed with one pseudo-observation of 1, so it is never zero.
    """
    centred_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-10, 10)
    )
    return (
        history.withColumn("usual", F.avg("units").over(centred_window))
        .filter("usual > 0 AND units >= 0")
        .groupBy("category_id", "weekday")
        .agg(F.expr("(sum(units / usual) + 1) / (count(*) + 1) AS factor"))
    )
