"""Anomaly scores that flag order lines for review before they are loaded into the fact tables.

Each score is measured in robust standard deviations, so all share the same scale and threshold:

* price: how far the unit price deviates from the item's median;
* quantity: the excess over both the item's baseline and the customer's other lines, so bulk buyers aren't flagged;
* city: how far the destination's surprisal exceeds the customer's average, estimated from their other lines
  and, for a city that is new to them, from the destinations of the item's other lines.

Item baselines use the median and quartiles because the outliers being detected would inflate a mean and variance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize, materialize_all

THRESHOLD = 3.5

# Score for a zero or negative quantity or payment, whose logarithm is undefined.
IMPOSSIBLE_SCORE = 10.0

# Minimum standard deviations on the log scale, to tolerate discounts on a list price and 2-3 units instead of 1.
_MIN_SPREADS = {"price": 0.15, "quantity": 0.6}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Prior weight, in lines, of the item's city distribution for a customer with no one-off destinations.
_NEW_CITY_PRIOR = 0.02

# Prior weight, in lines, of the global city distribution when smoothing an item's distribution.
_ITEM_PRIOR_LINES = 50

_LINE_COLUMNS = (
    "report_date",
    "uniq_id",
    "date_time",
    "customer_id",
    "item_id",
    "city_id",
    "quantity",
    "payment_amount",
)
_CUSTOMER_MEAN_LOG_QUANTITY = (
    "try_divide(own_log_quantities - log_quantity, own_quantities - 1)"
)

# Counts exclude the scored line (leave-one-out). Each remaining one-off destination makes a new city more likely.
_OTHER_LINE_COUNT = "(own_placed - 1)"
_NEW_CITY_WEIGHT = f"({_NEW_CITY_PRIOR}D + own_one_offs - if(own_here = 1, 1, 0))"
_SMOOTHED_ITEM_SHARE = f"(item_here - 1 + {_ITEM_PRIOR_LINES} * city_share) / (item_placed - 1 + {_ITEM_PRIOR_LINES})"
_CITY_PROBABILITY = f"(own_here - 1 + {_NEW_CITY_WEIGHT} * {_SMOOTHED_ITEM_SHARE}) / ({_OTHER_LINE_COUNT} + {_NEW_CITY_WEIGHT})"
# Down-weight the score for customers with little order history.
_CONFIDENCE = "(1 - 1 / greatest(own_placed, 2))"

_SCORES = {
    "quantity": f"""if(quantity <= 0, {IMPOSSIBLE_SCORE},
                       (log_quantity - greatest(usual_quantity, {_CUSTOMER_MEAN_LOG_QUANTITY})) / quantity_spread)""",
    "price": f"if(payment_amount <= 0, {IMPOSSIBLE_SCORE}, abs(log_price - usual_price) / price_spread)",
    # Convert excess surprisal to the z-score at which a normal log-density drops by the same amount.
    "city": f"sqrt(2 * {_CONFIDENCE} * greatest(-ln({_CITY_PROBABILITY}) - own_entropy, 0))",
}


def score_lines(order_lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score each order line. `score` is the highest of the three scores; `reason` names it if it reaches `threshold`."""
    features_df = materialize(order_lines.select(*_LINE_COLUMNS)).selectExpr(
        "*",
        "ln(double(payment_amount)) - ln(quantity) AS log_price",
        "ln(quantity) AS log_quantity",
    )
    baselines = {
        ("item_id",): _compute_item_baselines(features_df),
        ("item_id", "city_id"): _compute_item_city_stats(features_df),
        ("customer_id", "city_id"): _compute_customer_city_stats(features_df),
    }
    for join_keys, baseline_df in materialize_all(baselines).items():
        features_df = lookup_join(features_df, baseline_df, join_keys, "left")
    reason = F.coalesce(
        *(F.expr(f"if({name}_score = score, '{name}', NULL)") for name in _SCORES)
    )
    return (
        features_df.selectExpr(
            *_LINE_COLUMNS,
            *(f"greatest({expr}, 0) AS {name}_score" for name, expr in _SCORES.items()),
        )
        .withColumn("score", F.greatest(*(f"{name}_score" for name in _SCORES)))
        .withColumn("reason", F.when(F.col("score") >= threshold, reason))
    )


def _compute_item_baselines(features_df: DataFrame) -> DataFrame:
    """Compute each item's log-scale medians (`usual_price`, `usual_quantity`) and robust standard deviations."""
    quartiles = (
        F.percentile_approx(f"log_{name}", [0.25, 0.5, 0.75], 1000).alias(name)
        for name in _MIN_SPREADS
    )
    return (
        filter_not_null(features_df, "item_id")
        .groupBy("item_id")
        .agg(*quartiles)
        .selectExpr(
            "item_id",
            *(f"{name}[1] AS usual_{name}" for name in _MIN_SPREADS),
            *(
                f"greatest(({name}[2] - {name}[0]) / {_IQR_PER_STDDEV}, {min_spread}) AS {name}_spread"
                for name, min_spread in _MIN_SPREADS.items()
            ),
        )
    )


def _compute_item_city_stats(features_df: DataFrame) -> DataFrame:
    """Compute line counts per item and city, with each item's total and each city's share of all lines."""
    counts = (
        filter_not_null(features_df, "city_id")
        .groupBy("item_id", "city_id")
        .agg(F.count("*").alias("item_here"))
    )
    city_share = F.sum("item_here") / counts.agg(F.sum("item_here")).scalar()
    counts = lookup_join(
        counts,
        counts.groupBy("city_id").agg(city_share.alias("city_share")),
        ["city_id"],
    )
    return counts.withColumn(
        "item_placed", F.sum("item_here").over(Window.partitionBy("item_id"))
    )


def _compute_customer_city_stats(features_df: DataFrame) -> DataFrame:
    """Compute line counts per customer and city, with each customer's city distribution and log-quantity statistics."""
    customer_window = Window.partitionBy("customer_id")
    return (
        filter_not_null(features_df, "customer_id")
        .groupBy("customer_id", "city_id")
        .agg(
            F.count("city_id").alias("lines"),
            F.count("log_quantity").alias("quantities"),
            F.sum("log_quantity").alias("log_quantities"),
        )
        .withColumn(
            "share", F.try_divide("lines", F.sum("lines").over(customer_window))
        )
        .select(
            "customer_id",
            "city_id",
            F.col("lines").alias("own_here"),
            F.sum("lines").over(customer_window).alias("own_placed"),
            F.count_if(F.col("lines") == 1).over(customer_window).alias("own_one_offs"),
            F.sum(F.expr("-share * ln(share)"))
            .over(customer_window)
            .alias("own_entropy"),
            F.sum("quantities").over(customer_window).alias("own_quantities"),
            F.sum("log_quantities").over(customer_window).alias("own_log_quantities"),
        )
    )
