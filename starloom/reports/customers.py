"""Customer-level reports: RFM scores, totals and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import (
    TOTAL,
    is_purchase,
    net_amount,
    sum_or_zero,
    total_amount,
)
from starloom.operators.components import connected_components
from starloom.operators.frames import filter_not_null, union_all
from starloom.operators.joins import lookup_join
from starloom.operators.running_totals import add_running_totals
from starloom.storage.scratch import materialize

# Maps each RFM score to its underlying measure. Higher is better for all three.
_SCORES = {
    "r_score": "unix_date(last_day)",
    "f_score": "purchase_days",
    "m_score": "net_amount",
}
_IDENTITY_COLUMNS = ("first_name", "last_name", "city_id")


def compute_rfm_scores(orders_df: DataFrame, num_grades: int = 5) -> DataFrame:
    """Score each purchasing customer's recency, frequency and monetary value by the share ranking strictly lower.

    Exact grade thresholds are computed from each measure's histogram. Scoring then only compares against
    those few thresholds, which avoids sorting customers or joining them on a measure with ties.
    """
    purchase_day = F.when(is_purchase(), F.col("day"))
    customers_df = materialize(
        filter_not_null(orders_df, "day", "customer_id")
        .groupBy("customer_id")
        .agg(
            F.max(purchase_day).alias("last_day"),
            F.count_distinct(purchase_day).alias("purchase_days"),
            total_amount(net_amount()).alias("net_amount"),
        )
        .filter("purchase_days > 0")
    )
    thresholds = _compute_grade_thresholds(customers_df, num_grades).collect()

    def build_score_column(score: str) -> Column:
        eligible_grades = (
            F.when(F.expr(_SCORES[score]) >= row.value, row.grade)
            for row in thresholds
            if row.score == score
        )
        return F.array_max(F.array(F.lit(1), *eligible_grades)).alias(score)

    return customers_df.select(
        "customer_id",
        F.datediff(customers_df.agg(F.max("last_day")).scalar(), "last_day").alias(
            "recency_days"
        ),
        "purchase_days",
        "net_amount",
        *map(build_score_column, _SCORES),
    )


def compute_customer_totals(orders_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Aggregate orders and site activity per customer, using a union instead of a join."""
    sales_df = orders_df.select(
        "customer_id",
        "item_id",
        "date_time",
        net_amount().alias("net"),
        F.lit(1).alias("lines"),
    )
    visits_df = activity_df.selectExpr(
        "customer_id", "date_time", "quantity AS clicks", "1 AS visits"
    )
    kind_expr = "CASE WHEN count(visits) = 0 THEN 'orders_only' WHEN count(lines) = 0 THEN 'activity_only' ELSE 'both' END"
    return (
        filter_not_null(union_all([sales_df, visits_df]), "customer_id")
        .groupBy("customer_id")
        .agg(
            F.expr(kind_expr).alias("kind"),
            F.count("lines").alias("order_lines"),
            F.count_distinct("item_id").alias("distinct_items"),
            total_amount("net").alias("net_amount"),
            F.count("visits").alias("activity_rows"),
            sum_or_zero("clicks").alias("click_total"),
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
        )
    )


def sales_by_version(orders_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate line counts and net sales by the customer version in `history_df` effective on each order date.

    Lines with a null customer or day have no version. Lines are aggregated by day first, and the latest version
    is then forward-filled onto each day, which avoids joining individual lines to the history.
    """
    daily_df = orders_df.groupBy("customer_id", "day").agg(
        F.count("*").alias("lines"), F.sum(net_amount()).alias("net")
    )
    version = F.struct("version", *_IDENTITY_COLUMNS, "valid_from").alias("held")
    version_starts_df = history_df.select(
        "customer_id", F.col("valid_from").alias("day"), version
    )
    effective_version = F.last("held", ignorenulls=True).over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        union_all([daily_df, version_starts_df])
        .withColumn("held", effective_version)
        .groupBy("customer_id", "held")
        .agg(
            sum_or_zero("lines").alias("line_count"),
            total_amount("net").alias("net_amount"),
        )
        .select("customer_id", "held.*", "line_count", "net_amount")
    )


def resolve_identities(orders_df: DataFrame) -> DataFrame:
    """Group customer IDs that are transitively connected by a shared first name, last name and city.

    IDs are linked to the smallest ID of each identity rather than pairwise, so the edge count stays linear.
    """
    identities_df = materialize(
        filter_not_null(orders_df, "customer_id")
        .select("customer_id", *_IDENTITY_COLUMNS)
        .distinct()
    )
    complete_df = filter_not_null(identities_df, *_IDENTITY_COLUMNS)
    id_counts_df = complete_df.groupBy(*_IDENTITY_COLUMNS).agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("ids")
    )
    edges_df = lookup_join(
        complete_df, id_counts_df.filter("ids > 1"), _IDENTITY_COLUMNS
    ).select("customer_id", "first_id")
    components_df = connected_components(edges_df).toDF("customer_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    customer_groups_df = (
        identities_df.select("customer_id")
        .distinct()
        .join(components_df, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    return lookup_join(customer_groups_df, group_sizes_df, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def _compute_grade_thresholds(customers_df: DataFrame, num_grades: int) -> DataFrame:
    """Return the minimum `value` for each observed `score` and `grade`, at most `num_grades` rows per score."""
    measures_df = customers_df.selectExpr(
        *(
            f"cast({measure} AS {TOTAL}) AS {score}"
            for score, measure in _SCORES.items()
        )
    )
    histogram_df = (
        measures_df.unpivot([], list(_SCORES), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    ranked_df = add_running_totals(
        histogram_df, ["value"], {"customers": F.col("count")}, groups=["score"]
    )
    grade = F.expr(
        f"int(1 + {num_grades} * (running_customers - count) div total_customers) AS grade"
    )
    return ranked_df.groupBy("score", grade).agg(F.min("value").alias("value"))
