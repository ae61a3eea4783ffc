"""Entry points that run each report on a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from starloom.marts.customers import build_customer_versions
from starloom.marts.research import latest_figures
from starloom.plans.warehouse import Warehouse
from starloom.reports.baskets import compute_next_purchase_rank, mine_association_rules
from starloom.reports.customers import (
    compute_customer_totals,
    resolve_identities,
    compute_rfm_scores,
    sales_by_version,
)
from starloom.reports.items import assign_abc_classes, detect_price_changes
from starloom.reports.journeys import (
    compute_conversion_rates,
    attribute_last_touch_revenue,
)
from starloom.reports.market import compute_category_growth, compute_market_shares
from starloom.reports.refunds import match_refunds, compute_refund_rates
from starloom.reports.retention import compute_monthly_cohorts, compute_weekly_retention
from starloom.reports.sales import (
    rank_best_sellers,
    compute_moving_totals,
    rollup_sales,
)
from starloom.schema import ACTIVITY, ORDERS, RESEARCH
from starloom.sources.extracts import Deliveries


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross, refunded and net sales by year, month and city, with subtotals."""
    return rollup_sales(Deliveries(spark, data_dir).staged(ORDERS))


def top_items_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per city and month."""
    return rank_best_sellers(Deliveries(spark, data_dir).staged(ORDERS, screened=True))


def moving_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net sales per city, with rolling and month-to-date totals."""
    return compute_moving_totals(Deliveries(spark, data_dir).staged(ORDERS))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as A, B or C by their cumulative share of net sales."""
    return assign_abc_classes(Deliveries(spark, data_dir).staged(ORDERS))


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each item's typical unit price changed."""
    return detect_price_changes(Deliveries(spark, data_dir).staged(ORDERS))


def item_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for item pairs bought together, with confidence and lift."""
    return mine_association_rules(Deliveries(spark, data_dir).staged(ORDERS))


def item_next_purchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by how strongly transitions between consecutive purchases point to them."""
    return compute_next_purchase_rank(Deliveries(spark, data_dir).staged(ORDERS))


def item_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's refund rate from incremental extracts only, as the full extract has no `status` column."""
    return compute_refund_rates(Deliveries(spark, data_dir).staged_increments(ORDERS))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return match_refunds(Deliveries(spark, data_dir).staged(ORDERS))


def market_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company net sales as a share of market sales per city and month."""
    deliveries = Deliveries(spark, data_dir)
    return compute_market_shares(
        deliveries.staged(ORDERS), latest_figures(deliveries.staged(RESEARCH))
    )


def research_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, share and growth per market category."""
    return compute_category_growth(
        latest_figures(Deliveries(spark, data_dir).staged(RESEARCH))
    )


def weekly_customer_retention(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write `f_customer_retention`: new, returning and refunding customers per week."""
    retention_df = compute_weekly_retention(Deliveries(spark, data_dir).staged(ORDERS))
    return Warehouse(spark, target).mart.publish("f_customer_retention", retention_df)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for each cohort of first-time buyers."""
    return compute_monthly_cohorts(Deliveries(spark, data_dir).staged(ORDERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(Deliveries(spark, data_dir).staged(ORDERS))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and site activity per customer, including visitors who never ordered."""
    deliveries = Deliveries(spark, data_dir)
    return compute_customer_totals(
        deliveries.staged(ORDERS), deliveries.staged(ACTIVITY)
    )


def point_in_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales by each customer's name and city as of the order date."""
    lines_df = Deliveries(spark, data_dir).staged(ORDERS, screened=True)
    return sales_by_version(lines_df, build_customer_versions(lines_df))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that likely belong to the same person."""
    return resolve_identities(Deliveries(spark, data_dir).staged(ORDERS, screened=True))


def activity_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visit-to-purchase conversion rates per action and week, using a three-day conversion window."""
    deliveries = Deliveries(spark, data_dir)
    return compute_conversion_rates(
        deliveries.staged(ACTIVITY), deliveries.staged(ORDERS)
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the last site action within a seven-day lookback window."""
    deliveries = Deliveries(spark, data_dir)
    return attribute_last_touch_revenue(
        deliveries.staged(ACTIVITY), deliveries.staged(ORDERS)
    )
