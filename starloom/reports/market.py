"""Market share and growth reports. `research_df` must have one row per day, category and city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_index, month_start
from starloom.functions.money import TOTAL, net_amount, ratio, sum_or_zero
from starloom.operators.frames import filter_not_null, union_all
from starloom.storage.scratch import materialize


def compute_market_shares(lines_df: DataFrame, research_df: DataFrame) -> DataFrame:
    """Compute company net sales, market sales and market share for each month and city in either input."""
    own_sales_df = filter_not_null(lines_df, "day", "city_id").select(
        "day", "city_id", net_amount().alias("own")
    )
    market_sales_df = research_df.selectExpr("day", "geo_id AS city_id", "sales_amt")
    return (
        union_all([own_sales_df, market_sales_df])
        .groupBy(month_start("day").alias("month"), "city_id")
        .agg(
            F.sum("own").cast(TOTAL).alias("own_amount"),
            F.sum("sales_amt").alias("market_amount"),
        )
        .withColumn("market_share", ratio(F.col("own_amount"), F.col("market_amount")))
    )


def compute_category_growth(research_df: DataFrame) -> DataFrame:
    """Compute each category's monthly sales, share of the total, and month-over-month and year-over-year ratios."""
    monthly_df = materialize(
        research_df.groupBy(month_start("day").alias("month"), "category_id").agg(
            sum_or_zero("sales_qty").alias("sales_qty"),
            sum_or_zero("sales_amt").alias("sales_amt"),
        )
    )
    totals_df = monthly_df.groupBy("month").agg(F.sum("sales_amt").alias("month_total"))
    category_window = Window.partitionBy("category_id").orderBy("month_number")

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_sales = F.max("sales_amt").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return ratio(F.col("sales_amt"), prior_sales)

    return (
        monthly_df.join(totals_df, "month")
        .withColumn("month_number", month_index("month"))
        .select(
            *monthly_df.columns,
            ratio(F.col("sales_amt"), F.col("month_total")).alias("month_share"),
            compute_growth_ratio(1).alias("month_ratio"),
            compute_growth_ratio(12).alias("year_ratio"),
        )
    )
