"""The calendar dimension and its sequential surrogate keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import midnight, month_name
from starloom.operators.frames import filter_not_null, union_all
from starloom.operators.joins import filter_not_in
from starloom.sources.extracts import StagedFeeds


def build_calendar(staged: StagedFeeds, *, keep_undated: bool = True) -> DataFrame:
    """Build the calendar from the distinct dates in all feeds, with surrogate keys starting at 1.

    With `keep_undated`, undated rows produce one final row with a null date.
    """
    dates = union_all(df.select("day") for df in staged.values()).distinct()
    return _build_calendar_rows(
        dates if keep_undated else filter_not_null(dates, "day"), last_key=F.lit(0)
    )


def days_of_unknown_timestamps(staged: StagedFeeds, calendar: DataFrame) -> DataFrame:
    """Return the rows to append for the dates of all timestamps that are NOT IN the calendar.

    The calendar stores midnight timestamps, so any other time of day adds its date again under a new key.
    If any of a date's timestamps is unmatched then so is its latest, so only that one is checked.
    """
    timestamps = union_all(
        df.selectExpr("day", f"{feed.time_column} AS stamp")
        for feed, df in staged.items()
    )
    latest = timestamps.groupBy("day").agg(F.max("stamp").alias("stamp"))
    return _build_calendar_rows(
        filter_not_in(latest, "stamp", calendar.select("fact_date")),
        _max_date_id(calendar),
    )


def absent_days(staged: StagedFeeds, calendar: DataFrame) -> DataFrame:
    """Return the rows to append so that the calendar contains each staged date exactly once.

    Keys are assigned in order of the first report date on which a date appeared, then the date itself, so
    extracts get the same keys whether they are loaded in one batch or one at a time.
    """
    staged_dates = filter_not_null(
        union_all(df.select("day", "report_date") for df in staged.values()), "day"
    )
    first_seen = staged_dates.groupBy("day").agg(
        F.min("report_date").alias("report_date")
    )
    missing_dates = first_seen.join(select_date_keys(calendar), "day", "left_anti")
    return _build_calendar_rows(missing_dates, _max_date_id(calendar), "report_date")


def select_date_keys(calendar: DataFrame) -> DataFrame:
    """Return the `day` to `date_id` lookup for joining to staged rows."""
    return calendar.selectExpr("cast(fact_date AS date) AS day", "date_id")


def yyyymmdd_key() -> Column:
    """Return a calendar row's date as an integer key, such as 20240205, or null if the date is null."""
    return F.expr("year_num * 10000L + month_num * 100 + day_num")


def _max_date_id(calendar: DataFrame) -> Column:
    return F.coalesce(calendar.agg(F.max("date_id")).scalar(), F.lit(0))


def _build_calendar_rows(
    dates: DataFrame, last_key: Column, *leading_sort_cols: str
) -> DataFrame:
    # The unpartitioned window processes only one row per date, regardless of how many rows were staged.
    row_number = F.row_number().over(
        Window.orderBy(*leading_sort_cols, F.asc_nulls_last("day"))
    )
    return dates.withColumn("position", row_number).select(
        (last_key + F.col("position")).cast("bigint").alias("date_id"),
        midnight("day").alias("fact_date"),
        F.dayofmonth("day").alias("day_num"),
        F.month("day").alias("month_num"),
        month_name("day").alias("month_name"),
        F.year("day").alias("year_num"),
    )
