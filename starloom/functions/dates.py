"""Calendar arithmetic on date and `timestamp_ntz` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names are right-padded with spaces to the length of the longest, 'September'.
MONTH_NAME_WIDTH = 9

# Maximum number of days by which a streamed row's event date may precede its report date.
ALLOWED_LATENESS_DAYS = 3


def midnight(date_col: Column | str) -> Column:
    """Return the start of the day as a `timestamp_ntz`."""
    return F.to_date(date_col).cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increments with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def hour_index(timestamp_col: Column | str) -> Column:
    """Return the number of wall-clock hours since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp_col)).cast("bigint") * 24 + F.hour(
        timestamp_col
    )


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, right-padded to a fixed width."""
    return F.rpad(F.date_format(date_col, "MMMM"), MONTH_NAME_WIDTH, " ")


def is_within_allowed_lateness(allowed_days: int = ALLOWED_LATENESS_DAYS) -> Column:
    """Return whether `day` is at most `allowed_days` before `report_date`; false if either is null."""
    return F.expr(f"(datediff(report_date, day) <= {allowed_days}) <=> true")
