"""Timestamp and key matching modes for warehouse loads."""

from enum import StrEnum


class MatchingMode(StrEnum):
    """The matching rules for a warehouse. Use the same mode for its full load and its daily loads.

    EXACT
        Plain SQL semantics. New dimension rows are selected with NOT IN, so one null key permanently blocks
        inserts into a dimension, and every run reinserts days with non-midnight timestamps into the calendar.
        Facts include only rows timestamped exactly at midnight on the report date.
    EXACT_KEYS
        Same as EXACT for customers, items and facts, but the calendar has one row per day.
    MIDNIGHT
        Only missing, non-null keys are inserted into dimensions, and the calendar has one row per day.
        Facts include only rows timestamped exactly at midnight.
    WHOLE_DAY
        Same as MIDNIGHT for dimensions. Facts include all of the day's rows, regardless of time.
    """

    EXACT = "exact"
    EXACT_KEYS = "exact-keys"
    MIDNIGHT = "midnight"
    WHOLE_DAY = "whole-day"

    @property
    def uses_not_in(self) -> bool:
        """Whether new customers and items are selected with SQL NOT IN semantics."""
        return self in (MatchingMode.EXACT, MatchingMode.EXACT_KEYS)
