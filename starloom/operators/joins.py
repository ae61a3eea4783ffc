"""Join helpers that avoid skewed tasks and forced broadcasts on large inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if `row_count`, an upper bound on its size, is within the limit."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if the join has its own shuffle on both sides.
    A plain equi-join next to an aggregation on the same key reuses that aggregation's shuffle and is never
    split. A null-safe join is partitioned differently, so it can always be split.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def filter_not_in(df: DataFrame, column: str, excluded_df: DataFrame) -> DataFrame:
    """Keep the rows for which SQL's `column NOT IN (excluded_df)` is true; `excluded_df` must have one column.

    If `excluded_df` is empty, all rows are kept. Otherwise nulls are dropped, and a null in `excluded_df`
    drops every row. Spark's built-in NOT IN broadcasts the subquery regardless of its size; this
    implementation uses a regular anti join with two EXISTS checks.
    """
    excluded_values = excluded_df.toDF("_known")
    is_empty = ~excluded_values.exists()
    has_null = excluded_values.filter("_known IS NULL").exists()
    unmatched_df = df.join(
        excluded_values, F.col(column) == F.col("_known"), "left_anti"
    )
    return unmatched_df.filter(is_empty | (F.col(column).isNotNull() & ~has_null))
