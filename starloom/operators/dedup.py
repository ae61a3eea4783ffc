"""Separate rows with unique keys from rows with duplicate keys. Key comparison is null-safe.

`drop_repeated_keys` suits a single pass over a few columns. The other strategies return the same rows, and are
cheaper when all columns are needed, the result is read more than once, or only a few rows are selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, lookup_join
from starloom.storage.scratch import materialize, materialize_and_count


def drop_repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs exactly once, dropping every occurrence of a duplicate key.

    A single aggregation suffices because the maximum of a one-row group is that row's value. Unlike a
    window or a join, it partially aggregates hot keys before the shuffle, and columns that the caller
    doesn't use are pruned.
    """
    value_aggs = [
        F.expr(f"max(`{name}`) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    grouped_df = rows.groupBy(*keys).agg(F.expr("count(*) AS _copies"), *value_aggs)
    return grouped_df.filter("_copies = 1").select(*rows.columns)


def screen_repeated_keys(
    rows: DataFrame, keys: Sequence[str], broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop all rows with duplicate keys using a broadcast anti join, shuffling only the key columns.

    The result is a filter on `rows`, so it preserves their order and is cheap to reread. Falls back to
    `drop_repeated_keys` if there are more than `broadcast_rows` duplicate keys.
    """
    duplicate_keys, duplicate_count = materialize_and_count(
        _find_duplicate_keys(rows, keys)
    )
    if duplicate_count > broadcast_rows:
        return drop_repeated_keys(rows, keys)
    return lookup_join(rows, F.broadcast(duplicate_keys), keys, "left_anti")


def sift_repeated_keys(
    rows: DataFrame, keys: Sequence[str], broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Drop all rows with duplicate keys from materialized input, shuffling only key hashes and candidate duplicates.

    Each duplicate hash sets a bit in a bitmap capped at `broadcast_rows` 64-bit words, however many keys repeat.
    A row whose bit is unset has a unique key; `drop_repeated_keys` checks the remaining rows by their actual keys.
    """
    hashed_df = rows.withColumn("_hash", F.xxhash64(*keys))
    bitmap_cols = {
        "_word": F.pmod(F.shiftright("_hash", 6), broadcast_rows),
        "_bit": F.expr("shiftleft(1L, int(_hash & 63))"),
    }
    duplicate_hashes = _find_duplicate_keys(hashed_df, ["_hash"]).withColumns(
        bitmap_cols
    )
    bitmap_df = materialize(
        duplicate_hashes.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    )
    joined_df = hashed_df.withColumns(bitmap_cols).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_bit_unset = F.expr("(coalesce(_bits, 0) & _bit) = 0")
    candidates = joined_df.filter(~is_bit_unset).select(*rows.columns)
    return (
        joined_df.filter(is_bit_unset)
        .select(*rows.columns)
        .union(drop_repeated_keys(candidates, keys))
    )


def filter_and_drop_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return the rows matching `condition` whose key is unique across all `rows`. Only their keys are counted."""
    filtered_df, row_count = materialize_and_count(rows.filter(condition))
    if not row_count:
        return filtered_df
    same_key_df = lookup_join(
        rows,
        broadcast_if_small(filtered_df.select(*keys).distinct(), row_count),
        keys,
        "left_semi",
    )
    return lookup_join(
        filtered_df,
        broadcast_if_small(_find_duplicate_keys(same_key_df, keys), row_count),
        keys,
        "left_anti",
    )


def get_duplicate_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate keys, the complement of `drop_repeated_keys`."""
    duplicate_keys, duplicate_count = materialize_and_count(
        _find_duplicate_keys(rows, keys)
    )
    return lookup_join(
        rows, broadcast_if_small(duplicate_keys, duplicate_count), keys, "left_semi"
    )


def _find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS _copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
