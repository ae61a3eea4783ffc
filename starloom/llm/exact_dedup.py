"""Sort-based exact deduplication using only built-in Spark functions.

Normalised texts are range-partitioned on sampled boundaries (splitters). Spark's external sort makes duplicates
adjacent within each partition, and each text is compared in full with the previous one, so equality never relies
on a hash. A splitter may fall inside a duplicate group, which mitigates skew by spreading a large group across
partitions; the runs on either side of that splitter are merged afterwards.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.support.columns import let, lower_ascii, null_to_empty
from starloom.llm.support.tables import get_shuffle_partitions, store

Keep = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_ID_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_SAMPLES_PER_RANGE = 50
_MAX_SAMPLES = 1_000_000
_SPLITTER_BYTES = 16


def find_duplicates(
    docs: DataFrame, keep: Keep = "smallest", normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (hash of the normalised text).

    Rows with equal text after `normalise` form a duplicate group. Exactly one row per group is marked `kept`:
    the one with the smallest or largest id, even if that id is duplicated. Null ids sort last. Null text is
    treated as empty, texts are compared without truncation, and empty input yields empty output.
    """
    return _group_duplicates(docs, keep, normalise, carried=[]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Keep = "smallest", normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Return the rows that `find_duplicates` marks as `kept`, unchanged."""
    return (
        _group_duplicates(docs, keep, normalise, carried=[F.struct("*").alias("row")])
        .filter("kept")
        .select("row.*")
    )


def _group_duplicates(
    docs: DataFrame, keep: Keep, normalise: Normaliser, carried: Sequence[Column]
) -> DataFrame:
    def normalise_and_hash(rows: DataFrame) -> DataFrame:
        content_df = rows.select(
            "doc_id",
            normalise(null_to_empty("text")).cast("binary").alias("content"),
            *carried,
        )
        return content_df.withColumn("text_sha256", F.sha2("content", 256))

    num_partitions = get_shuffle_partitions(docs)
    stride = max(
        docs.count() // min(num_partitions * _SAMPLES_PER_RANGE, _MAX_SAMPLES), 1
    )
    splitters = _choose_splitters(
        normalise_and_hash(docs.filter(F.xxhash64("doc_id", "text") % stride == 0)),
        num_partitions,
    )
    partitioned_df = _with_ranges(normalise_and_hash(docs), splitters).repartitionById(
        len(splitters) + 1, "range"
    )
    return _join_split_runs(store(_compute_runs(partitioned_df, keep)), keep)


def _text_key() -> Column:
    """Build a compact partitioning key from the text's prefix, plus its hash to distinguish texts sharing a prefix."""
    return F.concat(
        F.hex(F.substring("content", 1, _SPLITTER_BYTES)), F.lit(" "), "text_sha256"
    )


def _row_key() -> Column:
    return F.concat_ws(" ", _text_key(), "doc_id")


def _choose_splitters(sample_df: DataFrame, num_partitions: int) -> list[str]:
    keys = sorted(key for (key,) in sample_df.select(_row_key()).distinct().collect())
    return (
        sorted(
            {keys[len(keys) * i // num_partitions] for i in range(1, num_partitions)}
        )
        if keys
        else []
    )


def _with_ranges(rows: DataFrame, splitters: Sequence[str]) -> DataFrame:
    """Add `range` (partition id, by binary search) and `is_split` (whether an adjacent splitter has the same text)."""
    splitter_array = F.array_remove(F.split(F.lit(",".join(splitters)), ","), "")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(splitters).bit_length() + 1))]
    )

    def binary_search(key: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(splitter_array, index + step - 1) <= key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    matches_lower, matches_upper = (
        F.get(splitter_array, F.col("range") + offset).startswith(_text_key())
        for offset in (-1, 0)
    )
    return rows.withColumn("range", let(_row_key(), binary_search)).withColumn(
        "is_split", matches_lower | matches_upper
    )


def _compute_runs(partitioned_df: DataFrame, keep: Keep) -> DataFrame:
    """Add an id and size to each run of duplicates in a partition. Only a split run's first row retains `content`."""
    content_window = Window.partitionBy("range").orderBy(
        "content", _ID_ORDER[keep]("doc_id")
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_window = Window.partitionBy("range", "run")
    is_run_start = ~F.lag("content").over(content_window).eqNullSafe(F.col("content"))
    first_doc_id = F.max(F.when(F.col("kept"), F.col("doc_id")))
    return (
        partitioned_df.withColumns(
            {"kept": is_run_start, "position": F.row_number().over(content_window)}
        )
        .withColumn(
            "content", F.when(F.col("kept") & F.col("is_split"), F.col("content"))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumns(
            {
                "keep_id": first_doc_id.over(run_window),
                "group_size": F.count("*").over(run_window),
            }
        )
    )


def _join_split_runs(runs_df: DataFrame, keep: Keep) -> DataFrame:
    content_window = Window.partitionBy("content")
    rank_window = content_window.orderBy(_ID_ORDER[keep]("keep_id"), "range")
    group_stats = F.struct(
        F.first("keep_id").over(rank_window).alias("keep_id"),
        F.sum("group_size").over(content_window).alias("size"),
        (F.row_number().over(rank_window) == 1).alias("starts_here"),
    )
    # Small enough to broadcast: at most two rows per splitter.
    split_runs_df = runs_df.filter("content IS NOT NULL").select(
        "range", "run", group_stats.alias("group")
    )
    return runs_df.join(
        F.broadcast(split_runs_df), ["range", "run"], "left"
    ).withColumns(
        {
            "keep_id": F.coalesce("group.keep_id", "keep_id"),
            "group_size": F.coalesce("group.size", "group_size"),
            "kept": F.col("kept") & F.coalesce("group.starts_here", F.lit(True)),
        }
    )
