"""Assign each piece to a sequence and an offset within it.

A single packing plan is built from the whole corpus's length histogram, so partitioning wastes no capacity.
Spark then numbers the pieces of each length, and that row number determines each piece's slot in the plan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.packing.best_two_fit import BinPattern, best_two_fit
from starloom.llm.support.tables import store
from starloom.operators.frames import create_literal_df
from starloom.operators.running_totals import add_running_totals
from starloom.storage.scratch import drop_materialized

_PLACEMENTS_SCHEMA = "length long, first long, last long, per_sequence long, first_sequence long, first_offset long"


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` (from 0) and `offset` to rows with a `doc_id`, a `piece` and a `length`.

    A sequence holds at most `capacity` tokens, contiguous from offset 0. Every row, including duplicates, gets its
    own slot, and empty input gives empty output. Raises ValueError if a length is null or outside 1 to `capacity`.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    staged_df = store(
        pieces_df.select(
            F.struct("*").alias("row"), F.col("length").cast("long"), "doc_id", "piece"
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    running_counts_df = add_running_totals(
        staged_df, ["doc_id", "piece"], {"pieces": F.lit(1)}, groups=["length"]
    )
    numbered_df = running_counts_df.withColumn("number", F.col("running_pieces") - 1)
    drop_materialized(staged_df)

    # The plan is safe to broadcast because its size depends only on the capacity.
    placements_df = create_literal_df(
        pieces_df.sparkSession,
        _iter_placements(best_two_fit(histogram, capacity)),
        _PLACEMENTS_SCHEMA,
    )
    assigned_df = numbered_df.join(F.broadcast(placements_df), "length").filter(
        "number BETWEEN first AND last"
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + (number - first) DIV per_sequence AS sequence_id",
        "first_offset + (number - first) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: `sequence_id`, `doc_ids`, `offsets` and concatenated `ids`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _iter_placements(plan: Iterable[BinPattern]) -> Iterator[dict[str, int]]:
    """Yield one placement per bin pattern and length, covering the pieces numbered `first` to `last`."""
    assigned_counts: Counter[int] = Counter()
    sequence_id = 0
    for pieces, num_bins in plan:
        offset = 0
        for length, count in pieces.items():
            yield {
                "length": length,
                "first": assigned_counts[length],
                "last": assigned_counts[length] + count * num_bins - 1,
                "per_sequence": count,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            assigned_counts[length] += count * num_bins
            offset += length * count
        sequence_id += num_bins
