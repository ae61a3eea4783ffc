"""Heavy hitter detection using frequent-items sketches, in a single scan and without shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-partition sketches are first merged into this many groups so that no single task merges all of them.
_MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return every value found in at least `min_share` of a column's non-null rows, and none below `min_share / 2`.

    The sketch error is below `min_share / 6`, so a threshold of `0.75 * min_share` satisfies both guarantees.
    """
    max_items_tracked = math.ceil(20 / min_share)
    threshold = 0.75 * min_share
    unpivoted_df = df.unpivot([], list(columns), "key_name", "key_value").filter(
        "key_value IS NOT NULL"
    )
    return (
        unpivoted_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("key_name", "merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("key_name")
        .agg(
            F.sum("row_count").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "*",
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (key_value, estimated_rows)",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
        .select("key_name", "key_value", "estimated_rows", "total_rows")
    )
