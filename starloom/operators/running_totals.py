"""Running totals over a whole table, without shuffling it into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.storage.scratch import materialize


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add `running_<name>` (the cumulative sum including the current row) and `total_<name>` for each measure.

    `order` must be unique within each group, and `groups` must not be null. The rows are range-partitioned;
    each partition computes its own running sum, offset by the total of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to ensure both branches of the plan see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*groups, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*groups, "_range")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *groups,
            "_range",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"running_{name}"
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
        )
    )

    running_window = (
        Window.partitionBy(*groups, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}")
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return (
        partitioned_df.join(offsets, [*groups, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
