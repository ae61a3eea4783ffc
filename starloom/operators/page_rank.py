"""PageRank by power iteration, with a proven bound on every node's relative error."""

import math
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from starloom.operators.transitions import Graph, Hubs
from starloom.storage.scratch import (
    cached,
    drop_materialized,
    materialize,
    materialize_and_count,
)

# Iterations between score checkpoints. With hubs, each iteration reads the scores twice, doubling the query plan.
_ITERATIONS_PER_PASS = 3
_ITERATIONS_PER_PASS_WITH_HUBS = 2


def page_rank(
    graph: Graph,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    broadcast_nodes: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each `node` with its PageRank `score`, within a relative error of `tolerance`, and its `in_weight`.

    Besides its incoming contributions, every node gets the same base score, which includes its share of the
    dangling nodes' mass. Scores are computed in units of that base and normalized to sum to 1 at the end.
    """
    nodes, node_count = materialize_and_count(graph.node_weights())
    if not node_count:
        return nodes.selectExpr("node", "0D AS score", "in_weight")
    # A zero-weight self-loop keeps each node in every iteration and carries its weights and previous score.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0L AS weight", "out_weight", "in_weight"
    )
    edges = union_all([graph.links, self_loops])

    # After `decay_steps` iterations, the residual of any change is below the minimum possible score. So the
    # tolerance is guaranteed once no score's relative change in an iteration exceeds `convergence_threshold`.
    decay_steps = math.log((1 - damping) ** 2 / node_count, damping) + 2
    convergence_threshold = tolerance / (decay_steps + 1 / (1 - damping))

    scores = nodes.withColumn("score", F.lit(1 / (1 - damping)))
    previous_checkpoints = []
    use_broadcast = node_count <= broadcast_nodes
    with nullcontext(edges) if use_broadcast else _cache_by_source(edges) as edges:
        while True:
            for _ in range(
                _ITERATIONS_PER_PASS_WITH_HUBS if graph.hubs else _ITERATIONS_PER_PASS
            ):
                scores = _update_scores(
                    F.broadcast(scores) if use_broadcast else scores,
                    edges,
                    graph.hubs,
                    damping,
                )
            scores = materialize(scores)
            drop_materialized(*previous_checkpoints)
            previous_checkpoints = [scores]
            total_score, mean_decrease, max_relative_change = scores.selectExpr(
                "sum(score)",
                "avg(previous - score)",
                "max(abs(score - previous) / score)",
            ).first()
            if max_relative_change <= convergence_threshold:
                return scores.select(
                    "node", (F.col("score") / total_score).alias("score"), "in_weight"
                )
            # Raise the base by the mean score decrease; otherwise the total takes many iterations to converge.
            scores = scores.withColumn("score", F.col("score") / (1 + mean_decrease))


def _cache_by_source(edges: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache the edges partitioned by source, so that each iteration shuffles only the scores."""
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cached(
        edges.repartition(num_partitions, "source").sortWithinPartitions("source")
    )


def _update_scores(
    scores: DataFrame, edges: DataFrame, hubs: Hubs | None, damping: float
) -> DataFrame:
    shares = scores.selectExpr(
        "node AS source", "score", "if(out_weight > 0, score / out_weight, 0) AS share"
    )
    contributions = edges.join(shares, "source")
    if hubs:
        hub_totals = (
            lookup_join(hubs.inlets, shares, ["source"])
            .groupBy("hub")
            .agg(F.sum("share").alias("share"))
        )
        hub_contributions = lookup_join(hubs.outlets, hub_totals, ["hub"]).selectExpr(
            "target", "1L AS weight", "share"
        )
        contributions = union_all([contributions, hub_contributions])
    return contributions.groupBy(F.expr("target AS node")).agg(
        F.expr(f"1 + {damping}D * sum(weight * share) AS score"),
        F.expr("max(if(source = target, score, NULL)) AS previous"),
        F.expr("max(out_weight) AS out_weight"),
        F.expr("max(in_weight) AS in_weight"),
    )
