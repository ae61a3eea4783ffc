"""A transition graph in which each node has an edge to every other node in the next group of its chain.

The edge count between two groups is the product of their sizes, so edges are stored explicitly only between
small groups. Large groups are connected through a virtual node, a *hub*, which needs just one row per member.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.frames import filter_not_null, union_all
from starloom.operators.joins import lookup_join
from starloom.storage.scratch import materialize

# Maximum number of explicit edges between a pair of groups.
MAX_EXPLICIT_LINKS = 4096


@dataclass(frozen=True)
class Hubs:
    """Implicit edges from each `source` in a hub's `inlets` to each `target` in its `outlets`, counted by `weight`."""

    inlets: DataFrame
    outlets: DataFrame


@dataclass(frozen=True)
class Graph:
    """A directed graph of `nodes`, explicit edges in `links` (`source`, `target`, `weight`) and implicit ones in `hubs`.

    Hubs can introduce self-loops, which are cancelled by explicit edges with negative weight.
    """

    nodes: DataFrame
    links: DataFrame
    hubs: Hubs | None = None

    def node_weights(self) -> DataFrame:
        """Return each `node` with the total weights of its outgoing and incoming edges."""
        outgoing, incoming = [self.links], [self.links]
        if self.hubs:
            outgoing.append(self.hubs.inlets)
            incoming.append(self.hubs.outlets)
        endpoints = [
            self.nodes.selectExpr("node", "0L AS sent", "0L AS received"),
            *(
                edges.selectExpr("source AS node", "weight AS sent")
                for edges in outgoing
            ),
            *(
                edges.selectExpr("target AS node", "weight AS received")
                for edges in incoming
            ),
        ]
        totals = (
            F.sum("sent").alias("out_weight"),
            F.sum("received").alias("in_weight"),
        )
        return union_all(endpoints).groupBy("node").agg(*totals)


def build_transition_graph(
    members: DataFrame, max_listed_links: int = MAX_EXPLICIT_LINKS
) -> Graph:
    """Build the graph from materialized, distinct rows of `chain`, `step` and `node`, grouped by chain and step."""
    chain_window = Window.partitionBy("chain").orderBy("step")
    is_small = f"size * next_size <= {max_listed_links}"
    groups = (
        members.groupBy("chain", "step")
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "next_step": F.lead("step").over(chain_window),
                "next_size": F.lead("size").over(chain_window),
            }
        )
    )
    transitions = materialize(filter_not_null(groups, "next_step"))
    sources = members.selectExpr("chain", "step", "node AS source")
    targets = members.selectExpr("chain", "step AS next_step", "node AS target")

    explicit_sources = lookup_join(
        sources, transitions.filter(is_small), ["chain", "step"]
    )
    # Force a sort-merge join: both sides have one row per member, however small their files are.
    node_pairs = lookup_join(
        targets.hint("merge"), explicit_sources, ["chain", "next_step"]
    ).filter("source != target")
    edges = node_pairs.groupBy("source", "target").agg(F.count("*").alias("weight"))
    hub_transitions = transitions.filter(f"NOT {is_small}").withColumn(
        "hub", F.struct("chain", "step")
    )
    if not hub_transitions.count():
        return Graph(members.select("node"), materialize(edges))

    hubs = Hubs(
        materialize(
            lookup_join(sources, hub_transitions, ["chain", "step"]).selectExpr(
                "source", "hub", "next_size AS weight"
            )
        ),
        materialize(
            lookup_join(targets, hub_transitions, ["chain", "next_step"]).selectExpr(
                "hub", "target", "size AS weight"
            )
        ),
    )
    self_loops = hubs.inlets.join(
        hubs.outlets.withColumnRenamed("target", "source"),
        ["hub", "source"],
        "left_semi",
    )
    correction_edges = self_loops.groupBy("source").agg(
        F.expr("source AS target"), F.expr("-count(*) AS weight")
    )
    return Graph(
        members.select("node"), materialize(edges.unionByName(correction_edges)), hubs
    )
