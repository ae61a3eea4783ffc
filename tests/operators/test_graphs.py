"""Tests for connected components, pair counts and PageRank against brute-force reference results."""

from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import pytest

from starloom.operators.components import connected_components
from starloom.operators.page_rank import page_rank
from starloom.operators.pairs import find_frequent_pairs
from starloom.operators.transitions import build_transition_graph
from starloom.reports.queries import item_next_purchase_rank
from starloom.storage.scratch import CHECKPOINT_SETTING
from tests.support.brute_force import assert_page_rank
from tests.support.plans import explain_plan
from tests.support.rows import assert_rows, make_df
from tests.support.sql import select


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(6).sample(range(-200, 200), 330)
    chain = nodes[:200]
    star = nodes[200:300]
    ring = nodes[300:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(make_df(spark, "one bigint, other bigint", edges)),
        expected,
    )


def test_connected_components_retains_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("starloom*"))
    assert connected_components(spark.range(8).selectExpr("id", "id + 1")).count() == 8
    assert len(set(checkpoint_dir.glob("starloom*")) - existing_checkpoints) == 1


@pytest.mark.parametrize(
    ("min_baskets", "limits"),
    [(3, (99, 9)), (3, (4, 9)), (3, (4, 9999)), (1, (4, 200))],
)
def test_pair_counts_are_exact_regardless_of_basket_splitting(
    spark, min_baskets, limits
):
    rng = Random(7)
    baskets = [
        sorted(rng.sample(range(50), size))
        for size in [50, 45, 30, 20, 9, 5] + [1, 2, 3, 4] * 10
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    baskets_df = make_df(
        spark,
        "basket int, item int",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )
    expected = [
        (*pair, count, len(baskets))
        for pair, count in pair_counts.items()
        if count >= min_baskets
    ]
    pairs_df = find_frequent_pairs(baskets_df, ["basket"], min_baskets, *limits)
    assert_rows(pairs_df, expected)
    assert "Arrow" not in explain_plan(pairs_df)


def test_frequent_pairs_avoids_pair_explosion_for_two_large_baskets(spark):
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    baskets_df = large_baskets_df.union(
        make_df(spark, "basket bigint, item bigint", [(2, 7), (2, 9)])
    )
    assert_rows(
        find_frequent_pairs(baskets_df, ["basket"], min_baskets=3), [(7, 9, 3, 3)]
    )


@pytest.mark.parametrize("broadcast_nodes", [0, 100])
def test_page_rank_with_hub_nodes_matches_explicit_edges(spark, broadcast_nodes):
    rng = Random(8)
    group_sizes = [
        (chain, step, rng.choice([1, 1, 2, 9]))
        for chain in range(8)
        for step in range(chain % 5 + 1)
    ]
    rows = [
        (chain, step, node)
        for chain, step, size in group_sizes
        for node in rng.sample(range(15), size)
    ]
    # Node 20's only outgoing transition is a self-loop, and node 27 is isolated.
    rows += [*((8, 0, node) for node in range(20, 27)), (8, 1, 20), (9, 0, 27)]
    graph = build_transition_graph(
        make_df(spark, "chain int, step int, node int", rows), max_listed_links=4
    )
    assert graph.hubs
    assert_page_rank(page_rank(graph, broadcast_nodes=broadcast_nodes).collect(), rows)


@pytest.mark.parametrize("deliveries", ["small_sample", "odd_deliveries"])
def test_item_ranks_satisfy_page_rank_equation(spark, request, deliveries):
    data_dir = request.getfixturevalue(deliveries)
    purchases = select(
        data_dir,
        "SELECT customer_id, day, item_id FROM staged_orders WHERE NOT is_refund",
    )
    assert_page_rank(
        item_next_purchase_rank(spark, data_dir).collect(),
        [row for row in purchases if None not in row],
    )
