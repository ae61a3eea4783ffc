"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise, product

import numpy as np
import pytest


def assert_page_rank(actual_rows: list[tuple], chain_members: Iterable[tuple]) -> None:
    """Assert that (node, score, in-weight) rows match the exact PageRank solution for (chain, step, node) rows."""
    nodes_by_step = defaultdict(set)
    for chain, step, node in chain_members:
        nodes_by_step[chain, step].add(node)
    nodes = sorted(set().union(*nodes_by_step.values()))
    weights = np.zeros((len(nodes), len(nodes)))
    for key, next_key in pairwise(sorted(nodes_by_step)):
        for source, target in product(nodes_by_step[key], nodes_by_step[next_key]):
            weights[nodes.index(source), nodes.index(target)] += (
                key[0] == next_key[0] and source != target
            )
    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions = adjusted_weights / adjusted_weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    actual_nodes, actual_scores, actual_weights = map(
        list, zip(*sorted(actual_rows), strict=True)
    )
    assert actual_nodes == nodes
    assert actual_weights == weights.sum(axis=0).tolist()
    assert actual_scores == pytest.approx(scores.tolist(), rel=1e-3)
    assert sum(actual_scores) == pytest.approx(1)


def compute_roc_auc(samples: list[tuple[float, bool]]) -> float:
    """Return ROC AUC as the fraction of positive-negative pairs where the positive scores higher; ties count half."""
    positives, negatives = (
        np.array([score for score, label in samples if label is target])
        for target in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
