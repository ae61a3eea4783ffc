"""Pivot-based Voronoi partitioning of documents, relying on Jaccard distance being a metric.

Owners and visitors are the two sides of the join within a region: every owner must be connected to every visitor
it matches. Initially each member has both roles. A sample of owners is compared with all members, and pivots are
chosen from that sample. Each owner is assigned to the Voronoi cell of its nearest pivot. Each visitor is replicated
to every cell where the triangle inequality allows a match: those whose pivot is at most two radii farther away
than its nearest pivot.

Owners that match their pivot, or a sampled owner connected to it, form the cell's core. They need not be compared
with each other, so the core only receives nearby visitors that have no such match. This resolves even a very large
cluster of duplicates in linear time. The core and the rest of the cell become new regions and are split recursively.

Connectivity is not enough for counting matches, so there the core is a small ball around the pivot instead. By the
triangle inequality, its owners match all visitors well inside the radius and none well outside it, so it only
receives the visitors in between.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starloom.llm.jaccard.shingles import Similarity
from starloom.llm.support.arrays import (
    lengths_to_bounds,
    from_binary,
    list_parent_indices,
    list_sums,
    concat_ranges,
)

OWNER_SAMPLE_SIZE = 16

_BITMAP_MIN_FREQUENCY = 1 / 16


class ShingleSets:
    """Shingle sets indexed for one-to-many comparison.

    Frequent shingles, which include almost all shingles of near duplicates, are stored in a bitmap. The rest are
    stored in sparse lists, except those unique to one set, which cannot contribute to an intersection.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        shingles, bounds = from_binary(column, np.uint64)
        self.sizes = np.diff(bounds)
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(shingle_ids)
        is_frequent = doc_freqs > max(len(self.sizes) * _BITMAP_MIN_FREQUENCY, 1)

        bits = np.zeros((len(self.sizes), -(-is_frequent.sum() // 64) * 64), bool)
        dense = np.flatnonzero(is_frequent[shingle_ids])
        bits[
            list_parent_indices(bounds)[dense],
            lengths_to_bounds(is_frequent)[shingle_ids[dense]],
        ] = True
        self._bits = np.packbits(bits, axis=1).view(np.uint64)

        sparse = np.flatnonzero((~is_frequent & (doc_freqs > 1))[shingle_ids])
        self._numbers = shingle_ids[sparse]
        self._bounds = np.searchsorted(sparse, bounds)
        self._lengths = np.diff(self._bounds)
        self._marks = np.zeros(len(doc_freqs), bool)

    def compare(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of set `query` with each of the `candidates`."""
        query_shingles = self._numbers[self._bounds[query] : self._bounds[query + 1]]
        lengths = self._lengths[candidates]
        self._marks[query_shingles] = True
        intersection = list_sums(
            self._marks[
                self._numbers[concat_ranges(self._bounds[candidates], lengths)]
            ],
            lengths_to_bounds(lengths),
        )
        self._marks[query_shingles] = False
        intersection += np.bitwise_count(
            self._bits[candidates] & self._bits[query]
        ).sum(axis=1, dtype=np.int64)
        intersection[candidates == query] = self.sizes[query]
        return intersection, self.sizes[query] + self.sizes[candidates] - intersection


class Region(NamedTuple):
    """Sorted set indices of a region's owners and visitors."""

    owners: np.ndarray
    visitors: np.ndarray


class Split(NamedTuple):
    """A split region: resolved parts (`settled`), keyed by sample row, and `cells` that still need comparing."""

    settled: dict[int, Region]
    cells: list[Region]


class VoronoiDiagram:
    """Distances from a sample of sets to a region or any slice of it. Pivots and their order depend only on the sample.

    `distances` and `links` have one row per sampled set and one column per entry in `members`. The attributes
    `drawn` (the sample), `owners` and `visitors` hold column indices into these matrices.
    """

    def __init__(
        self,
        sets: ShingleSets,
        region: Region,
        sample: np.ndarray,
        similarity: Similarity,
        max_pivots: int,
    ):
        self.similarity = similarity
        self.members = np.union1d(sample, np.concatenate(region))
        self.drawn, self.owners, self.visitors = (
            np.searchsorted(self.members, indices) for indices in (sample, *region)
        )
        intersection, union = np.array(
            [sets.compare(query, self.members) for query in sample]
        ).transpose(1, 0, 2)
        self.distances = 1 - intersection / union
        self.links = similarity.links(intersection, union)
        self._pivots = _choose_pivots(self.distances[:, self.drawn], similarity)[
            :max_pivots
        ]

    def cells(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each pivot's row, a mask of the members in its cell, and a mask of those in its replication window."""
        distances = self.distances[self._pivots]
        nearest_cell = distances.argmin(axis=0)
        min_distance = distances.min(axis=0)
        for cell, pivot in enumerate(self._pivots):
            yield pivot, nearest_cell == cell, distances[
                cell
            ] <= min_distance + 2 * self.similarity.radius

    def part(self, owner_mask: np.ndarray, visitor_mask: np.ndarray) -> Region:
        """Return the subregion selected by the given masks over `members`."""
        owners = self.owners[owner_mask[self.owners]]
        visitors = self.visitors[visitor_mask[self.visitors]]
        return Region(self.members[owners], self.members[visitors])


def build_region(members: pa.Table) -> Region:
    """Build a region from the indices of the rows flagged `is_owner` and those flagged `is_visitor`."""
    return Region(
        np.flatnonzero(members["is_owner"]), np.flatnonzero(members["is_visitor"])
    )


def split_to_connect(diagram: VoronoiDiagram) -> Split:
    """Split a region while preserving connectivity. All members of a resolved part are connected."""
    reachable = np.linalg.matrix_power(
        diagram.links[:, diagram.drawn], len(diagram.drawn)
    )
    connected, cells = reachable @ diagram.links, []
    for pivot, in_cell, in_window in diagram.cells():
        in_core = connected[pivot]
        near_core = ~in_core & (
            diagram.distances[reachable[pivot]].min(axis=0)
            <= 2 * diagram.similarity.radius
        )
        cells += [
            diagram.part(in_cell & in_core, in_window & near_core),
            diagram.part(in_cell & ~in_core, in_window),
        ]
    components = {
        root: diagram.members[connected[root]]
        for root in np.unique(reachable.argmax(axis=0))
    }
    return Split(
        {root: Region(component, component) for root, component in components.items()},
        cells,
    )


def split_to_count(diagram: VoronoiDiagram) -> Split:
    """Split a region so that each match is in exactly one part. In a resolved part, every owner matches every visitor."""
    radius = diagram.similarity.radius
    resolved = {}
    cells = []
    for pivot, in_cell, in_window in diagram.cells():
        distance = diagram.distances[pivot]
        # A sample clustered tightly around the pivot gives a smaller core, leaving fewer visitors to compare.
        sample_distances = distance[diagram.drawn]
        core_radius = min(
            2 * sample_distances[sample_distances <= radius / 2].max(), radius / 2
        )
        in_core = in_cell & (distance <= core_radius)
        matches_core = (
            distance + core_radius <= diagram.similarity.certain_radius
            if core_radius
            else diagram.links[pivot]
        )
        needs_comparison = (
            in_window & ~matches_core & (distance - core_radius <= radius)
        )
        resolved[pivot] = diagram.part(in_core, matches_core)
        cells += [
            diagram.part(in_core, needs_comparison),
            diagram.part(in_cell & ~in_core, in_window),
        ]
    return Split(resolved, cells)


def join_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Split a region that fits in one task until it is fully resolved. Return a spanning forest of edges (`a`, `b`)."""
    sets = ShingleSets(tile["shingles"])
    roots = np.arange(len(tile))
    pending = [build_region(tile)]
    for region, sample, max_pivots in _sample_pending_regions(pending):
        # Sampled owners are compared with every member here, so exclude them from further splits.
        remaining = Region(
            *(np.setdiff1d(indices, sample, assume_unique=True) for indices in region)
        )
        resolved, cells = split_to_connect(
            VoronoiDiagram(sets, remaining, sample, similarity, max_pivots)
        )
        for component, _ in resolved.values():
            if len(component) > 1:
                roots[np.isin(roots, roots[component])] = roots[component[0]]
        pending += cells

    doc_ids = tile["doc_id"].to_numpy()
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, roots, doc_ids)
    return pa.table({"a": doc_ids, "b": min_ids[roots]}).filter(
        doc_ids != min_ids[roots]
    )


def count_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Like `join_tile`, but return `doc_id` and the match count `links` for each owner that matches other visitors."""
    sets = ShingleSets(tile["shingles"])
    link_counts = np.zeros(len(tile), np.int64)
    pending = [build_region(tile)]
    for (owners, visitors), sample, max_pivots in _sample_pending_regions(pending):
        remaining = Region(np.setdiff1d(owners, sample, assume_unique=True), visitors)
        diagram = VoronoiDiagram(sets, remaining, sample, similarity, max_pivots)
        link_counts[sample] += diagram.links[:, diagram.visitors].sum(axis=1) - np.isin(
            sample, visitors
        )
        resolved, cells = split_to_count(diagram)
        for part in resolved.values():
            link_counts[part.owners] += len(part.visitors) - np.isin(
                part.owners, part.visitors
            )
        pending += cells
    return pa.table({"doc_id": tile["doc_id"], "links": link_counts}).filter(
        link_counts > 0
    )


def _sample_pending_regions(
    pending: list[Region],
) -> Iterator[tuple[Region, np.ndarray, int]]:
    """Drain a stack that may still grow, yielding each region with candidate pairs, its owner sample and pivot limit."""
    while pending:
        owners, visitors = region = pending.pop()
        if len(owners) and len(visitors):
            yield region, owners[:: -(-len(owners) // OWNER_SAMPLE_SIZE)], len(
                owners
            ) // OWNER_SAMPLE_SIZE + 1


def _choose_pivots(distances: np.ndarray, similarity: Similarity) -> list[int]:
    """Greedily pick the most central sampled sets over two radii apart; closer pivots would share all their visitors."""
    pivots: list[int] = []
    for candidate in np.argsort(distances.sum(axis=1), kind="stable").tolist():
        if (distances[candidate, pivots] > 2 * similarity.radius).all():
            pivots.append(candidate)
    return pivots
