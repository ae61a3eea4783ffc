"""Exact Jaccard similarity join over regions of any size.

Regions are recursively partitioned into Voronoi cells, as described in `voronoi`. While a region is too large for
one task, Spark processes one level at a time, with each task partitioning a slice around the same pivots. The
remaining regions are split into tiles of bounded size and the recursion continues within each task, so no match
is missed.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.jaccard import voronoi
from starloom.llm.jaccard.shingles import Similarity
from starloom.llm.jaccard.voronoi import (
    OWNER_SAMPLE_SIZE,
    VoronoiDiagram,
    Region,
    ShingleSets,
    Split,
    build_region,
)
from starloom.llm.support.tables import repartition_and_group, store
from starloom.operators.frames import union_all
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.storage.scratch import drop_materialized

# Shingle budget per task, applied separately to owners and visitors. Each member also adds a fixed overhead.
SLICE_WEIGHT = 500_000
_MEMBER_WEIGHT = 500

_MAX_DEPTH = 4

_ROUTED_SCHEMA = "region string, doc_id long, shingles binary, is_owner boolean, is_visitor boolean, peer long"
_ROLE_SLICE_COLUMNS = {"is_owner": "owner_slices", "is_visitor": "visitor_slices"}


class _JoinSpec(NamedTuple):
    """A join's output `schema` and its callbacks for processing tiles, splitting regions and handling resolved parts."""

    similarity: Similarity
    schema: str
    from_tile: Callable[[pa.Table, Similarity], pa.Table]
    split: Callable[[VoronoiDiagram], Split]
    from_settled: Callable[[DataFrame], DataFrame]


def join_regions(
    members: DataFrame, similarity: Similarity, slice_weight: int = SLICE_WEIGHT
) -> DataFrame:
    """Return materialized edges (`a`, `b`) connecting the matches among rows of `region`, `doc_id` and `shingles`."""
    goal = _JoinSpec(
        similarity,
        "a long, b long",
        voronoi.join_tile,
        voronoi.split_to_connect,
        _get_resolved_pairs,
    )
    return _run_join(members, goal, slice_weight)


def count_links_in_regions(
    members: DataFrame, similarity: Similarity, slice_weight: int = SLICE_WEIGHT
) -> DataFrame:
    """Return each `doc_id` that has matches in its `region`, with the match count as `n_links`. Ids must be unique."""
    goal = _JoinSpec(
        similarity,
        "doc_id long, links long",
        voronoi.count_tile,
        voronoi.split_to_count,
        _count_resolved_links,
    )
    return (
        _run_join(members, goal, slice_weight)
        .groupBy("doc_id")
        .agg(F.sum("links").alias("n_links"))
    )


def _get_resolved_pairs(settled: DataFrame) -> DataFrame:
    return settled.selectExpr("doc_id AS a", "peer AS b")


def _count_resolved_links(settled: DataFrame) -> DataFrame:
    visitor_counts = (
        settled.filter("is_visitor").groupBy("peer").agg(F.count("*").alias("visitors"))
    )
    owners = lookup_join(settled.filter("is_owner"), visitor_counts, ["peer"])
    return owners.selectExpr("doc_id", "visitors - int(is_visitor) AS links").filter(
        "links > 0"
    )


def _run_join(members: DataFrame, goal: _JoinSpec, slice_weight: int) -> DataFrame:
    with_roles = members.withColumns(
        {
            "region": F.col("region").cast("string"),
            **dict.fromkeys(_ROLE_SLICE_COLUMNS, F.lit(True)),
        }
    )
    current_level, results = store(with_roles), []
    for depth in range(_MAX_DEPTH + 1):
        members = current_level.filter("region IS NOT NULL").drop("peer")
        slice_counts = store(_count_slices(members, slice_weight))
        # A region with few owners or few visitors already joins in linear time, so it needs no split.
        is_large = (F.least(*_ROLE_SLICE_COLUMNS.values()) > 1) & F.lit(
            depth < _MAX_DEPTH
        )
        n_regions, n_large = slice_counts.agg(
            F.count("*"), F.count_if(is_large)
        ).first()
        with_counts = lookup_join(
            members, broadcast_if_small(slice_counts, n_regions), ["region"]
        )
        results.append(store(_join_tiles(with_counts.filter(~is_large), goal)))
        cells = _split(with_counts.filter(is_large), goal) if n_large else None
        drop_materialized(current_level, slice_counts)
        if cells is None:
            break
        results.append(store(goal.from_settled(cells.filter("region IS NULL"))))
        current_level = cells
    return union_all(results)


def _count_slices(members: DataFrame, slice_weight: int) -> DataFrame:
    """Count the owner and visitor slices of each region, dropping regions with no candidate pairs."""
    weight = F.octet_length("shingles") / 8 + _MEMBER_WEIGHT
    slice_aggs = (
        F.ceil(F.sum(F.when(F.col(role), weight)) / slice_weight).alias(name)
        for role, name in _ROLE_SLICE_COLUMNS.items()
    )
    regions = members.groupBy("region").agg(F.count("*").alias("members"), *slice_aggs)
    return regions.filter(
        "members > 1 AND owner_slices > 0 AND visitor_slices > 0"
    ).drop("members")


def _slice_id(slice_count_column: str) -> Column:
    return F.pmod(F.xxhash64("region", "doc_id"), slice_count_column)


def _join_tiles(members: DataFrame, goal: _JoinSpec) -> DataFrame:
    """Join each region tile by tile, where tile (i, j) holds owner slice i and visitor slice j."""
    row = _slice_id("owner_slices")
    column = _slice_id("visitor_slices")
    width = F.col("visitor_slices")
    owner_tiles = F.sequence(row * width, (row + 1) * width - 1)
    visitor_tiles = F.sequence(column, F.col("owner_slices") * width - 1, width)
    tiles = F.array_union(
        F.when(F.col("is_owner"), owner_tiles).otherwise(F.array()),
        F.when(F.col("is_visitor"), visitor_tiles).otherwise(F.array()),
    )
    tiled = members.withColumn("tile", F.explode(tiles)).select(
        "region",
        "tile",
        "doc_id",
        "shingles",
        (F.col("is_owner") & (F.expr("tile DIV visitor_slices") == row)).alias(
            "is_owner"
        ),
        (F.col("is_visitor") & (F.col("tile") % width == column)).alias("is_visitor"),
    )
    by_tile = repartition_and_group(tiled, "region", "tile")
    return by_tile.applyInArrow(
        lambda tile: goal.from_tile(tile, goal.similarity), goal.schema
    )


def _split(members: DataFrame, goal: _JoinSpec) -> DataFrame:
    """Partition regions into cells and materialize the members. Resolved rows have a `peer` and a null `region`."""
    members = members.withColumn("slices", F.greatest(*_ROLE_SLICE_COLUMNS.values()))
    sample_hash = F.xxhash64("doc_id", "region")
    candidates = (
        members.filter("is_owner")
        .groupBy(
            "region",
            "slices",
            "owner_slices",
            F.pmod(sample_hash, F.lit(OWNER_SAMPLE_SIZE)),
        )
        .agg(F.min_by(F.struct("doc_id", "shingles"), sample_hash).alias("drawn"))
        .selectExpr(
            "region",
            "explode(sequence(0, slices - 1)) AS slice",
            "owner_slices",
            "drawn.*",
        )
    )
    candidates = store(candidates)
    sliced = members.select(
        "region",
        _slice_id("slices").alias("slice"),
        "doc_id",
        "shingles",
        *_ROLE_SLICE_COLUMNS,
    )
    cogrouped = repartition_and_group(sliced, "region", "slice").cogroup(
        repartition_and_group(candidates, "region", "slice")
    )
    cells = store(
        cogrouped.applyInArrow(
            lambda slice_rows, sample: _route_to_cells(slice_rows, sample, goal),
            _ROUTED_SCHEMA,
        )
    )
    drop_materialized(candidates)
    return cells


def _route_to_cells(
    slice_rows: pa.Table, sample: pa.Table, goal: _JoinSpec
) -> pa.Table:
    """Assign the members of one region slice to Voronoi cells and resolved parts."""
    sample = sample.sort_by("doc_id")
    rows = pa.concat_tables(
        (table.select(["doc_id", "shingles"]) for table in (slice_rows, sample)),
        promote_options="default",
    )
    sets = ShingleSets(rows["shingles"])
    max_pivots = sample["owner_slices"][0].as_py()
    diagram = VoronoiDiagram(
        sets,
        build_region(slice_rows),
        np.arange(len(slice_rows), len(rows)),
        goal.similarity,
        max_pivots,
    )
    resolved, cells = goal.split(diagram)

    def to_table(
        subregion: Region, column_names: list[str], **labels: str | pa.Scalar
    ) -> pa.Table:
        members = np.union1d(*subregion)
        columns = {name: rows[name].take(members) for name in column_names}
        columns |= {
            role: np.isin(members, indices)
            for role, indices in zip(_ROLE_SLICE_COLUMNS, subregion, strict=True)
        }
        return pa.table(
            columns
            | {name: pa.repeat(label, len(members)) for name, label in labels.items()}
        )

    parent = sample["region"][0]
    routed = [
        to_table(region, ["doc_id"], peer=sample["doc_id"][row])
        for row, region in resolved.items()
    ]
    routed += [
        to_table(cell, ["doc_id", "shingles"], region=f"{parent}/{cell_id}")
        for cell_id, cell in enumerate(cells)
    ]
    return pa.concat_tables(routed, promote_options="default")
