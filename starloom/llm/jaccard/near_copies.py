"""Near-duplicate detection: connected components of the exact Jaccard join, and per-document match counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.jaccard.first_regions import assign_initial_regions
from starloom.llm.jaccard.metric_join import (
    SLICE_WEIGHT,
    count_links_in_regions,
    join_regions,
)
from starloom.llm.jaccard.shingles import Similarity
from starloom.llm.support.arrays import to_binary
from starloom.llm.support.columns import null_to_empty
from starloom.llm.support.tasks import make_batch_udf
from starloom.operators.components import connected_components
from starloom.operators.frames import filter_not_null
from starloom.operators.joins import broadcast_if_small


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows that share
    an id count as one document, which can match on any of its texts. A row with a null id matches nothing and
    has a null component. `slice_weight` controls task size and does not affect the result.
    """

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(similarity.shingle_sets(texts)[1]))

    count_udf = make_batch_udf(docs.sparkSession, count_shingles, "long")
    counts = docs.select("doc_id", count_udf(null_to_empty("text")).alias("n_shingles"))
    joined = counts.join(
        _find_non_root_nodes(docs, similarity, slice_weight),
        F.col("doc_id") == F.col("node"),
        "left",
    )
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep only the document with the smallest id in each `find_near_duplicates` component. Rows are unchanged."""
    duplicates = _find_non_root_nodes(docs, similarity, SLICE_WEIGHT)
    return docs.join(duplicates, docs["doc_id"] == duplicates["node"], "left_anti")


def count_links(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `component_id` and `n_links`, the number of other documents it matches.

    Runs a second join within each `find_near_duplicates` component. Exact duplicates, and near duplicates within
    half the distance threshold, are counted without enumerating pairs. Less similar documents are compared in
    tiles of bounded size, which takes time quadratic in the component size.

    Rows with no words or a null id have no matches, and empty input gives empty output. Rows that share an id
    count as one document, and all get the match count of their lexicographically greatest text.
    """
    duplicates = _find_non_root_nodes(docs, similarity, slice_weight)
    roots = duplicates.selectExpr("root AS node", "root").distinct()
    components = broadcast_if_small(
        duplicates.union(roots).toDF("doc_id", "region"), 2 * duplicates.count()
    )
    grouped = (
        _select_valid_texts(docs)
        .join(components, "doc_id")
        .groupBy("doc_id", "region")
        .agg(F.max("text").alias("text"))
    )
    members = grouped.select("region", "doc_id", _shingles_column(docs, similarity))
    counts = count_links_in_regions(members, similarity, slice_weight)
    joined = (
        docs.select("doc_id")
        .join(components, "doc_id", "left")
        .join(counts, "doc_id", "left")
    )
    return joined.selectExpr(
        "doc_id",
        "coalesce(region, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _select_valid_texts(docs: DataFrame) -> DataFrame:
    return filter_not_null(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), "text"
    )


def _shingles_column(docs: DataFrame, similarity: Similarity) -> Column:
    shingles_udf = make_batch_udf(
        docs.sparkSession,
        lambda batch: to_binary(*similarity.shingle_sets(batch)),
        "binary",
    )
    return shingles_udf("text").alias("shingles")


def _find_non_root_nodes(
    docs: DataFrame, similarity: Similarity, slice_weight: int
) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its connected component."""
    texts = _select_valid_texts(docs)
    memberships = assign_initial_regions(texts, similarity)
    regions = memberships.groupBy("doc_id").agg(
        F.collect_list("region").alias("regions")
    )
    members = (
        texts.join(broadcast_if_small(regions, memberships.count()), "doc_id")
        .select("doc_id", "regions", _shingles_column(docs, similarity))
        .select(F.explode("regions").alias("region"), "doc_id", "shingles")
    )
    duplicates = connected_components(join_regions(members, similarity, slice_weight))
    return broadcast_if_small(duplicates, duplicates.count())
