"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.jaccard import metric_join
from starloom.llm.jaccard.first_regions import (
    MIN_FREQUENT_COUNT,
    assign_initial_regions,
)
from starloom.llm.jaccard.near_copies import (
    count_links,
    drop_near_duplicates,
    find_near_duplicates,
)
from starloom.llm.jaccard.shingles import Similarity
from starloom.llm.jaccard.voronoi import count_tile, join_tile
from starloom.llm.queries import near_copy_groups
from starloom.llm.support.arrays import to_binary
from starloom.specification import get_specification
from tests.llm.texts import (
    make_documents,
    lower_ascii,
    make_documents_with_ids,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
    words_of,
)
from tests.support.rows import assert_rows
from tests.support.sql import assert_matches_sql


def shingle_sets(texts, similarity):
    width = similarity.width
    word_lists = [words_of(lower_ascii(text)) for text in texts]
    return [
        {
            tuple(w[start : start + width])
            for start in range(max(len(w) - width + 1, 1))
            if w
        }
        for w in word_lists
    ]


def brute_force_link_counts(texts, similarity=Similarity()):
    counts = [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets(texts, similarity)), 2):
        if (overlap := len(a & b)) and 100 * overlap >= similarity.percent * len(a | b):
            counts[i] += 1
            counts[j] += 1
    return list(enumerate(counts))


def brute_force_components(texts, similarity=Similarity()):
    sets = shingle_sets(texts, similarity)
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in range(len(texts))]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text(1, 300).split()
    texts = [
        " ".join(words[: n_shingles + 4]) for n_shingles in (160, 120, 90, 67, 50)
    ] + ["a B", "A\tb", "a b c", " ", ""]
    groups_df = find_near_duplicates(make_documents(spark, texts))
    assert_rows(
        groups_df, enumerate([0, 0, 0, 3, 4, 5, 5, 7, 8, 9]), "doc_id", "component_id"
    )


@pytest.mark.parametrize(
    ("similarity", "slice_weight"),
    [(Similarity(), 10**6), (Similarity(), 4000), (Similarity(2, 88), 6000)],
)
def test_clusters_near_threshold_match_brute_force_regardless_of_region_splits(
    spark, similarity, slice_weight
):
    rng = Random(9)
    shared_prefix = generate_text(99, 70)
    texts = [
        f"{shared_prefix} {generate_text(seed, 10 + 3 * seed)}" for seed in range(6)
    ]
    for _ in range(300):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(1, 4)))
    rng.shuffle(texts)
    expected = brute_force_components(texts, similarity)
    assert 20 < len({component for _, _, component in expected}) < 250
    assert_rows(
        find_near_duplicates(make_documents(spark, texts), similarity, slice_weight),
        expected,
    )


def test_small_vocabulary_sets_are_partitioned_around_multiple_pivots(spark):
    rng, similarity = Random(10), Similarity(1, 75)
    texts = [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(3, 9))) for _ in range(500)
    ]
    assert_rows(
        find_near_duplicates(make_documents(spark, texts), similarity, 3000),
        brute_force_components(texts, similarity),
    )


def test_links_are_counted_once_when_groups_are_split(spark):
    rng = Random(12)
    texts = [generate_text(1, 160), generate_text(2, 90)]
    for _ in range(240):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 2)))
    rng.shuffle(texts)
    counts_df = count_links(make_documents(spark, texts), slice_weight=30_000)
    assert_rows(counts_df, brute_force_link_counts(texts), "doc_id", "n_links")
    assert_rows(
        counts_df,
        [(doc_id, root) for doc_id, _, root in brute_force_components(texts)],
        "doc_id",
        "component_id",
    )


@given(st.integers(), st.integers(1, 200), st.integers(50, 95))
def test_recursive_tile_join_finds_all_links(seed, n_docs, percent):
    rng = Random(seed)
    similarity = Similarity(1, percent)
    starts = [rng.randrange(150) for _ in range(n_docs)]
    texts = [
        " ".join(map(str, range(start, start + rng.randint(5, 60)))) for start in starts
    ]
    roles = dict.fromkeys(["is_owner", "is_visitor"], [True] * n_docs)
    tile = pa.table(
        {
            "doc_id": range(n_docs),
            "shingles": to_binary(*similarity.shingle_sets(pa.array(texts))),
            **roles,
        }
    )
    expected = [
        {"a": doc_id, "b": root}
        for doc_id, _, root in brute_force_components(texts, similarity)
        if root != doc_id
    ]
    assert join_tile(tile, similarity).to_pylist() == expected
    expected_counts = [
        {"doc_id": doc_id, "links": links}
        for doc_id, links in brute_force_link_counts(texts, similarity)
        if links
    ]
    assert count_tile(tile, similarity).to_pylist() == expected_counts


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of rows passed to `_join_tiles` at each level of the join."""
    row_counts = []
    original_join_tiles = metric_join._join_tiles

    def join_tiles_spy(members, goal):
        row_counts.append(members.count())
        return original_join_tiles(members, goal)

    monkeypatch.setattr(metric_join, "_join_tiles", join_tiles_spy)
    return row_counts


def test_large_duplicate_group_avoids_pairwise_comparison(spark, tiled):
    rng, text = Random(11), generate_text(1, 200)
    docs = make_documents(
        spark, [apply_random_edits(rng, text, i % 2) for i in range(3000)]
    )
    assert_rows(
        find_near_duplicates(docs, slice_weight=20_000), [(0,)] * 3000, "component_id"
    )
    assert sum(tiled) < 3000
    assert_rows(
        count_links(docs, slice_weight=20_000),
        [(0, 2999)] * 3000,
        "component_id",
        "n_links",
    )
    assert sum(tiled) < 3000


def test_documents_sharing_only_boilerplate_are_not_assigned_regions(spark):
    docs = make_documents(
        spark,
        [
            f"{generate_text(0, 60)} {generate_text(seed, 40)}"
            for seed in range(1, 2 * MIN_FREQUENT_COUNT)
        ],
    )
    assert assign_initial_regions(docs, Similarity()).count() == 0


def test_handles_duplicate_ids_null_ids_and_extra_columns(spark):
    text_a, text_b = sorted([generate_text(1, 40), generate_text(2, 40)])
    rows = [
        (1, text_b),
        (1, text_b),
        (2, text_b),
        (2, text_a),
        (3, text_a),
        (None, text_b),
        (4, None),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    assert_rows(
        find_near_duplicates(docs), zip([1, 1, 1, 1, 1, None, 4]), "component_id"
    )
    assert_rows(
        count_links(docs),
        [*[(1, 1, 1), (2, 1, 1)] * 2, (3, 1, 0), (None, None, 0), (4, 4, 0)],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df,
        [(1, "node"), (1, "node"), (None, "node"), (4, "node")],
        "doc_id",
        "node",
    )


def test_link_counts_match_brute_force_on_full_corpus(spark, corpus):
    counts_df = count_links(spark.read.parquet(f"{corpus}/documents.parquet"))
    assert_rows(
        counts_df,
        brute_force_link_counts(read_document_texts(corpus)),
        "doc_id",
        "n_links",
    )


def test_query_matches_sql_specification(spark, corpus):
    assert_matches_sql(
        near_copy_groups(spark, corpus), corpus, get_specification(near_copy_groups)
    )
