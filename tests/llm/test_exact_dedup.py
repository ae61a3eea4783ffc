"""Tests for exact deduplication."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm import exact_dedup
from starloom.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from starloom.llm.queries import exact_copies
from starloom.specification import get_specification
from tests.llm.texts import (
    make_documents,
    make_documents_with_ids,
    with_conflicting_columns,
)
from tests.support.plans import explain_plan
from tests.support.rows import assert_rows
from tests.support.sql import assert_matches_sql


def test_lowercases_only_ascii_and_compares_full_text(spark):
    long_text = "word " * 100_000
    docs = make_documents(
        spark,
        [
            "Élan",
            "ÉLAN",
            "élan",
            "Élan ",
            None,
            "",
            long_text + "a",
            long_text + "b",
            long_text.upper() + "A",
        ],
    )
    assert_rows(
        find_duplicates(docs),
        enumerate([0, 0, 2, 3, 4, 4, 6, 7, 6]),
        "doc_id",
        "keep_id",
    )


def test_supports_custom_normaliser(spark):
    result = find_duplicates(make_documents(spark, [" a", "a ", "A"]), normalise=F.trim)
    assert_rows(
        result,
        [(0, sha256(b"a").hexdigest())] * 2 + [(2, sha256(b"A").hexdigest())],
        "keep_id",
        "text_sha256",
    )


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_skewed_groups_are_split_across_ranges_and_keep_one_row(
    spark, monkeypatch, keep, pick
):
    texts = [("Hot", "hot", "hotter", f"hot {i}")[i % 4] for i in range(4000)]
    stored_dfs, original_store = [], exact_dedup.store
    monkeypatch.setattr(
        exact_dedup, "store", lambda df: stored_dfs.append(df) or original_store(df)
    )
    groups = {}
    for doc_id, text in enumerate(texts):
        groups.setdefault(text.lower(), []).append(doc_id)
    expected = [
        (doc_id, pick(ids), len(ids), doc_id == pick(ids))
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_rows(
        find_duplicates(make_documents(spark, texts), keep),
        expected,
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
    )

    (runs_df,) = stored_dfs
    assert explain_plan(runs_df, "simple").count("Exchange") == 1
    assert max(count for _, count in runs_df.groupBy("range").count().collect()) < 800


def test_keeps_one_row_per_duplicate_group_with_all_columns(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b"), (1, None)]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df,
        [(1, "a", "kept"), (None, "b", "kept"), (1, None, "kept")],
        "doc_id",
        "text",
        "kept",
    )


def test_query_matches_sql_specification(spark, corpus):
    assert_matches_sql(
        exact_copies(spark, corpus), corpus, get_specification(exact_copies)
    )
