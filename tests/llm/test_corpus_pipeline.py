"""Tests for the document-to-sequence pipeline. The spam text and email address are synthetic."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from starloom.llm.queries import WORD_TOKENIZER
from starloom.llm.support.files import tokenizer_file
from tests.llm.texts import (
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.rows import assert_rows


def test_output_sequences_reflect_every_stage(spark, tmp_path):
    clean, duplicate, near_duplicate, pii_prefix = (
        generate_text(seed, 100) for seed in range(4)
    )
    texts = [
        clean,
        "spam " * 100,
        None,
        duplicate.title(),
        duplicate.title(),
        near_duplicate,
        f"{near_duplicate} too",
    ]
    texts.append(f"{pii_prefix} a@b.example")
    expected_texts = {
        0: clean,
        4: duplicate.title(),
        5: near_duplicate,
        7: f"{pii_prefix} [EMAIL]",
    }
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    expected = [
        (doc_id, crc32(np.array([*tokenizer.encode(text).ids, 0], "<u4")))
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(
        run(spark, write_corpus(tmp_path, texts)), expected, "doc_id", "ids_crc32"
    )


def test_empty_corpus_produces_no_pieces(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "doc_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("exact_dedup", [2, 3, 4]),
        ("jaccard_join", [1, 2, 3, 3, 4, None]),
        ("pii", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, doc_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 30)),
        (3, generate_text(1, 30)),
        (4, generate_text(2, 100_000)),
        (None, generate_text(1, 30)),
    ]
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows).withColumn(
            "n_chars", F.lit(None).cast("long")
        )
    )
    result = dict(STAGES)[name](spark, docs, "")
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert_rows(result, zip(doc_ids), "doc_id")
