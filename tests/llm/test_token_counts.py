"""Tests for token counting, using SentencePiece as the reference implementation."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.queries import PIECE_MODEL, token_counts
from starloom.llm.support.files import tokenizer_file
from starloom.llm.token_counts import TokenCounter, count_tokens
from tests.llm.texts import (
    make_documents_with_ids,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(tokenizer_file(PIECE_MODEL)))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_file(PIECE_MODEL).read_bytes())


@given(st.lists(st.text() | st.text(" ▁\n\tthe<s>é"), min_size=1))
def test_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_whole_tokens_exclude_special_and_byte_fallback_pieces(counter):
    assert "▁the" in counter.whole_tokens
    assert not {"<s>", "<unk>", "<0x41>"} & set(counter.whole_tokens)


def test_merges_only_words_that_are_not_whole_tokens():
    counter = TokenCounter(tokenizer_file(PIECE_MODEL).read_bytes())
    counter.count(pa.array(["the house of the kalomine kalomine"]))
    assert list(counter._merged) == ["▁kalomine".encode()]


def test_count_tokens_handles_nulls_duplicates_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_with_ids(
            spark, [(1, "the house"), (1, "the house"), (None, None)]
        )
    )
    counts_df = count_tokens(docs, tokenizer_file(PIECE_MODEL))
    assert_rows(
        counts_df,
        [(1, 2, "row"), (1, 2, "row"), (None, 0, "row")],
        "doc_id",
        "n_tokens",
        "row",
    )


def test_query_counts_match_sentencepiece(spark, corpus, library):
    sizes = [
        (len((text or "").encode()), len(library.encode(text or "")))
        for text in read_document_texts(corpus)
    ]
    assert_rows(
        token_counts(spark, corpus),
        [(doc_id, *size, size[1] > 4096) for doc_id, size in enumerate(sizes)],
    )
