"""Tests for splitting documents into pieces and packing them into sequences."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.errors import ConfigurationError
from starloom.llm.packing.best_two_fit import best_two_fit
from starloom.llm.packing.pieces import WordEncoder, split_into_pieces
from starloom.llm.packing.sequences import assemble_sequences, pack
from starloom.llm.queries import WORD_TOKENIZER, packed_pieces
from starloom.llm.support.files import tokenizer_file
from tests.llm.texts import (
    make_documents_with_ids,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support.rows import make_df


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_file(WORD_TOKENIZER))


def get_planned_bins(lengths, capacity):
    plan = best_two_fit(Counter(lengths), capacity)
    return [sorted(pieces.elements()) for pieces, n_bins in plan for _ in range(n_bins)]


def pack_bins_naively(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(remaining.pop(remaining.index(length)))
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= capacity - sum(packed[:-1])
        ]
        if len(packed) > 1 and swap_candidates:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                [*(Counter(remaining) - Counter(pair)).elements(), packed.pop()],
                reverse=True,
            )
            packed += pair
        yield sorted(packed)


def get_sequence_lengths(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert [piece.offset for piece in pieces] == [
            0,
            *accumulate(piece.length for piece in pieces[:-1]),
        ]
    return [sum(piece.length for piece in pieces) for pieces in sequences.values()]


def test_swap_uses_fewer_bins_than_greedy_packing():
    assert get_planned_bins([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@given(
    st.lists(st.integers(1, 30), max_size=60)
    | st.lists(st.integers(6, 12), max_size=60)
)
def test_plan_matches_naive_bin_packing(lengths):
    assert get_planned_bins(lengths, 30) == list(pack_bins_naively(lengths, 30))


def test_plan_stays_small_for_trillions_of_pieces():
    histogram = {length: 10**13 // length**2 + 7 for length in range(1, 513)}
    plan = list(best_two_fit(histogram, 512))
    assert len(plan) < 3 * 512
    assert sum(pieces.total() * n_bins for pieces, n_bins in plan) == sum(
        histogram.values()
    )


@given(st.text() | st.text(" \n\x0b\x1c\u00a0\u0301'sΣAe1<|>"))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ConfigurationError, match="white space"):
        WordEncoder(tokenizer_file("byte_bpe_50k.json"))


def test_sequences_include_token_ids_of_null_and_duplicate_rows(spark, library):
    docs = with_conflicting_columns(
        make_documents_with_ids(
            spark, [(1, "a b"), (1, "a b"), (None, None), (2, "a b a b")]
        )
    )
    packed_df = pack(
        split_into_pieces(docs, tokenizer_file(WORD_TOKENIZER), capacity=4, end_id=7),
        capacity=4,
    )
    a, b = library.encode("a b").ids
    sequences = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    ]
    assert sorted(sequences) == [[a, b, 7, 7], [a, b, 7, 7], [a, b, a, b]]


def test_packs_all_pieces_when_many_have_equal_length(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 4, 3) AS length", "'x' AS lane"
    )
    rows = pack(pieces_df, capacity=10).collect()
    assert get_sequence_lengths(rows) == [10] * 2000
    assert {row.lane for row in rows} == {"x"}


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(
            make_df(spark, "doc_id int, piece int, length int", [(1, 0, length)]),
            capacity=10,
        )


def test_query_packs_reference_token_ids_efficiently(spark, corpus, library):
    expected = []
    for doc_id, text in enumerate(read_document_texts(corpus)):
        ids = np.array(
            [*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, index, index * 2048, len(piece), crc32(piece))
            for index, piece in pieces
        ]
    rows = packed_pieces(spark, corpus).collect()
    lengths = get_sequence_lengths(rows)
    assert sorted(row[:5] for row in rows) == expected
    assert max(lengths, default=0) <= 2048
    assert len(lengths) <= sum(lengths) / 2048 * 1.01 + 1
