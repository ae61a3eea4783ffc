"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from base64 import b64decode
from hashlib import sha256
from random import Random
from sys import maxunicode

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from tiktoken import Encoding

from starloom.errors import ConfigurationError
from starloom.llm.byte_bpe import (
    PRE_TOKEN_PATTERN,
    ByteBpeCodec,
    decode,
    encode,
    round_trip,
)
from starloom.llm.queries import BYTE_RANKS, byte_pair_round_trip
from starloom.llm.support.files import tokenizer_file
from tests.llm.texts import (
    make_documents_with_ids,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support.rows import assert_rows

BYTE_STRINGS = st.text("aeht=- 0é", max_size=30).map(str.encode)


def build_reference_encoding(name):
    entries = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return Encoding(
        name,
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module", params=[BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    return ByteBpeCodec(tokenizer_file(request.param)), build_reference_encoding(
        request.param
    )


def assert_round_trip(encoders, text):
    codec, reference = encoders
    ids = np.frombuffer(codec.encode_text(text), np.int32)
    assert ids.tolist() == reference.encode_ordinary(text)
    assert codec.decode(ids) == text.encode()


@given(st.text() | st.text(" \n\t\x1c\x85\u00a0'stlre1a="))
def test_token_ids_match_tiktoken_and_round_trip(encoders, text):
    assert_round_trip(encoders, text)


def test_pre_tokenization_matches_tiktoken_for_all_letters_and_digits(encoders):
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(maxunicode + 1)))
    )
    assert_round_trip(encoders, " ".join(f"{character}'s" for character in characters))


@given(BYTE_STRINGS, BYTE_STRINGS, BYTE_STRINGS)
def test_join_is_associative_and_matches_direct_merge(encoders, first, second, third):
    codec, _ = encoders
    a, b, c = map(codec.merge, (first, second, third))
    assert (
        codec.join(codec.join(a, b), c)
        == codec.join(a, codec.join(b, c))
        == codec.merge(first + second + third)
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "=", " ", "0", "ab", "etaoin", "汉字", "a \n", "' s\u00a0\t"]
)
def test_long_runs_encode_correctly_across_chunk_boundaries(encoders, alphabet):
    assert_round_trip(encoders, " " + "".join(Random(3).choices(alphabet, k=20_001)))


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ConfigurationError, match="every single byte"):
        ByteBpeCodec(tmp_path / "ranks")


def test_round_trip_handles_nulls_duplicates_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, [(1, "é"), (1, "é"), (None, None)])
    )
    ranks_path = tokenizer_file(BYTE_RANKS)
    expected = [(1, "é", "row"), (1, "é", "row"), (None, "", "row")]
    for result in (
        decode(encode(docs, ranks_path), ranks_path),
        round_trip(docs, ranks_path),
    ):
        assert_rows(result, expected, "doc_id", "string(decoded)", "row")


def test_query_digests_match_tiktoken_ids(spark, corpus):
    reference = build_reference_encoding(BYTE_RANKS)
    expected = []
    for doc_id, text in enumerate(text or "" for text in read_document_texts(corpus)):
        ids = reference.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(byte_pair_round_trip(spark, corpus), expected)
