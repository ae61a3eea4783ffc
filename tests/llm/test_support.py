"""Tests for the array, word splitting, batching, caching and file helpers."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.errors import ConfigurationError
from starloom.llm.support import files
from starloom.llm.support.arrays import lengths_to_bounds, from_varints, to_varints
from starloom.llm.support.tasks import BatchMemoCache, MemoCache, rebatch
from starloom.llm.support.words import split_words
from tests.llm.texts import words_of


@given(st.lists(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300))))
def test_varints_round_trip(lists):
    values = np.int64([value for values in lists for value in values])
    bounds = lengths_to_bounds(np.int64([*map(len, lists)]))
    decoded_values, decoded_bounds = from_varints(to_varints(values, bounds))
    assert (decoded_values.tolist(), decoded_bounds.tolist()) == (
        values.tolist(),
        bounds.tolist(),
    )


@given(st.lists(st.text(" \t\n\x0b\x1c\u00a0aé😀"), min_size=1))
def test_split_words_respects_text_boundaries(texts):
    words = split_words(pa.array(texts)[1:])
    actual = words.distinct.take(words.indices).cast(pa.string()).to_pylist()
    assert [actual[start:stop] for start, stop in pairwise(words.bounds)] == [
        words_of(text) for text in texts[1:]
    ]


def test_rebatch_splits_and_merges_by_size_preserving_order():
    batches = [
        pa.record_batch({"text": ["x" * size for size in sizes]})
        for sizes in ([3, 3], [3, 50, 0, 9], [1])
    ]
    rebatched_sizes = [
        [len(text.as_py()) for text in batch["text"]]
        for batch in rebatch(batches, "text", limit=10)
    ]
    assert rebatched_sizes == [[3, 3, 3], [50], [0, 9], [1]]


def test_memo_cache_stays_within_budget():
    cache = MemoCache(str.upper, budget=10_000)
    assert [cache[f"word{i}"] for i in range(1000)] == [f"WORD{i}" for i in range(1000)]
    assert len(cache) < 100


def test_batch_memo_cache_computes_only_missing_keys_and_handles_eviction():
    miss_counts = []

    def uppercase_keys(keys):
        miss_counts.append(len(keys))
        return pc.ascii_upper(keys)

    cache = BatchMemoCache(uppercase_keys, budget=2000)
    for start in [0, 0, 25, *range(0, 1000, 40)]:
        keys = [f"word{i}" for i in range(start + 50, start, -1)]
        assert cache[pa.array(keys)].to_pylist() == [key.upper() for key in keys]
    assert miss_counts[:3] == [50, 0, 25]
    assert len(cache[pa.array([], pa.string())]) == 0


def test_failed_write_does_not_publish_partial_file(tmp_path):
    uri = (tmp_path / "a file").as_uri()
    with pytest.raises(OSError, match="lost"), files.create_file(uri) as file:
        file.write(b"half")
        raise OSError("the task was lost")
    assert not files.exists(uri)
    for _ in range(2):
        with files.create_file(uri) as file:
            file.write(b"whole")
    assert files.map_file(uri).to_pybytes() == b"whole"


def test_unset_tokenizer_folder_error_names_env_variable(monkeypatch):
    monkeypatch.delenv(files.TOKENIZER_FOLDER_VARIABLE)
    with pytest.raises(ConfigurationError, match=files.TOKENIZER_FOLDER_VARIABLE):
        files.tokenizer_file("any.model")
