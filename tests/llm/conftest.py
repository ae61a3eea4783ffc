"""Fixtures for sample, edge-case and empty corpora of documents and pages."""

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, write_corpus

settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    max_examples=200,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    long_text = generate_text(1, 30_000)
    short_text = generate_text(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text + " more",
        short_text,
        short_text,
        short_text.upper(),
        "x" * 20_000,
        "ha " * 9000,
    ]
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), texts)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["small_sample", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
