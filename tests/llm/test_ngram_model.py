"""Tests for the n-gram language model, using a dictionary-based reference implementation."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.ngram_model import model
from starloom.llm.ngram_model.shards import Model
from starloom.llm.ngram_model.smoothing import QUANTUM, Priors, Smoothing
from starloom.llm.queries import language_model_scores
from tests.llm.texts import (
    make_documents,
    lower_ascii,
    make_documents_with_ids,
    read_document_texts,
    with_conflicting_columns,
    words_of,
)
from tests.support.rows import assert_rows, collect_rows
from tests.support.work import work_done

END_TOKEN = ""


def trigrams(text):
    tokens = [END_TOKEN, END_TOKEN, *words_of(lower_ascii(text)), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


class ReferenceTrigramModel:
    def __init__(self, texts, priors=Priors()):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter(
            ngram[start:2] for ngram in ngrams for start in range(3)
        )
        self.vocabulary = {ngram[2] for ngram in ngrams}
        self.priors = priors

    def unigram(self, w):
        return (self.counts[w,] + 1) / (self.contexts[()] + len(self.vocabulary) + 1)

    def trigram(self, u, v, w):
        a = self.priors.bigram * max(self.contexts[v,], 1) ** self.priors.growth
        b = self.priors.trigram
        bigram_prob = (self.counts[v, w] + a * self.unigram(w)) / (
            self.contexts[v,] + a
        )
        return (self.counts[u, v, w] + b * bigram_prob) / (self.contexts[u, v] + b)

    def expected(self, text):
        ngrams = trigrams(text)
        return (
            len(ngrams),
            sum(w in self.vocabulary for _, _, w in ngrams),
            self.contexts[()],
            pytest.approx(sum(log10(self.unigram(w)) for _, _, w in ngrams), rel=1e-10),
            pytest.approx(
                sum(log10(self.trigram(*ngram)) for ngram in ngrams),
                abs=QUANTUM * len(ngrams),
            ),
        )


def generate_markov_text(rng):
    """Generate text from a second-order Markov chain, where each word depends on the previous two."""
    states = [rng.randrange(9), rng.randrange(9)]
    for _ in range(rng.randrange(20, 40)):
        states.append((states[-1] + 2 * states[-2] + rng.randrange(2)) % 9)
    return " ".join(f"W{state}" for state in states)


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    rng = Random(6)
    model_dir = tmp_path_factory.mktemp("a model")
    priors = Priors(2, 0.5, 3)
    texts = [None, "", "rare", "rare", *(generate_markov_text(rng) for _ in range(200))]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(model, "TOKENS_PER_SHARD", 100)
        model.train(
            with_conflicting_columns(
                make_documents_with_ids(spark, [(1, text) for text in texts])
            ),
            str(model_dir),
            priors,
        )
    return model_dir, ReferenceTrigramModel(texts, priors)


def test_reference_probabilities_sum_to_one_in_each_context(trained):
    _, reference = trained
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "w1"),
        ("w1", "w2"),
        ("rare", "w2"),
        ("new", "new"),
    ]:
        assert sum(
            reference.trigram(*context, w) for w in [*reference.vocabulary, "new"]
        ) == pytest.approx(1)


def test_saved_sharded_model_matches_reference_scores_on_new_rows(spark, trained):
    model_dir, reference = trained
    texts = [
        None,
        "",
        "rare",
        "never seen W1 before",
        " ".join(f"w{i} new w{i} rare" for i in range(9)),
    ]
    rows = [
        *enumerate([*texts, generate_markov_text(Random(7))]),
        (2, "rare"),
        (None, "w1"),
    ]
    scored_rows = model.score(
        make_documents_with_ids(spark, rows), str(model_dir)
    ).collect()
    assert len(list(model_dir.glob("*.trie"))) > 20
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        actual = (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.unigram_score,
            row.score,
        )
        assert actual == reference.expected(dict(rows)[row.doc_id])


def test_held_out_texts_score_higher_than_shuffled_texts(spark, trained):
    rng = Random(8)
    texts = [generate_markov_text(rng) for _ in range(20)]
    shuffled_texts = [
        " ".join(rng.sample(text.split(), len(text.split()))) for text in texts
    ]
    scores = [
        row.score
        for row in sorted(
            model.score(
                make_documents(spark, texts + shuffled_texts), str(trained[0])
            ).collect()
        )
    ]
    assert all(
        original > shuffled
        for original, shuffled in zip(scores[:20], scores[20:], strict=True)
    )


def test_empty_training_set_produces_zero_scores(spark, tmp_path):
    scored_df = model.train_and_score(
        make_documents(spark, [None, "a b c"]), F.lit(False), str(tmp_path)
    )
    assert_rows(
        scored_df, [(0, False, 1, 0, 0, 0.0, 0.0), (1, False, 4, 0, 0, 0.0, 0.0)]
    )


def test_train_and_score_matches_shards_and_scores_of_separate_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(model, "TOKENS_PER_SHARD", 300)
    rng = Random(9)
    combined_dir = tmp_path / "together"
    separate_dir = tmp_path / "apart"
    texts = [
        None,
        None,
        "",
        "",
        *(generate_markov_text(rng) + " ha" * 30 for _ in range(90)),
    ]
    docs = make_documents_with_ids(
        spark,
        [
            *enumerate(texts),
            (4, texts[4]),
            (4, "other"),
            (None, texts[5]),
            (None, None),
        ],
    )
    is_train = F.expr("doc_id % 3 > 0")
    scored_df = model.train_and_score(
        docs.repartition(3, "doc_id"), is_train, str(combined_dir)
    )
    model.train(docs.filter(is_train), str(separate_dir))
    assert_rows(
        scored_df.drop("learned"), collect_rows(model.score(docs, str(separate_dir)))
    )
    shards = [
        {path.name: path.read_bytes() for path in model_dir.glob("*.trie")}
        for model_dir in (combined_dir, separate_dir)
    ]
    assert len(shards[0]) > 10 and shards[0] == shards[1]


def test_scoring_training_texts_adds_little_shuffle_overhead(spark, tmp_path):
    rng = Random(10)
    words = [f"w{i}" for i in range(300)]
    docs = make_documents(
        spark, [" ".join(rng.choices(words, k=5000)) for _ in range(20)]
    )
    with work_done(spark) as train_metrics:
        model.train(docs, str(tmp_path / "alone"))
    with work_done(spark) as combined_metrics:
        model.train_and_score(docs, F.lit(True), str(tmp_path / "scored")).collect()
    assert (
        0 < combined_metrics["bytes_shuffled"] < 1.2 * train_metrics["bytes_shuffled"]
    )


def test_frequent_bigram_is_excluded_from_early_shard_lookups():
    tokens = np.append(
        np.random.default_rng(11).integers(2, 999, 20_000), np.ones(10_000, np.int64)
    )
    sharded_model = Model("unused", 20, Smoothing([], [], end_id=999, priors=Priors()))
    ngrams = sharded_model.smoothing.trigrams(tokens, np.array([0, len(tokens)]))
    is_early_lookup = sharded_model.asked_early(ngrams, np.arange(len(tokens)) >= 100)
    assert not is_early_lookup[:100].any() and not is_early_lookup[20_001:].any()
    assert is_early_lookup[100:20_000].mean() > 0.9


def test_train_does_not_overwrite_existing_model(spark, trained):
    with pytest.raises(FileExistsError):
        model.train(make_documents(spark, ["other"]), str(trained[0]))


def test_query_excludes_held_out_fold_from_training(spark, corpus):
    texts = read_document_texts(corpus)
    held_out = [crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))]
    reference = ReferenceTrigramModel(
        text
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
    )
    expected = [
        (doc_id, held_out[doc_id], *reference.expected(text))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(map(tuple, language_model_scores(spark, corpus).collect())) == expected
    )
