"""Tests for the quality filtering rules. The low-quality texts are synthetic."""

import re
from collections import Counter
from random import Random

from starloom.llm.quality import Rule, assess_quality, drop_low_quality
from starloom.llm.queries import quality_verdicts
from tests.llm.texts import (
    make_documents,
    make_documents_with_ids,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
    words_of,
)
from tests.support.plans import explain_plan
from tests.support.rows import assert_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_random_texts(spark):
    rng = Random(2)
    parts = ["a ", "a ", "a ", "b\n", "A ", "é#\t", "\n", " \n", "\r\n", "😀\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(800)]
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows(assess_quality(make_documents(spark, texts)), expected, *COUNT_COLUMNS)


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 10) for seed in range(8)]
    cases = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["n_words"],
        f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}": [],
        f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}": [
            "repeat_word_ratio"
        ],
        " ".join("abcdefghijkl"): ["mean_word_length"],
        generate_text(1, 20).replace(" ", "# "): ["symbol_ratio"],
        generate_text(1, 60).upper(): ["capital_ratio"],
        re.sub(" (the|of|and) ", " ", generate_text(1, 80)): ["stop_word_ratio"],
        "\nMenu\nHome\n".join(lines): ["dup_line_ratio"],
        "\n".join(f"- {line}" for line in lines): ["bullet_line_ratio"],
        "... \n".join(lines): ["ellipsis_line_ratio"],
    }
    rows = assess_quality(make_documents(spark, cases)).collect()
    assert [(row.failed_rules, row.kept) for row in rows] == [
        (failed, not failed) for failed in cases.values()
    ]


def test_supports_custom_rules_and_stop_words(spark):
    docs = make_documents(spark, ["ja nej", "the end"])
    assert_rows(
        drop_low_quality(docs, [Rule("stop_word_ratio", low=0.5)], {"ja"}),
        [(0, "ja nej")],
    )


def test_filtering_preserves_duplicate_rows_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_with_ids(
            spark,
            [(1, generate_text(1, 20))] * 2
            + [(None, generate_text(2, 20)), (2, None), (3, "")],
        )
    )
    assert drop_low_quality(docs).columns == docs.columns
    assert_rows(
        drop_low_quality(docs),
        [(1, "kept"), (1, "kept"), (None, "kept")],
        "doc_id",
        "kept",
    )
    assert_rows(
        assess_quality(docs), [(20, True)] * 3 + [(0, False)] * 2, "n_words", "kept"
    )


def test_filtering_on_kept_column_tokenizes_each_text_once(spark, small_sample):
    plan = explain_plan(quality_verdicts(spark, small_sample).filter("kept"), "simple")
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_filter_decisions_agree_with_labels(spark, sample):
    labelled_df = quality_verdicts(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    decisions_df = labelled_df.filter("n_words >= 10").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(decisions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.97
    assert pass_rates[0] < 0.01


def test_query_matches_reference_counts_without_python_udf_or_shuffle(spark, corpus):
    result = quality_verdicts(spark, corpus)
    counts = map(plain_counts, read_document_texts(corpus))
    assert not re.search("Python|Exchange", explain_plan(result, "simple"))
    expected = [
        (doc_id, *c, c[0] < 10 or 100 * c[4] > 20 * c[0], False)
        for doc_id, c in enumerate(counts)
    ]
    assert_rows(result, expected, *COUNT_COLUMNS, "base_failed", "base_failed AND kept")
