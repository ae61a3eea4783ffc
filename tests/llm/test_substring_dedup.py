"""Tests for line, paragraph and passage deduplication."""

import re
from random import Random

import pytest

from starloom.llm.queries import repeated_passages
from starloom.llm.substring_dedup import (
    PARAGRAPH_BREAK,
    DedupUnits,
    remove_duplicate_spans,
)
from starloom.session import session_settings
from tests.llm.texts import (
    make_documents,
    lower_ascii,
    make_documents_with_ids,
    generate_text,
    read_document_texts,
    with_conflicting_columns,
    words_of,
)
from tests.support.plans import NO_BROADCASTS
from tests.support.rows import assert_rows
from tests.support.work import work_done


def find_duplicate_line_spans(texts, min_words):
    """Yield the spans of previously seen lines in each text, excluding leading and trailing whitespace."""
    seen = set()
    for text in texts:
        spans = []
        for line in re.finditer(r"\S(?:[^\n]*\S)?", text or "", re.ASCII):
            words = tuple(words_of(lower_ascii(line[0])))
            if len(words) >= min_words and words in seen:
                spans.append(line.span())
            seen.add(words)
        yield spans


def find_duplicate_ngram_offsets(texts, width):
    """Yield the character offsets in each text covered by previously seen n-grams of `width` words."""
    seen = set()
    for text in texts:
        words, offsets = list(re.finditer(r"\S+", text, re.ASCII)), set()
        for i in range(len(words) - width + 1):
            ngram = tuple(word[0] for word in words[i : i + width])
            if ngram in seen:
                offsets.update(range(words[i].start(), words[i + width - 1].end()))
            seen.add(ngram)
        yield offsets


def without(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def parse_spans(spans_str):
    return [tuple(map(int, span.split(":"))) for span in spans_str.split(",") if span]


def test_removes_duplicate_lines_and_reports_original_offsets(spark):
    rng = Random(4)
    parts = ["a ", "A  ", "é\t", "😀 ", "\n", "\r\n"]
    texts = [None, "", *("".join(rng.choices(parts, k=30)) for _ in range(300))]
    rows = sorted(
        remove_duplicate_spans(
            make_documents(spark, texts), DedupUnits(min_words=3, passage_words=None)
        ).collect()
    )
    expected = list(find_duplicate_line_spans(texts, min_words=3))
    assert [row.removed for row in rows] == expected
    assert [row.clean_text for row in rows] == list(map(without, texts, expected))


def test_short_duplicates_are_removed_but_not_reported_as_passages(spark):
    line = generate_text(1, 20)
    texts = [
        f"{line}\nMenu",
        "own words\nmenu",
        f"MENU\n{line}",
        "a b\nc",
        "a b\nc",
        "a\nb c",
        "x\nx",
    ]
    rows = sorted(remove_duplicate_spans(make_documents(spark, texts)).collect())
    assert [row.clean_text for row in rows] == [
        texts[0],
        "own words\n",
        "\n",
        "a b\nc",
        "",
        "",
        "x\n",
    ]
    assert [row.short_removed for row in rows] == [
        [],
        [(10, 14)],
        [(0, 4)],
        [],
        [(0, 5)],
        [(0, 5)],
        [(2, 3)],
    ]
    assert [row.long_removed for row in rows] == [
        [],
        [],
        [(5, 5 + len(line))],
        [],
        [],
        [],
        [],
    ]
    assert [row.shared_units for row in rows] == [1, 0, 1, 0, 0, 0, 0]


def test_paragraph_matching_ignores_line_breaks(spark):
    docs = make_documents(
        spark, ["one two\nthree\n\nfour", "five\n \nOne\ntwo three\n\none two"]
    )
    deduped_df = remove_duplicate_spans(
        docs, DedupUnits(PARAGRAPH_BREAK, min_words=1, passage_words=None)
    )
    assert_rows(
        deduped_df.filter("doc_id = 1"), [("five\n \n\n\none two",)], "clean_text"
    )


def test_removes_embedded_passage_and_preserves_surrounding_text(spark):
    passages = [generate_text(seed, 50 + seed % 3 * 40) for seed in range(40)]
    texts = [
        f"{generate_text(1000 + n, n % 30)} x{n} {passages[n % 40]} y{n} {generate_text(2000 + n, n % 17)}"
        for n in range(120)
    ]
    for row in remove_duplicate_spans(make_documents(spark, texts)).collect():
        removed, passage = [
            row.text[start:end] for start, end in row.removed
        ], passages[row.doc_id % 40]
        assert row.shared_units > 0
        assert len(removed) == (row.doc_id >= 40)
        assert all(substring == passage for substring in removed)


def test_overlapping_excerpts_are_removed_up_to_their_boundaries(spark):
    rng = Random(7)
    source_words = words_of(generate_text(1, 2000))

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(35, 120)])

    texts = [" ".join(sample_excerpt() for _ in range(1 + n % 3)) for n in range(60)]
    rows = sorted(remove_duplicate_spans(make_documents(spark, texts)).collect())
    for row, required, allowed in zip(
        rows,
        find_duplicate_ngram_offsets(texts, 50),
        find_duplicate_ngram_offsets(texts, 41),
        strict=True,
    ):
        assert (
            required
            <= {offset for span in row.long_removed for offset in range(*span)}
            <= allowed
        )


def test_keeps_first_occurrence_within_a_document(spark):
    passage = generate_text(1, 41)
    texts = [
        f"{generate_text(2, 30)}\n{passage}\n{generate_text(3, 30)}\n{passage}",
        "ha " * 999,
    ]
    repeated_row, periodic_row = sorted(
        remove_duplicate_spans(make_documents(spark, texts)).collect()
    )
    assert repeated_row.clean_text == repeated_row.text.removesuffix(passage)
    assert periodic_row.clean_text == "ha " * 41 + " "


def test_duplicate_ids_tie_and_null_ids_rank_last(spark):
    line = generate_text(1, 20)
    rows = [(None, line), (5, line), (5, line), (6, line), (6, "own"), (7, None)]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    deduped_df = remove_duplicate_spans(docs)
    assert sorted(deduped_df.columns) == sorted(docs.columns)
    assert_rows(
        deduped_df,
        [(None, ""), (5, line), (5, line), (6, ""), (6, "own"), (7, None)],
        "doc_id",
        "clean_text",
    )


@pytest.mark.parametrize("tasks", [1, 5])
def test_handles_ties_and_edge_cases_regardless_of_partitioning(spark, tasks):
    line = generate_text(1, 20)
    tied_line = generate_text(2, 20)
    periodic_text = "ha " * 60
    rows = [
        (7, line),
        (7, f"{line}\nown"),
        (None, line),
        (None, line),
        (3, line),
        (3, line),
        (8, None),
        (9, ""),
    ]
    rows += [
        (4, tied_line),
        (4, tied_line),
        (2, f"second {periodic_text}"),
        (1, f"first {periodic_text}"),
    ]
    deduped_df = remove_duplicate_spans(
        make_documents_with_ids(spark, rows).repartition(tasks)
    )
    expected = [(3, line, 2), (4, tied_line, 2), (None, "", 2)] * 2 + [
        (7, "", 1),
        (7, "\nown", 1),
        (8, None, 0),
        (9, "", 0),
    ]
    assert_rows(
        deduped_df.filter("doc_id > 2 OR doc_id IS NULL"),
        expected,
        "doc_id",
        "clean_text",
        "shared_units",
    )
    assert_rows(
        deduped_df.filter("doc_id <= 2"),
        [(f"first {periodic_text}",), ("second  ",)],
        "clean_text",
    )


def test_each_line_is_shuffled_once(spark):
    texts = [
        "\n".join(f"text {text} line {line}" for line in range(99)) + "\nfooter"
        for text in range(50)
    ]
    docs = make_documents(spark, texts[:25]).union(
        make_documents_with_ids(spark, enumerate(texts[25:], 25))
    )
    with session_settings(spark, NO_BROADCASTS), work_done(spark) as metrics:
        rows = sorted(
            remove_duplicate_spans(docs, DedupUnits(passage_words=None)).collect()
        )
    assert [row.clean_text for row in rows] == [
        texts[0],
        *(text.removesuffix("footer") for text in texts[1:]),
    ]
    assert 100 * len(texts) <= metrics["rows_shuffled"] < 105 * len(texts)


def test_exact_duplicates_skip_word_level_comparison(spark):
    text = generate_text(1, 2000)
    excerpt = " ".join(words_of(text)[700:760])
    docs = make_documents(
        spark, [f"title\n{text}", *[text] * 8, f"before {excerpt} after"]
    ).repartitionByRange(10, "doc_id")
    with work_done(spark) as metrics:
        rows = sorted(remove_duplicate_spans(docs).collect())
    assert [row.clean_text for row in rows] == [
        f"title\n{text}",
        *[""] * 8,
        "before  after",
    ]
    assert metrics["rows_shuffled"] < 8 * 2000 / 2


def test_query_removes_all_duplicate_lines_and_only_previously_seen_text(spark, corpus):
    texts, rows, seen_text = (
        read_document_texts(corpus),
        sorted(repeated_passages(spark, corpus).collect()),
        "",
    )
    expected = find_duplicate_line_spans(
        texts, min_words=20
    ), find_duplicate_line_spans(texts, min_words=1)
    for text, row, long_lines, all_lines in zip(texts, rows, *expected, strict=True):
        spans, short_spans = parse_spans(row.removed_spans), parse_spans(
            row.short_removed_spans
        )
        assert (row.n_removed, row.n_short_removed) == (len(spans), len(short_spans))
        assert row.clean_text == without(text, sorted(spans + short_spans))
        assert row.removed_chars == sum(end - start for start, end in spans)
        assert row.removed_chars + row.short_removed_chars == len(text or "") - len(
            row.clean_text or ""
        )
        removed_offsets = {
            offset for span in spans + short_spans for offset in range(*span)
        }
        assert all(removed_offsets.issuperset(range(*line)) for line in all_lines)
        assert all(
            any(start <= line_start and line_end <= end for start, end in spans)
            for line_start, line_end in long_lines
        )
        seen_text += f" {' '.join(words_of(lower_ascii(text)))} |"
        assert all(
            seen_text.count(" ".join(words_of(lower_ascii(text[a:b]))[:20])) > 1
            for a, b in spans + short_spans
        )
