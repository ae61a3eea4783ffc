"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped across the whole
corpus. The earliest occurrence of each digest is kept and the others are removed.

A passage pasted into the middle of a line changes that line's digest, so selected long word windows are also
treated as units. Selection depends only on content (Schleimer et al., "Winnowing", 2003), so a passage yields
the same windows regardless of its position. These windows may not reach the ends of the passage, so a second
pass compares every window around the shared ones.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starloom.llm.support.arrays import (
    from_binary,
    list_parent_indices,
    concat_ranges,
    run_bounds,
)
from starloom.llm.support.columns import let, null_to_empty
from starloom.llm.support.tables import store
from starloom.llm.support.tasks import map_batches
from starloom.llm.support.words import Words, split_words, window_hashes
from starloom.operators.joins import broadcast_if_small, lookup_join
from starloom.storage.scratch import drop_materialized

LINE_BREAK = rb"\n"
PARAGRAPH_BREAK = rb"\n[ \t\r]*\n"

# Winnowing selects at least one window from every run of this many consecutive windows.
_WINNOWING_SPAN = 10

# Unit kinds. _WHOLE_TEXT is an entire text with at least `passage_words` words.
_SHORT, _LONG, _WINDOW, _WHOLE_TEXT = range(4)

_OCCURRENCES_SCHEMA = (
    "rank long, version long, high long, low long, start int, end int, "
    "is_later boolean, stands_for long, has_ties boolean"
)
_UNITS_SCHEMA = f"{_OCCURRENCES_SCHEMA}, kind byte"
_DIGEST = ["high", "low"]
_DOCUMENT = ["rank", "version"]
_REMOVED_COLUMNS = ["removed", "long_removed", "short_removed"]


@dataclass(frozen=True)
class DedupUnits:
    """Configuration of the units to deduplicate.

    Units are whole texts and `separator`-delimited segments with at least `min_words` words. Those with fewer
    than `long_words` words are removed like the others, but reported separately.

    A duplicate passage of at least `passage_words` words is removed in full, wherever it begins and ends. So is
    one up to nine words shorter, if it contains a selected window. None disables passage deduplication.
    """

    separator: bytes = LINE_BREAK
    min_words: int = 1
    passage_words: int | None = 50
    long_words: int = 20

    def __post_init__(self):
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < 2 * _WINNOWING_SPAN
        ):
            raise ValueError(
                f"a unit needs a word, and a passage {2 * _WINNOWING_SPAN} words, at least"
            )

    @property
    def window_words(self) -> int:
        """The window width that guarantees every passage contains a selected window."""
        return self.passage_words - _WINNOWING_SPAN + 1


def remove_duplicate_spans(
    docs: DataFrame, units: DedupUnits = DedupUnits()
) -> DataFrame:
    """Add `removed`, the `start` and `end` of each duplicate span, and `clean_text`, the text without those spans.

    Units match if their words are equal, ignoring ASCII case. The first occurrence in the document with the
    smallest `doc_id` is kept; null ids rank last. Offsets are end-exclusive code point positions in the original
    text, and overlapping spans are merged.

    A common short line does not indicate a copied passage, so `removed` is also split into `long_removed`, the
    spans covered by long units, and `short_removed`, the rest. `shared_units` counts the text's long units that
    occur more than once in the corpus, whether they are kept or removed.

    Rows with the same id have equal rank and are not deduplicated against each other. Null and empty texts are
    preserved, and long texts are never truncated.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    keyed = docs.select(
        rank.alias("rank"),
        F.xxhash64("text").alias("version"),
        "text",
        F.struct("*").alias("row"),
    )
    texts = keyed.select(*_DOCUMENT, null_to_empty("text").alias("text"))

    duplicate_spans = _aggregate_duplicates_by_document(
        map_batches(texts, lambda batch: _digest_units(batch, units), _UNITS_SCHEMA),
        F.concat(
            _collect_spans(_later_occurrence_predicate(_LONG)),
            _collect_spans(_later_occurrence_predicate(_WHOLE_TEXT)),
            _merge_window_spans(_later_occurrence_predicate(_WINDOW)),
        ).alias("long"),
        _collect_spans(_later_occurrence_predicate(_SHORT)).alias("short"),
        _merge_window_spans(f"kind = {_WINDOW}").alias("shared_windows"),
        F.expr(f"count_if(kind != {_SHORT}) AS shared_units"),
        F.expr(f"bool_or({_later_occurrence_predicate(_WHOLE_TEXT)}) AS is_copy"),
    )
    if units.passage_words:
        first_pass_spans = duplicate_spans
        duplicate_spans = _extend_duplicate_spans(
            texts, first_pass_spans, units.window_words
        )
        drop_materialized(first_pass_spans)

    # No broadcast hint: most texts have a duplicate span, so this table grows with the corpus.
    joined = keyed.join(duplicate_spans, _DOCUMENT, "left").fillna({"shared_units": 0})
    spans_schema = ", ".join(
        f"{name} array<struct<start: int, end: int>>" for name in _REMOVED_COLUMNS
    )
    remove_spans_udf = F.arrow_udf(_remove_spans, f"{spans_schema}, clean_text string")
    edit = remove_spans_udf(F.make_valid_utf8("text"), "long", "short").alias("edit")
    cleaned = joined.select("row", "shared_units", edit).select(
        "row", "shared_units", "edit.*"
    )
    row = F.col("row")
    for name in cleaned.columns[1:]:
        row = row.withField(name, F.col(name))
    return cleaned.select(F.inline(F.array(row)))


def _aggregate_duplicates_by_document(
    occurrences: DataFrame, *aggregates: Column, later_only: bool = False
) -> DataFrame:
    """Aggregate duplicated units by document. `is_later` is set on all but the earliest occurrence.

    To limit skew, only each batch's first occurrence of a digest is compared, so even a hot digest has one row per
    batch in its window partition. The other rows are partitioned by document. They are either already marked
    `is_later`, or tie with the first occurrence and get its result through a lookup join.
    """
    is_first = F.expr("stands_for > 0")
    is_tie = F.expr("stands_for = 0 AND NOT is_later")
    is_later = F.expr("is_later OR rank > earliest")
    window_spec = Window.partitionBy(*_DIGEST, F.when(~is_first, F.hash(*_DOCUMENT)))
    stats = {
        "earliest": F.min("rank").over(window_spec),
        "occurrences": F.sum("stands_for").over(window_spec),
    }
    flagged = (
        _with_digest_if(occurrences, ~F.col("is_later"))
        .withColumns(stats)
        .withColumn("is_later", is_later)
    )
    filtered = flagged.filter(
        ~is_first | F.expr("is_later" if later_only else "occurrences > 1")
    ).drop("occurrences")
    duplicates = store(_with_digest_if(filtered, is_tie | F.col("has_ties")))

    min_ranks = duplicates.filter("has_ties").select(*_DIGEST, "earliest").distinct()
    ties = lookup_join(
        duplicates.filter(is_tie).drop("earliest"), min_ranks, _DIGEST
    ).withColumn("is_later", is_later)
    by_document = store(
        duplicates.filter(~is_tie)
        .unionByName(ties)
        .groupBy(*_DOCUMENT)
        .agg(*aggregates)
    )
    drop_materialized(duplicates)
    return by_document


def _with_digest_if(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Null out the digest columns unless `condition` holds, since they account for most of a row's size."""
    return occurrences.withColumns(
        {name: F.when(condition, F.col(name)) for name in _DIGEST}
    )


def _extend_duplicate_spans(
    texts: DataFrame, spans: DataFrame, width: int
) -> DataFrame:
    """Extend the `long` spans with every duplicate window in or near `shared_windows`."""
    # Skip full duplicates: they are already removed entirely, and each of their windows is also near a shared
    # window in the original text.
    seed_spans = spans.filter("size(shared_windows) > 0 AND NOT is_copy").select(
        *_DOCUMENT, "shared_windows"
    )
    candidates = texts.join(
        _broadcast_if_small(seed_spans, "shared_windows"), _DOCUMENT
    )
    passages = _aggregate_duplicates_by_document(
        map_batches(
            candidates,
            lambda batch: _digest_near_windows(batch, width),
            _OCCURRENCES_SCHEMA,
        ),
        _merge_window_spans("is_later").alias("passages"),
        later_only=True,
    )
    long_spans = F.concat("long", F.coalesce("passages", F.array())).alias("long")
    extended = store(
        spans.join(passages, _DOCUMENT, "left").select(
            *_DOCUMENT, long_spans, "short", "shared_units"
        )
    )
    drop_materialized(passages)
    return extended


def _broadcast_if_small(df: DataFrame, *span_cols: str) -> DataFrame:
    """Add a broadcast hint if the combined count of rows and spans in `span_cols` is small enough."""
    n_entries = df.agg(F.sum(1 + sum(map(F.size, span_cols)))).first()[0] or 0
    return broadcast_if_small(df, n_entries)


def _later_occurrence_predicate(kind: int) -> str:
    return f"is_later AND kind = {kind}"


def _collect_spans(condition: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(if({condition}, struct(start, end), NULL)))"
    )


def _merge_window_spans(condition: str) -> Column:
    """Merge the windows matching `condition` into spans. Widths are equal, so sorting by start also sorts by end."""

    def start(span: Column) -> Column:
        return F.shiftright(span, 32).cast("int").alias("start")

    def end(span: Column) -> Column:
        return span.bitwiseAND(0xFFFFFFFF).cast("int").alias("end")

    def merge(spans: Column) -> Column:
        first_spans = F.filter(
            spans,
            lambda span, i: F.coalesce(
                start(span) > end(F.get(spans, i - 1)), F.lit(True)
            ),
        )
        last_spans = F.filter(
            spans,
            lambda span, i: F.coalesce(
                end(span) < start(F.get(spans, i + 1)), F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: F.struct(start(first), end(last)),
        )

    # Pack each span into one bigint, which takes a quarter of the shuffle space of a struct.
    return let(
        F.expr(
            f"sort_array(collect_list(if({condition}, shiftleft(bigint(start), 32) + end, NULL)))"
        ),
        merge,
    )


def _digest_units(batch: pa.RecordBatch, units: DedupUnits) -> pa.RecordBatch:
    words = split_words(pc.ascii_lower(batch["text"]))
    hashes = words.hashes()
    first, stop = _split_units(from_binary(batch["text"], np.uint8)[0], words, units)
    kind = np.where(stop - first < units.long_words, _SHORT, _LONG).astype(np.int8)
    if units.passage_words:
        width = units.window_words
        word_to_row = list_parent_indices(words.bounds)
        is_whole_text = stop - first == np.diff(words.bounds)[word_to_row[first]]
        kind[
            is_whole_text & (kind == _LONG) & (stop - first >= units.passage_words)
        ] = _WHOLE_TEXT
        window_starts = _winnow_windows(hashes, word_to_row, width)
        window_starts = window_starts[
            ~np.isin(window_starts, first[stop - first == width])
        ]
        first = np.concatenate([first, window_starts])
        stop = np.concatenate([stop, window_starts + width])
        kind = np.pad(kind, (0, len(window_starts)))
        kind[stop - first == width] = _WINDOW
    return pa.record_batch(
        {**_digest_occurrences(batch, words, hashes, first, stop), "kind": kind}
    )


def _digest_near_windows(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Hash every window that extends at most nine words beyond a span in `shared_windows`."""
    words = split_words(pc.ascii_lower(batch["text"]))
    spans = batch["shared_windows"].flatten()
    row = pc.list_parent_indices(batch["shared_windows"]).to_numpy()
    text_bounds, starts = _to_code_point_offsets(batch["text"], words.starts)
    first, stop = (
        np.searchsorted(starts, text_bounds[row] + offsets.to_numpy())
        for offsets in spans.flatten()
    )
    first = np.maximum(first - (_WINNOWING_SPAN - 1), words.bounds[row])
    stop = np.minimum(stop + (_WINNOWING_SPAN - 1), words.bounds[row + 1])
    window_starts = concat_ranges(first, np.maximum(stop - first - width + 1, 0))
    return pa.record_batch(
        _digest_occurrences(
            batch, words, words.hashes(), window_starts, window_starts + width
        )
    )


def _digest_occurrences(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
) -> dict:
    """Return the document key, digest and span of each unit `first:stop`. `is_later` flags in-batch duplicates.

    On the batch's first occurrence of a digest, `stands_for` is the number of occurrences in the batch, and
    `has_ties` is set if any of the others is not marked `is_later`.
    """
    view = memoryview(hashes)
    digests = b"".join(
        [
            xxh3_128_digest(view[a:b])
            for a, b in zip(first.tolist(), stop.tolist(), strict=True)
        ]
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    row = list_parent_indices(words.bounds)[first]
    rank = batch["rank"].to_numpy()[row]
    order = np.lexsort((first, rank, high))
    runs = run_bounds(high[order], low[order], row[order])
    is_repeat = np.empty(len(first), bool)
    # In periodic text, a unit that overlaps its own first occurrence must be kept.
    is_repeat[order] = first[order] >= np.repeat(stop[order[runs[:-1]]], np.diff(runs))

    group_bounds = run_bounds(high[order], low[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[group_bounds[:-1]], np.diff(group_bounds))
    is_later = is_repeat | (rank > rank[earliest])

    text_bounds, starts, ends = _to_code_point_offsets(
        batch["text"], words.starts[first], words.ends[stop - 1]
    )
    return {
        **{name: batch[name].take(row) for name in _DOCUMENT},
        "high": high,
        "low": low,
        "start": (starts - text_bounds[row]).astype(np.int32),
        "end": (ends - text_bounds[row]).astype(np.int32),
        "is_later": is_later,
        "stands_for": np.bincount(earliest, minlength=len(first)),
        "has_ties": np.bincount(earliest[~is_later], minlength=len(first)) > 1,
    }


def _to_code_point_offsets(
    texts: pa.Array, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert the text bounds and each of `byte_offsets` to code point offsets into the concatenated texts."""
    data, bounds = from_binary(texts, np.uint8)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    return [
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (bounds, *byte_offsets)
    ]


def _split_units(
    data: np.ndarray, words: Words, units: DedupUnits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end-exclusive word range of each line or paragraph, and of each text that has more than one."""
    separators = [
        match.start() for match in re.finditer(units.separator, memoryview(data))
    ]
    bounds = np.union1d(np.searchsorted(words.starts, separators), words.bounds)
    split_rows = np.flatnonzero(np.diff(np.searchsorted(bounds, words.bounds)) > 1)
    first = np.append(bounds[:-1], words.bounds[split_rows])
    stop = np.append(bounds[1:], words.bounds[split_rows + 1])
    has_min_words = stop - first >= units.min_words
    return first[has_min_words], stop[has_min_words]


def _winnow_windows(
    word_hashes: np.ndarray, word_to_row: np.ndarray, width: int
) -> np.ndarray:
    """Return the start word index of the minimum-hash window in each run of `_WINNOWING_SPAN` windows in a text."""
    hashes = window_hashes(word_hashes, width)
    n_spans = max(len(hashes) - _WINNOWING_SPAN + 1, 0)
    min_hashes = hashes[:n_spans].copy()
    min_offsets = np.zeros(n_spans, np.uint8)
    for offset in range(1, _WINNOWING_SPAN):
        np.putmask(min_offsets, hashes[offset : offset + n_spans] < min_hashes, offset)
        np.minimum(min_hashes, hashes[offset : offset + n_spans], out=min_hashes)
    valid_starts = np.flatnonzero(
        word_to_row[:n_spans] == word_to_row[len(word_to_row) - n_spans :]
    )
    selected = valid_starts + min_offsets[valid_starts]
    return selected[run_bounds(selected)[:-1]]


def _remove_spans(
    texts: pa.Array, long_lists: pa.Array, short_lists: pa.Array
) -> pa.Array:
    edits = []
    for text, long_spans, short_spans in zip(
        texts, long_lists, short_lists, strict=True
    ):
        text, long_spans, short_spans = (
            text.as_py(),
            long_spans.as_py() or [],
            short_spans.as_py() or [],
        )
        boundaries, long_boundaries = _merge_span_boundaries(
            long_spans + short_spans
        ), _merge_span_boundaries(long_spans)
        short_boundaries = sorted(set(boundaries) ^ set(long_boundaries))
        clean_text = text and "".join(
            text[start:end]
            for start, end in _boundaries_to_spans([0, *boundaries, None])
        )
        edits.append(
            (
                _boundaries_to_spans(boundaries),
                _boundaries_to_spans(long_boundaries),
                _boundaries_to_spans(short_boundaries),
                clean_text,
            )
        )
    return pa.array(
        edits,
        pa.struct(
            {
                **dict.fromkeys(_REMOVED_COLUMNS, long_lists.type),
                "clean_text": pa.string(),
            }
        ),
    )


def _merge_span_boundaries(spans: list[dict[str, int]]) -> list[int]:
    """Merge overlapping or adjacent spans into a flat list of alternating start and end offsets."""
    boundaries = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if boundaries and start <= boundaries[-1]:
            boundaries[-1] = max(boundaries[-1], end)
        else:
            boundaries += [start, end]
    return boundaries


def _boundaries_to_spans(boundaries: list) -> list[tuple]:
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
