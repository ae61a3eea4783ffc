"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The signals follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.support.columns import WORD, let, null_to_empty, with_struct_fields

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was with as be by this are at from have not or
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans au sur par pas avec
    el y los se del las por con una no para su es al lo
    """.split())

# Maps each ratio to the names of its numerator and denominator counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """The inclusive valid range for a count or ratio. Texts under `min_words` words are too short to be checked."""

    signal: str
    low: float = -inf
    high: float = inf
    min_words: int = 0


# A text that violates one of these is unusable in any language or genre.
BASE_RULES = (Rule("n_words", low=10), Rule("repeat_word_ratio", high=0.2))

RULES = (
    *BASE_RULES,
    Rule("mean_word_length", low=2.5, high=12),
    Rule("symbol_ratio", high=0.1),
    Rule("capital_ratio", high=0.5),
    Rule("stop_word_ratio", low=0.02, min_words=50),
    Rule("dup_line_ratio", high=0.5),
    Rule("bullet_line_ratio", high=0.9, min_words=50),
    Rule("ellipsis_line_ratio", high=0.3, min_words=50),
)


def assess_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, `failed_rules` (out-of-range signals, in rule order) and `kept` (true if none failed).

    Words are separated by ASCII whitespace; lines end at a newline and count only if they contain a word.
    `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words inside any five-word
    window that occurs more than once. Pass `stop_words` for languages other than the four in `STOP_WORDS`.

    All counts are 0 for a null or empty text, and a ratio with a zero denominator violates no rule. Every row,
    including duplicates, is evaluated independently and in full.
    """
    return with_struct_fields(docs_df, _build_assessment(rules, stop_words))


def drop_low_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `assess_quality` marks as `kept`, unchanged."""
    return docs_df.filter(_build_assessment(rules, stop_words)["kept"])


def _build_assessment(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    def apply_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, counts), rule.signal) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.array_compact(violations)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    text = null_to_empty("text")
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        let(
            words,
            lambda words: let(
                lines, lambda lines: _counts(text, words, lines, stop_words)
            ),
        ),
        apply_rules,
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    value = (
        F.try_divide(*(counts[c] for c in RATIOS[rule.signal]))
        if rule.signal in RATIOS
        else counts[rule.signal]
    )
    return (counts["n_words"] >= rule.min_words) & ~value.between(rule.low, rule.high)


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": _count_matching(
            words, lambda word: F.lower(word).isin(sorted(stop_words))
        ),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, let(_windows(words), _count_repeated_words)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": _count_matching(
            lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": _count_matching(
            lines, lambda line: _ends_with(line, "...") | _ends_with(line, "…")
        ),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_matching(values: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, predicate))


def _ends_with(line: Column, suffix: str) -> Column:
    return F.rtrim(line, F.lit(" \t\r")).endswith(suffix)


def _windows(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.transform(
        starts,
        lambda i: F.concat_ws(
            " ", *(words[i + offset] for offset in range(REPEAT_WINDOW))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by any duplicate window, finding duplicates by sorting and comparing neighbours."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda a, b: a + b)

    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("start"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
