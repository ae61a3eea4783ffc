"""Finding and masking personal data, with built-in functions only.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words next to a
span move its score up or down. It all happens within the row, so there is no shuffle.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.support.columns import (
    let,
    null_to_empty,
    prefix_scan,
    with_struct_fields,
)

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 32
SUPPORT, DOUBT = 0.3, -0.2

_SPANS_SCHEMA = (
    "array<struct<start: int, precedence: int, end: int, kind: string, score: double>>"
)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_card_number(match: Column) -> Column:
    """12 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (place % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def passes(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weighted),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(match), passes)


def _is_iban(match: Column) -> Column:
    """15 to 34 characters that, with the first four moved to the end and A read as 10, leave 1 modulo 97."""

    def append(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1
    )


def _is_social_security_number(match: Column) -> Column:
    """Not in one of the ranges that are never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recognizer:
    """How to find one kind of personal data.

    `pattern` is a Java regular expression that never matches the empty string. Texts without a match of the
    cheaper `hint` are not searched. A match that `confirm` rejects is dropped, and no part of it is retried.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting_words: tuple[str, ...] = ()
    doubting_words: tuple[str, ...] = ()
    hint: str = "[0-9]"


# Possessive quantifiers and look-behinds keep the search linear, and off the stack, on very long runs.
# These four kinds score high enough to be reported whatever stands next to them.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting_words=("email", "mail", "contact"),
        hint="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        _is_ip_address,
        supporting_words=("ip", "host", "server", "address"),
        doubting_words=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.7,
        _is_card_number,
        supporting_words=("card", "credit", "debit", "visa", "mastercard"),
        doubting_words=("isbn", "order", "serial", "tracking"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _is_phone_number,
        supporting_words=("phone", "tel", "call", "fax"),
    ),
)

# Kinds that score below MIN_SCORE are reported only next to a supporting word.
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.8,
        _is_iban,
        supporting_words=("iban", "account", "bank"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        _is_social_security_number,
        supporting_words=("ssn", "social security"),
    ),
    Recognizer(
        "local_number",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.4,
        supporting_words=("phone", "tel", "call", "fax"),
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
        0.8,
        supporting_words=("key",),
        hint="A[KS]IA",
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_]{16,}+",
        0.3,
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        supporting_words=("password", "passwd", "secret", "token", "key", "api_key"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of each find, by start and then in recognizer order.

    Offsets count code points from 0, and the end is exclusive. Spans of one kind are the leftmost ones that
    don't overlap; those of different kinds may. A null or empty text has none, and every row, repeated or
    not, is searched whole and on its own.
    """
    return with_struct_fields(
        docs,
        F.struct(
            _find_spans(null_to_empty("text"), recognizers, min_score).alias("spans")
        ),
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span of `find_personal_data` in `text` by its kind, as in `[EMAIL]`.

    Overlapping spans become one mark, that of the first. Texts without spans, null ones included, stay as they are.
    """
    text = F.col("text")
    spans = _find_spans(null_to_empty("text"), recognizers, min_score)
    masked = let(
        spans,
        lambda found: F.when(F.size(found) > 0, _mask(text, found)).otherwise(text),
    )
    return docs.withColumn("text", masked)


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    hints = sorted({recognizer.hint for recognizer in recognizers})

    def search(hinted: Column) -> Column:
        nothing = F.array().cast(_SPANS_SCHEMA)
        return F.concat(
            *(
                F.when(
                    hinted[hints.index(recognizer.hint)],
                    _recognize(text, recognizer, number),
                ).otherwise(nothing)
                for number, recognizer in enumerate(recognizers)
            )
        )

    found = let(F.array(*map(text.rlike, hints)), search)
    ordered = F.sort_array(F.filter(found, lambda span: span["score"] >= min_score))
    return F.transform(
        ordered,
        lambda span: F.struct(
            *(span[f].alias(f) for f in ("kind", "start", "end", "score"))
        ),
    )


def _recognize(text: Column, recognizer: Recognizer, precedence: int) -> Column:
    """The confirmed spans of one kind. The text is gap, match, gap, ..., so their lengths add up to the offsets."""

    def spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]

        def span(end: Column, at: Column) -> Column:
            found = F.struct(
                (end - F.length(matches[at])).alias("start"),
                F.lit(precedence).alias("precedence"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[at], gaps[at + 1]).alias("score"),
            )
            return (
                F.when(recognizer.confirm(matches[at]), found)
                if recognizer.confirm
                else found
            )

        strides = F.transform(
            matches, lambda match, at: F.length(gaps[at]) + F.length(match)
        )
        return F.array_compact(
            F.transform(prefix_scan(strides, lambda a, b: a + b), span)
        )

    pattern = F.lit(recognizer.pattern)
    parts = F.struct(
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.split(text, pattern).alias("gaps"),
    )
    return let(parts, spans)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    reach = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, reach), F.left(after, reach))
    score = F.lit(recognizer.score)
    for words, change in (
        (recognizer.supporting_words, SUPPORT),
        (recognizer.doubting_words, DOUBT),
    ):
        if words:
            score += F.when(
                context.rlike(rf"(?iU)\b(?:{'|'.join(words)})\b"), change
            ).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 2)


def _mask(text: Column, spans: Column) -> Column:
    def rebuild(state: Column) -> Column:
        # At four bytes a character, a cut costs its own length instead of its distance from the start.
        def cut(start: Column, end: Column) -> Column:
            characters = F.substring(state["wide"], start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), characters), "UTF-32")

        def up_to_end_of(span: Column, at: Column) -> Column:
            covered = F.coalesce(F.get(state["covered"], at - 1), F.lit(0))
            marked = F.concat(
                cut(covered, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(span["start"] >= covered, marked)

        rest = cut(F.element_at(state["covered"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to_end_of), ""), rest)

    covered = prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    return let(
        F.struct(F.encode(text, "UTF-32").alias("wide"), covered.alias("covered")),
        rebuild,
    )
