"""Finding personal data with Spark's own functions, in one pass and without a shuffle.

For each kind a regular expression proposes spans, a validator confirms them, and the words on
either side raise or lower their score. The patterns use possessive loops and look behind, so a
very long run of letters or digits costs linear time and no stack.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.llm.arrays import bind_once, prefix_sums
from duebell.llm.documents import text_of

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CUE_BONUS, DOUBT_PENALTY = 0.3, 0.2
MIN_SCORE = 0.5
# Context words suggesting that a number or address does not identify a person
NEGATIVE_CONTEXT_WORDS = (
    "build|dummy|example|invoice|isbn|order|sample|serial|sku|tracking|version"
)
# Country codes by IBAN length (ISO 13616)
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. Matches of ``pattern`` that ``confirms`` accepts get ``score``.

    ``hint`` is a cheap pattern that occurs in every match, and ``cue_words`` are alternatives.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    cue_words: str


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        _array_sum(F.transform(F.reverse(_extract_digits(value)), weight_digit)) % 10
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check whether an IBAN has a plausible length and passes the mod-97 checksum."""

    def update_remainder(acc: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (acc * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    remainder = F.aggregate(
        F.regexp_extract_all(rotated, F.lit("."), 0), F.lit(0), update_remainder
    )
    return F.length(rotated).between(15, 34) & (remainder == 1)


def passes_routing_check(value: Column) -> Column:
    """Check whether nine digits pass the US ABA routing number checksum (weights 3, 7, 1)."""
    weights = F.lit([3, 7, 1])
    return (
        _array_sum(
            F.transform(_extract_digits(value), lambda digit, i: digit * weights[i % 3])
        )
        % 10
        == 0
    )


def _build_iban_pattern() -> str:
    """Build an IBAN regex with exact lengths for known countries and a generic fallback."""
    country_patterns = [
        f"(?:{codes})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, codes in IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback_pattern = (
        "[A-Z0-9]{15,34}|[A-Z0-9]{4}(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?"
    )
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(min_digits, max_digits)


def _has_valid_ipv4_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


# The first five recognizers reach MIN_SCORE in any context. The last three require a cue word.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda value: F.lit(True),
        score=0.8,
        cue_words="contact|e-?mail|mailto|reach|reply|write",
    ),
    Recognizer(
        kind="ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirms=_has_valid_ipv4_octets,
        score=0.7,
        cue_words="address|client|host|ip|ipv4|login|server",
    ),
    Recognizer(
        kind="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        confirms=lambda value: _has_digit_count(value, 13, 19) & passes_luhn(value),
        score=0.7,
        cue_words="amex|card|credit|cvv|debit|expires|mastercard|payment|visa",
    ),
    Recognizer(
        kind="phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda value: _has_digit_count(value, 9, 15),
        score=0.7,
        cue_words="call|cell|fax|mobile|phone|tel|telephone",
    ),
    Recognizer(
        kind="iban",
        hint="[A-Z][0-9]",
        pattern=_build_iban_pattern(),
        confirms=passes_mod_97,
        score=0.8,
        cue_words="account|bank|bic|iban|transfer",
    ),
    Recognizer(
        kind="ssn",
        hint="-[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirms=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        score=0.3,
        cue_words="social security|ssn|taxpayer",
    ),
    Recognizer(
        kind="routing",
        hint="[0-9]{9}",
        pattern=r"(?<![\w.-])[0-9]{9}(?![\w-])",
        confirms=passes_routing_check,
        score=0.3,
        cue_words="aba|routing",
    ),
    Recognizer(
        kind="landline",
        hint="[.-][0-9]",
        pattern=r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        confirms=lambda value: value.rlike(r"^\(?[2-9]"),
        score=0.3,
        cue_words="call|cell|fax|mobile|phone|tel|telephone",
    ),
)


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are ordered by
    recognizer, then by start. Spans of one kind are its leftmost non-overlapping matches; a match
    that fails validation is dropped entirely. Overlapping spans of different kinds are all kept.

    A null or empty text has no spans, and long texts are never truncated. Duplicate rows and rows
    with a null id are processed like any other, and empty input gives empty output. An existing
    ``spans`` column is replaced, and all other columns pass through.
    """

    def find_all_spans(text_column: Column) -> Column:
        return F.concat(
            *(_find_spans(text_column, recognizer) for recognizer in recognizers)
        )

    spans = bind_once(text_of(text), find_all_spans)
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the validated, scored spans for one recognizer.

    Gaps and matches alternate in the text, so prefix sums of their lengths give the match offsets.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )
            return F.when(recognizer.confirms(matches[index]), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(F.transform(prefix_sums(segment_lengths), build_span))

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0,
            bind_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = F.when(text.rlike(recognizer.hint), bind_once(candidates, matches_to_spans))
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    left_context = F.substring(text_before, -CONTEXT_BEFORE, CONTEXT_BEFORE)
    context = F.concat_ws(" ", left_context, F.substring(text_after, 1, CONTEXT_AFTER))

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{words})\b").cast("int")

    adjustment = CUE_BONUS * context_contains(
        recognizer.cue_words
    ) - DOUBT_PENALTY * context_contains(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(F.lit(1.0), recognizer.score + adjustment), 2)
