"""PII detection and redaction using only native Spark expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context words raise or
lower each span's score. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.columns import aliased
from matchloom.llm.expressions import let, slices, span, sanitized_text, exclusive_scan

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2

# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII."""

    kind: str
    pattern: str
    """Regex for leftmost, non-overlapping candidates. Substrings of a match rejected by `confirm` are not retried."""
    confirm: Callable[[Column], Column]
    score: float
    """Base score of a validated span, before context adjustments."""
    cues: tuple[str, ...]
    marker: str = ""
    """A substring present in every match, used to skip the regex search on texts without it."""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(character: Column, index: Column) -> Column:
        value = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    weighted = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN, in uppercase and without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return let(
        _digits(match),
        lambda digits: F.length(digits).between(12, 19) & passes_luhn(digits),
    )


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear and avoid stack
# overflows on very long runs of letters or digits.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda match: F.lit(True),
        score=0.9,
        cues=("contact", "email", "mail", "mailto", "write"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=_is_ip,
        score=0.7,
        cues=("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        confirm=_is_card,
        score=0.8,
        cues=(
            "amex",
            "card",
            "credit",
            "cvv",
            "debit",
            "mastercard",
            "payment",
            "visa",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=lambda match: F.length(_digits(match)).between(9, 15),
        score=0.7,
        cues=("call", "fax", "mobile", "phone", "tel", "telephone"),
        marker="+",
    ),
)
"""Recognizers for PII identifiable by format alone: context never lowers their score below the default threshold."""

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?<!\w{5})(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        confirm=lambda match: passes_mod97(F.replace(match, F.lit(" "))),
        score=0.8,
        cues=("account", "bank", "iban", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9]{3}(?<![0-9-]{4})-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        cues=("social", "ssn", "taxpayer"),
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(]|[0-9][\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20-])[0-9]{3}-[0-9]{4}(?!-?[0-9])",
        confirm=lambda match: _digits(match).rlike("^[2-9]..[2-9]"),
        score=0.4,
        cues=("call", "fax", "mobile", "phone", "tel", "telephone"),
        marker="-",
    ),
    Recognizer(
        "secret",
        r"[A-Za-z0-9_-]{24,}+",
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        score=0.3,
        cues=("apikey", "bearer", "key", "password", "secret", "token"),
    ),
)


def find_pii(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add `pii_spans`: the `kind`, `start`, `end` and `score` of each finding, sorted by start, then recognizer order.

    Offsets are zero-based code points, with an exclusive end. Spans of different kinds may overlap. Every row is
    scanned independently and in full, including duplicates. A null or empty text has no spans, and empty input returns
    an empty result. Other columns pass through; an existing `pii_spans` column is replaced.
    """

    def detect_spans(text: Column) -> Column:
        findings = F.concat(
            *(
                _scored_spans(text, recognizer, rank)
                for rank, recognizer in enumerate(recognizers)
            )
        )
        above_threshold = F.sort_array(
            F.filter(findings, lambda finding: finding["score"] >= min_score)
        )
        fields = ("kind", "start", "end", "score")
        return F.transform(
            above_threshold,
            lambda finding: F.struct(*(finding[name].alias(name) for name in fields)),
        )

    return docs.withColumn("pii_spans", let(sanitized_text(text_col), detect_spans))


def redact_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the `pii_spans` from `find_pii` with tags such as `<EMAIL>`. Texts without spans are unchanged.

    Overlapping spans are fully redacted, and each emits its own tag. Span offsets still refer to the original text.
    """
    text = sanitized_text(text_col)
    spans = F.col("pii_spans")
    running_max_ends = exclusive_scan(F.array_append(spans["end"], 0), F.greatest)
    segments = slices(
        text,
        F.zip_with(
            running_max_ends, F.array_append(spans["start"], F.length(text)), span
        ),
    )
    tags = F.transform(
        spans, lambda finding: F.format_string("<%s>", F.upper(finding["kind"]))
    )
    redacted = F.array_join(
        F.zip_with(segments, tags, lambda segment, tag: F.concat_ws("", segment, tag)),
        "",
    )
    return docs.withColumn(
        text_col, F.when(F.size(spans) > 0, redacted).otherwise(F.col(text_col))
    )


def _scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated, scored spans. Offsets are derived from the lengths of matches and gaps."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )

        def build_span(previous_end: Column, index: Column) -> Column:
            start = previous_end + F.length(gaps[index])
            fields = aliased(
                start=start,
                rank=F.lit(rank),
                end=start + F.length(matches[index]),
                kind=F.lit(recognizer.kind),
                score=_score(recognizer, gaps[index], gaps[index + 1]),
            )
            return F.when(recognizer.confirm(matches[index]), F.struct(*fields))

        return F.array_compact(F.transform(exclusive_scan(offset_deltas), build_span))

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.array_size(matches) > 0, spans).otherwise(F.array())

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return let(
        F.when(text.contains(recognizer.marker), candidates), build_spans_if_matched
    )


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    """Adjust the recognizer's base score for nearby context words. The context window stops at adjacent matches."""

    def adjust_score(context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            alternation = "|".join(map(re.escape, words)) or "(?!)"
            return context.rlike(rf"(?i)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast(
                "int"
            )

        score = (
            recognizer.score
            + CONTEXT_BONUS * contains_any(recognizer.cues)
            - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        )
        return F.least(F.round(score, 2), F.lit(1.0))

    window_size = F.lit(CONTEXT_CHARS)
    return let(
        F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size)),
        adjust_score,
    )
