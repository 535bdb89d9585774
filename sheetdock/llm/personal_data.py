"""PII detection and redaction using regexes, checksum validation and context scoring.

Each detector takes the leftmost non-overlapping matches of its pattern and drops those that fail
validation, without retrying shorter matches. Spans of different kinds may overlap. Offsets are
zero-based code point positions, and the end is exclusive.

The patterns use possessive quantifiers and match only at the start of a run of their characters.
They find the same matches as their backtracking equivalents, but in linear time and without
recursion, regardless of text length.

A null text has no spans and stays null when redacted. Rows are processed independently. Texts are
never truncated, other columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.columns import (
    prefix_scan,
    array_sum,
    doc_id,
    index_range,
    let,
    text_or_empty,
)

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5

# Words indicating that the number after them is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
)

# Country codes from the IBAN registry, grouped by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex, using per-country lengths to exclude a trailing ``EUR`` or ``BIC``."""
    country_patterns = (
        f"(?:{countries.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = "....(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    def weight_digit(character: Column, index: Column) -> Column:
        digit = F.ascii(character) - ord("0")
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    checksum = array_sum(F.transform(F.split(F.reverse(digits), ""), weight_digit))
    return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)


def passes_mod_97(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(match, F.lit(" "), F.lit(""))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_ip_address(match: Column) -> Column:
    def is_octet(part: Column) -> Column:
        return F.coalesce(part.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(match, r"\."), is_octet)


@dataclass(frozen=True)
class Detector:
    """Detection rules for one kind of PII.

    ``score`` is the base score of a valid match with no context word nearby. A ``certain`` detector
    bypasses the score threshold. ``needs`` is a cheap prefilter regex that a text must match first.
    """

    kind: str
    pattern: str
    score: float
    context_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] = lambda match: F.lit(True)
    certain: bool = False
    needs: str = "[0-9]"


_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "telephone",
    "telefon",
    "téléphone",
    "teléfono",
    "mobile",
    "call",
    "fax",
)

BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        certain=True,
        needs="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host", "client", "login"),
        is_ip_address,
        certain=True,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        0.7,
        ("card", "credit", "debit", "visa", "mastercard", "karte", "carte", "tarjeta"),
        passes_luhn,
        certain=True,
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        _PHONE_CONTEXT_WORDS,
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        certain=True,
    ),
)
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        _iban_pattern(),
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
    ),
    Detector(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security", "taxpayer"),
        # SSNs are never issued with an all-zero group or with area number 666 or 900 to 999.
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Detector(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Detector(
        "birth_date",
        r"\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        0.2,
        ("born", "birth", "birthday", "dob", "geboren", "naissance", "nacimiento"),
    ),
)


def _score_match(detector: Detector, before: Column, after: Column) -> Column:
    def contains_any(context: Column, keywords: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(keywords)})\b").cast("int")

    before = F.right(before, F.lit(CONTEXT_CHARS))
    context = F.concat_ws(" ", before, F.left(after, F.lit(CONTEXT_CHARS)))
    evidence = contains_any(context, detector.context_words) - contains_any(
        before, NEGATIVE_CONTEXT_WORDS
    )
    return F.round(
        F.greatest(
            F.lit(0), F.least(F.lit(1), detector.score + CONTEXT_WEIGHT * evidence)
        ),
        2,
    )


def _detect_spans(text: Column, detector: Detector, min_score: float) -> Column:
    """Find one detector's spans, deriving offsets from the lengths of the matches and gaps."""

    def build_spans(segments: Column) -> Column:
        matches, gaps = segments.matches, segments.gaps

        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "kind": F.lit(detector.kind),
                "start": end - F.length(matches[i]),
                "end": end,
                "score": _score_match(detector, gaps[i], gaps[i + 1]),
            }
            span = F.struct(*(value.alias(name) for name, value in fields.items()))
            return F.when(detector.is_valid(matches[i]), span)

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_scan(strides, lambda a, b: a + b), build_span)

    segments = F.struct(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0).alias("matches"),
        F.split(text, detector.pattern).alias("gaps"),
    )
    threshold = 0 if detector.certain else min_score
    valid_spans = F.filter(
        let(segments, build_spans), lambda span: span.score >= threshold
    )
    return F.when(text.rlike(detector.pattern), valid_spans).otherwise(
        F.array().cast(SPANS_TYPE)
    )


def find_spans(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return all PII spans as ``(kind, start, end, score)``, ordered by detector and then start."""
    prefilters = sorted({detector.needs for detector in detectors})

    def run_detectors(prefilter_hits: Column) -> Column:
        spans_by_detector = [
            F.when(
                prefilter_hits[prefilters.index(detector.needs)],
                _detect_spans(text, detector, min_score),
            )
            for detector in detectors
        ]
        return F.flatten(F.array_compact(F.array(*spans_by_detector)))

    return let(F.array(*(text.rlike(pattern) for pattern in prefilters)), run_detectors)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    def replace_spans(parts: Column) -> Column:
        characters = parts.characters
        sorted_spans = parts.ordered

        def build_segments(running_max_end: Column) -> Column:
            def build_segment(i: Column) -> Column:
                prev_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
                start = F.coalesce(F.get(sorted_spans, i).start, F.size(characters))
                placeholder = F.concat(
                    F.lit("["), F.upper(F.get(sorted_spans, i).kind), F.lit("]")
                )
                unredacted = F.slice(characters, prev_end + 1, start - prev_end)
                return F.when(
                    start >= prev_end, F.concat_ws("", unredacted, placeholder)
                )

            return F.transform(index_range(F.size(sorted_spans) + 1), build_segment)

        return F.concat_ws(
            "", let(prefix_scan(sorted_spans.end, F.greatest), build_segments)
        )

    sorted_spans = F.array_sort(spans, lambda a, b: a.start - b.start)
    parts = F.struct(
        F.split(text, "").alias("characters"), sorted_spans.alias("ordered")
    )
    return F.when(F.size(spans) > 0, let(parts, replace_spans)).otherwise(text)


def scan_documents(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the ``redacted`` text of every document."""
    spans = find_spans(text_or_empty(), detectors, min_score)
    annotated = docs.select(doc_id().alias("doc_id"), "text", spans.alias("spans"))
    return annotated.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )
