"""Rule-based PII detection, candidate span generation and feature extraction for a line of text."""

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")

# Spans never cross a newline, and every span contains a match of this pattern.
PREFILTER_PATTERN = r"[0-9@]|[\[({][aA][tT][\])}]"


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


# Rule-based patterns. (*SKIP) does not affect the matches; it avoids rescanning long runs.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# High-recall patterns. Their matches can overlap, and most may be false positives.
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(
            r"(?i)(?<![\w.%+-])[\w.%+-]++ ?(?:@|[\[({]at[\])}]) ?[\w-]++"
            r"(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]++)++"
        ),
    ),
    (
        "ip",
        re.compile(
            r"(?i)(?<![\w:])(?=[a-f:]*[0-9])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}\b"
        ),
    ),
    ("card", re.compile(r"(?<![0-9])[0-9]{12,20}(?![0-9])")),
    (
        "card",
        re.compile(
            r"(?<![0-9])[0-9]{4}([ ./-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
        ),
    ),
    ("phone", re.compile(r"(?<![\w+])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])")),
    (
        "phone",
        re.compile(r"(?<![\w+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    ),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    ("national_id", re.compile(r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b")),
    (
        "secret",
        re.compile(
            r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
        ),
    ),
)

# Keywords that typically precede each kind of PII, or non-PII numbers and codes.
CONTEXT_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "write"),
    "ip": ("address", "client", "host", "ip", "server"),
    "card": ("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa"),
    "phone": (
        "call",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto"),
    "national_id": ("passport", "ssn", "taxpayer"),
    "secret": ("apikey", "bearer", "key", "password", "secret", "token"),
    "harmless": (
        *(
            "article",
            "build",
            "checksum",
            "commit",
            "date",
            "hash",
            "invoice",
            "isbn",
            "order",
        ),
        *(
            "price",
            "ref",
            "serial",
            "sha",
            "sku",
            "timestamp",
            "total",
            "tracking",
            "version",
        ),
    ),
}

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4
_SEPARATORS = " .-/:()+_@"
_DIGIT_GROUP = re.compile(r"[0-9]+")
_LETTER_GROUP = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d\b"
)
_ACCOUNT = re.compile(r"[A-Z0-9]{15,34}")
_HEX = re.compile(r"[0-9a-fA-F]+")


def find_base_spans(line: str) -> list[Span]:
    """Return each base pattern's leftmost matches that pass validation. These bypass the model."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in pattern.finditer(line)
        if _is_valid(kind, match[0])
    ]


def find_candidate_spans(line: str, base_spans: list[Span]) -> list[Span]:
    """Return all candidate pattern matches that are not contained in one of `base_spans`."""
    intervals = sorted((span.start, span.end) for span in base_spans)
    starts = [start for start, _ in intervals]
    max_ends = list(accumulate((end for _, end in intervals), max, initial=0))
    spans = {
        Span(kind, *match.span())
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    }
    return sorted(
        span for span in spans if span.end > max_ends[bisect_right(starts, span.start)]
    )


def features(line: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and context."""
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(line[span.start : span.end]),
        *_context_features(line, span),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN (ASCII letters and digits only); 1 means valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_valid(kind: str, value: str) -> bool:
    groups = _DIGIT_GROUP.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _format_features(value: str) -> list[float]:
    groups = _DIGIT_GROUP.findall(value) or [""]
    digits = "".join(groups)
    compact = value.replace(" ", "")
    char_counts = Counter(value)
    return [
        len(value),
        len(digits),
        len(digits) / len(value),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        int(digits[:1] or -1),
        max(map(len, _LETTER_GROUP.findall(value)), default=0),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        value not in (value.lower(), value.upper()),
        bool(_HEX.fullmatch(value)),
        bool(_DATE.match(value)),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        bool(_ACCOUNT.fullmatch(compact)) and iban_remainder(compact) == 1,
        *(char_counts[separator] for separator in _SEPARATORS),
    ]


def _context_features(line: str, span: Span) -> list[float]:
    before = line[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = line[span.end : span.end + 2]
    nearest_words = _LETTER_GROUP.findall(before.lower())[: -_CONTEXT_WORDS - 1 : -1]
    distances = (
        next(
            (i for i, word in enumerate(nearest_words) if word in keywords),
            _CONTEXT_WORDS,
        )
        for keywords in CONTEXT_KEYWORDS.values()
    )
    return [
        *distances,
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith("/"),
        before[-2:-1].isdigit() and before[-1] != " ",
        after[1:].isdigit() and after[0] != " ",
    ]
