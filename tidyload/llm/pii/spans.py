"""Regex patterns and validators for certain and candidate PII spans. All patterns run in linear time."""

import ipaddress
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import regex

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *CERTAIN_KINDS,
    "iban",
    "national_id",
    "secret",
    "name",
    "address",
    "birth_date",
)

# Titles, salutations and street types in English, French, German and Spanish. German street types
# are matched as suffixes because they form compound words.
SHORT_TITLES = "mr mrs ms dr prof mme mlle sr sra".split()
SALUTATIONS = "dear miss monsieur madame herr frau señor señora".split()
_STREET_WORDS = (
    *"street st avenue ave road rd lane drive boulevard blvd way court place square".split(),
    *"rue chemin allée calle avenida plaza paseo".split(),
)
_STREET_SUFFIXES = ("straße", "strasse", "weg", "platz", "gasse", "allee")

# Words that can follow a salutation but are not personal names.
GENERIC_ADDRESSEES = (
    "sir madam customer reader friend friends colleagues team all user".split()
)

_NAME_PREFIX_PATTERN = (
    rf"\b(?i:(?:{'|'.join(SHORT_TITLES)})\.?|{'|'.join(SALUTATIONS)}|name is) "
)

# Every pattern below matches within a single line and requires one of these alternatives, so lines
# that fail the prefilter can be skipped.
PREFILTER_PATTERN = r"[0-9@=:]|[\[({][Aa][Tt]|[A-Za-z_+/-]{20}|" + _NAME_PREFIX_PATTERN

# Anchor email matches to the start of a character run or the end of the previous match. Retrying
# from inside a run cannot find new matches and would take quadratic time.
_CERTAIN_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?:@| @ | ?[\[({]at[\])}] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?)"
_AREA_CODE_PATTERN = r"(?:\(\d{3}\) ?|\d{3}[ .-]?)"
_SECRET_NAME_PATTERN = "(?:password|passwd|pwd|secret|token|key)"
_PROPER_NOUN_PATTERN = r"(?:\p{Lu}['’]?\p{Lu}?\p{Ll}++){1,2}+\b"
_NAME_PARTICLE_PATTERN = r"(?:(?:de la|del|des|de|du|van|von|\p{Lu}\.) )?"
_PROPER_NAME_PATTERN = rf"{_NAME_PARTICLE_PATTERN}{_PROPER_NOUN_PATTERN}(?:[ -]{_NAME_PARTICLE_PATTERN}{_PROPER_NOUN_PATTERN}){{0,2}}"
_BEFORE_NAME = rf""" (?=["']?\p{{Lu}})(?<=: |{_NAME_PREFIX_PATTERN})["']?(?!{_NAME_PREFIX_PATTERN})"""
_HOUSE_NUMBER_PATTERN = r"(?<![\w.])[0-9]{1,5}+[A-Za-z]?\b(?![.,][0-9])"
_YEAR_PATTERN = r"(?:19|20)[0-9]{2}"
_DATE_PATTERN = rf"(?:\d\d?([./-])\d\d?\1{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d)\b"
_DIGIT_GROUPS_PATTERN = r"(?:[ ./-]?(?:\(\d{1,4}\)|\d{2,8}+)){1,5}\b"
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in [
        (
            "email",
            rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}[\w-]++(?:{_DOT_PATTERN}[\w-]++)++",
        ),
        ("ip", rf"(?a)(?<![\d.])\d{{1,3}}(?:{_DOT_PATTERN}\d{{1,3}}){{3}}(?!\d)"),
        ("ip", r"(?ai)(?<![\w:])[\da-f]{0,4}+(?::[\da-f]{0,4}+){2,7}(?![\w:])"),
        ("card", r"(?a)(?<!\d)\d{13,19}(?!\d)"),
        (
            "card",
            r"(?a)(?<!\d)\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)",
        ),
        (
            "phone",
            rf"(?a)(?<![\w+])(?:\+?\d{{1,3}}[ .-])?{_AREA_CODE_PATTERN}\d{{3}}[ .-]?\d{{4}}\b",
        ),
        (
            "phone",
            rf"(?a)(?<![\w+])(?!{_DATE_PATTERN})[+0]\d{{1,4}}+{_DIGIT_GROUPS_PATTERN}",
        ),
        ("iban", r"(?a)\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"),
        ("national_id", r"(?a)(?<![\w-])\d{3}([ -]?)\d{2}\1\d{4}(?![\w-])"),
        ("secret", r"(?<![\w+/-])[A-Za-z0-9_+/-]{20,}+={0,2}"),
        (
            "secret",
            rf"""(?i){_SECRET_NAME_PATTERN}["']? ?[:=] ?["']?\K[^\s"',;]{{6,}}""",
        ),
        ("name", rf"{_BEFORE_NAME}\K{_PROPER_NAME_PATTERN}"),
        (
            "address",
            rf"{_HOUSE_NUMBER_PATTERN},? (?:\p{{Ll}}++ )?{_PROPER_NAME_PATTERN}",
        ),
        ("address", rf"(?=\p{{Lu}})\b{_PROPER_NAME_PATTERN},? {_HOUSE_NUMBER_PATTERN}"),
        ("birth_date", rf"(?a)\b{_DATE_PATTERN}"),
        (
            "birth_date",
            rf"\b(?:\d\d?\.? \p{{L}}{{3,10}}|\p{{Lu}}\p{{Ll}}++ \d\d?,) {_YEAR_PATTERN}\b",
        ),
    ]
]
_NON_DIGIT_PATTERN = regex.compile("[^0-9]+")
_IPV4_OCTET_PATTERN = regex.compile("0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})")
_SSN_PATTERN = regex.compile("(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")

# API key and access token prefixes of widely used services.
API_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "eyJ",
)


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive ``end``."""

    kind: str
    start: int
    end: int


TextRanges = Sequence[tuple[int, int | None]]
_FULL_TEXT_RANGES = ((0, None),)


def find_strict_spans(
    text: str, line_ranges: TextRanges = _FULL_TEXT_RANGES
) -> list[Span]:
    """Return each strict pattern's leftmost matches that pass ``is_valid``.

    Spans of different kinds may overlap.
    """
    matches = _iter_matches(_CERTAIN_PATTERNS.items(), text, line_ranges)
    return [
        span for span in matches if is_valid(span.kind, text[span.start : span.end])
    ]


def find_candidate_spans(
    text: str, line_ranges: TextRanges = _FULL_TEXT_RANGES
) -> list[Span]:
    """Return the sorted, distinct matches of the candidate patterns without validating them."""
    return sorted(set(_iter_matches(_CANDIDATE_PATTERNS, text, line_ranges)))


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the length, range, checksum or keyword checks for its kind."""
    digits = _NON_DIGIT_PATTERN.sub("", value)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                map(_IPV4_OCTET_PATTERN.fullmatch, _NON_DIGIT_PATTERN.split(value))
            )
        case "card":
            return 14 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0
        case "phone":
            return 10 <= len(digits) <= 15
        case "iban":
            return iban_checksum(value) == 1
        case "national_id":
            return bool(_SSN_PATTERN.fullmatch(digits))
        case "secret":
            return value.startswith(API_KEY_PREFIXES)
        case "name":
            return value.lower() not in GENERIC_ADDRESSEES
        case "address":
            words = value.lower().replace(",", "").split()
            return any(
                word in _STREET_WORDS or word.endswith(_STREET_SUFFIXES)
                for word in words
            )
    return True


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    odd_position_digits = digits[::-2]
    even_position_digits = digits[-2::-2]
    return sum(map(int, odd_position_digits)) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in even_position_digits
    )


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _iter_matches(
    patterns: Iterable[tuple[str, "regex.Pattern"]], text: str, line_ranges: TextRanges
) -> Iterator[Span]:
    for kind, pattern in patterns:
        for start, end in line_ranges:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
            )


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False
