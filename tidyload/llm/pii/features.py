"""Extract format and context features for scoring candidate PII spans."""

import math
import re
from collections import Counter

from tidyload.llm.pii.spans import KINDS, SALUTATIONS, SHORT_TITLES, Span, is_valid

# Context keywords for each PII kind, in English, French, German and Spanish.
CONTEXT_KEYWORDS = {
    "email": "email mail contact courriel kontakt correo".split(),
    "ip": "ip ipv4 ipv6 host client server address adresse dirección".split(),
    "card": "card visa mastercard amex credit debit carte karte kreditkarte tarjeta".split(),
    "phone": "phone tel call mobile cell fax téléphone telefon handy teléfono móvil".split(),
    "iban": "iban account bank transfer compte konto cuenta".split(),
    "national_id": "ssn social security taxpayer passport passeport ausweis pasaporte".split(),
    "secret": "password passwd pwd secret token key apikey bearer passwort contraseña".split(),
    "name": [
        *SHORT_TITLES,
        *SALUTATIONS,
        *"name surname patient signed nom nombre".split(),
    ],
    "address": "address lives ship adresse habite anschrift wohnt dirección vive".split(),
    "birth_date": "born birth birthday dob né née naissance geboren nacido nacimiento".split(),
}

# Keywords indicating that the following number, code or name does not identify a person.
NON_PII_KEYWORDS = (
    *"order invoice tracking serial sku ref item part isbn ean commande rechnung pedido".split(),
    *"version build commit revision sha256 md5 checksum digest uuid".split(),
    *"total price population timestamp date time".split(),
    *"product file company project".split(),
)

_CONTEXT_CHARS = 48
_MAX_KEYWORD_DISTANCE = 9
_WORD_PATTERN = re.compile(r"[^\W_]+")
_CHAR_CLASS_RUN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_HEX_PATTERN = re.compile("[0-9a-fA-F]+")
_NUMBER_BEFORE_PATTERN = re.compile(r"[0-9]([ .,:/-]?)\Z")
_NUMBER_AFTER_PATTERN = re.compile("([ .,:/-]?)[0-9]")
_ASSIGNMENT_PATTERN = re.compile(r"""[:=] ?["']?\Z""")


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a span of ``text``."""
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    value = text[span.start : span.end]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *[span.kind == kind for kind in KINDS],
        *_extract_format_features(span.kind, value),
        *_extract_context_features(span.kind, before, after),
        _is_number_continuation(value, _NUMBER_BEFORE_PATTERN.search(before)),
        _is_number_continuation(value, _NUMBER_AFTER_PATTERN.match(after)),
    ]


def _extract_format_features(kind: str, value: str) -> list[float]:
    length = len(value)
    groups = _WORD_PATTERN.findall(value) or [""]
    n_digits = sum(map(str.isdigit, value))
    return [
        is_valid(kind, value),
        length,
        n_digits,
        n_digits / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        sum(n * math.log2(length / n) for n in Counter(value).values()) / length,
        bool(_HEX_PATTERN.fullmatch(value)),
        len(_CHAR_CLASS_RUN_PATTERN.findall(value)) / len(groups),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        groups[-1].isalpha(),
        *[value.startswith(prefix) for prefix in "+0"],
        *[value.count(separator) for separator in " .-/:("],
    ]


def _extract_context_features(kind: str, before: str, after: str) -> list[float]:
    words_before = _WORD_PATTERN.findall(before.lower())[::-1]
    words_after = _WORD_PATTERN.findall(after.lower())
    return [
        _keyword_distance(words_before, CONTEXT_KEYWORDS[kind]),
        _keyword_distance(words_after, CONTEXT_KEYWORDS[kind]),
        _keyword_distance(words_before, NON_PII_KEYWORDS),
        bool(_ASSIGNMENT_PATTERN.search(before)),
        before.endswith(('"', "'")) and after.startswith(before[-1]),
    ]


def _is_number_continuation(value: str, adjacent_match: re.Match | None) -> bool:
    """Return whether an adjacent number appears to be part of ``value``."""
    return bool(adjacent_match) and (adjacent_match[1] != " " or " " in value)


def _keyword_distance(words: list[str], keywords: list[str] | tuple[str, ...]) -> int:
    return next(
        (i for i, word in enumerate(words[:_MAX_KEYWORD_DISTANCE]) if word in keywords),
        _MAX_KEYWORD_DISTANCE,
    )
