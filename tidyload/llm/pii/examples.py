"""Synthetic labelled examples for the default detector. All values are randomly generated.

Real PII should not be collected just to train a detector, so the examples embed synthetic values
and non-PII look-alikes among filler words and typical context keywords.
"""

import random
import string
import uuid
from collections.abc import Iterator

from tidyload.llm.pii.features import CONTEXT_KEYWORDS, NON_PII_KEYWORDS
from tidyload.llm.pii.spans import (
    GENERIC_ADDRESSEES,
    API_KEY_PREFIXES,
    SALUTATIONS,
    SHORT_TITLES,
    Span,
    iban_checksum,
    luhn_checksum,
)

# Character set for each placeholder in a format template. In addition, "~" expands to a word and
# "&" to a capitalized word.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context. Card numbers and IBANs get a valid checksum.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "~ [at] ~ [dot] com",
        "~.~(at)~.org",
        "~##{at}~{dot}net",
        "~ @ ~.com",
        "~é~@~.fr",
    ],
    "ip": [
        "2001:%%%:%%%%::%%:%%%%",
        "2%%%" + ":%%%%" * 7,
        "fe80::%%%%:%%%",
        "1##[.]##[.]#[.]##",
    ],
    "card": [
        "#" * 16,
        "4### #### #### ####",
        "5###-####-####-####",
        "####.####.####.####",
    ],
    "phone": [
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+1 (###) ###-####",
            "1-###-###-####",
        ),
        *("+## ## #### ####", "+###########", "0# ## ## ## ##", "0### #######"),
    ],
    "iban": ["DE00" + "#" * 18, "DE00 #### #### #### #### ##", "ES00" + " ####" * 5],
    "national_id": ["1##-##-####", "4##-##-####", "5##-##-####"],
    "secret": ["AKIA" + "^" * 16] * 4
    + [prefix + "*" * 32 for prefix in API_KEY_PREFIXES],
    "address": [
        *(
            "### & Street",
            "#### & & Avenue",
            "##B & Road",
            "# & Lane",
            "## & St",
            "##, rue &",
        ),
        *(
            "# avenue de la &",
            "&straße ##",
            "&weg #a",
            "& Platz #",
            "Calle & ##",
            "Plaza de &, #",
        ),
    ],
}

# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "card": ["#" * 16, "#" * 13, "#### #### #### ####", "####-####-####-####"],
    "phone": ["#" * 10, "### ### ####", "0########"],
    "national_id": ["#" * 9, "### ## ####"],
    "secret": [
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 10,
        "*" * 24,
        "*" * 40,
        "^" * 40,
        "~####",
    ],
}

# Formats that can only be classified by the preceding phrase. Each kind maps to its templates,
# prefixes that indicate PII, and similar-looking prefixes that do not (hard negatives).
_CONTEXT_DEPENDENT_FORMATS = {
    "name": (
        ["&", "& &", "& &", "& & &", "& &-&", "& J. &", "& von &", "& O'&", "& Mc&"],
        [
            *[
                f"{title.title()}{suffix}"
                for title in SHORT_TITLES
                for suffix in (". ", " ")
            ],
            *[f"{salutation.title()} " for salutation in SALUTATIONS],
            *["my name is ", "her name is ", "Name: ", "full name: ", "last name: "]
            * 2,
            *("Surname: ", "Patient: ", "Signed: ", "Nom : ", "Nombre: "),
        ],
        [
            "product name: ",
            "File name: ",
            "company name is ",
            "project name is ",
            "Note: ",
        ],
    ),
    "birth_date": (
        [
            "0#/1#/19##",
            "#.#.19##",
            "20##-0#-1#",
            "1# May 19##",
            "#. Juni 19##",
            "March 2#, 20##",
        ],
        [
            *(
                "born ",
                "born on ",
                "date of birth: ",
                "birth date: ",
                "DOB: ",
                "birthday is ",
            ),
            *("née le ", "date de naissance : ", "geboren am ", "nacido el "),
        ],
        ["published on ", "Date: ", "due date: ", "updated ", "le ", "am "],
    ),
}

_NON_PII_FORMATS = [
    *(
        "0#/1#/20##",
        "0#.0#.19##",
        "20##-0#-1# 0#:##:##",
        "1#:##:##",
        "0.######",
        "0#",
        "0####",
    ),
    *(
        "#.#.3##.#",
        "9##.##.7##.#",
        "978-#-###-#####-#",
        "#### #### #### #### #### ####",
    ),
    *(
        "# ### ### ###",
        "##.##############",
        "~::~",
        "~/~/~/~/~",
        "~-~-~-~-~",
        "~_~_~_~",
        "~~~~~",
    ),
    *("AB##" + "#" * 12, "+#.##", "+## ##", "## @ #.##", "key: ~~", "token = ~.~()"),
    *("#" * 20, "#" * 30, "0" * 80, "#" * 200, "####_####_####_####_####", "~_~_~"),
    *("~.org/~/~-~", "#/_~/~/~", "~~-~~"),
    *(
        "## & &",
        "#### &",
        "# ~ &",
        "& ##",
        "& & ####",
        "&, #",
        "~: &",
        "~: & &",
        "~: & & &",
    ),
    *[f"Dear {addressee.title()}" for addressee in GENERIC_ADDRESSEES],
]


def generate_synthetic_examples(
    n_texts: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short synthetic texts with their labelled PII spans."""
    rng = random.Random(seed)
    for _ in range(n_texts):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind, prefix, value = _generate_entry(rng)
            quote = rng.choice(["", "", '"', "'"])
            n_fillers = rng.choice([0, 0, 1, 3, 5, 8])
            text += (
                "".join(f"{_generate_word(rng)} " for _ in range(n_fillers))
                + prefix
                + quote
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + quote + rng.choice([" ", " ", ", ", "; ", "\n"])
        yield text, spans


def _generate_entry(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random ``(kind, prefix, value)``, where ``kind`` is None for non-PII values."""
    if rng.random() < 0.2:
        return _generate_context_dependent_entry(rng)
    choice = rng.random()
    if choice < 0.35:
        kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
        value = _with_checksum(
            kind, _fill_placeholders(rng.choice(_UNAMBIGUOUS_FORMATS[kind]), rng)
        )
        return (
            kind,
            rng.choice(
                [
                    "",
                    _generate_prefix(CONTEXT_KEYWORDS[kind], rng),
                    _generate_prefix([_generate_word(rng)], rng),
                ]
            ),
            value,
        )
    non_pii_prefix = rng.choice(
        [
            "",
            _generate_prefix(NON_PII_KEYWORDS, rng),
            _generate_prefix([_generate_word(rng)], rng),
        ]
    )
    if choice < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        value = _fill_placeholders(rng.choice(_AMBIGUOUS_FORMATS[kind]), rng)
        if choice < 0.525:
            return kind, _generate_prefix(CONTEXT_KEYWORDS[kind], rng), value
        return None, non_pii_prefix, value
    if choice < 0.98:
        return (
            None,
            non_pii_prefix,
            _fill_placeholders(rng.choice(_NON_PII_FORMATS), rng),
        )
    return None, non_pii_prefix, str(uuid.UUID(int=rng.getrandbits(128)))


def _generate_context_dependent_entry(
    rng: random.Random,
) -> tuple[str | None, str, str]:
    kind = rng.choice(list(_CONTEXT_DEPENDENT_FORMATS))
    templates, pii_prefixes, non_pii_prefixes = _CONTEXT_DEPENDENT_FORMATS[kind]
    value = _fill_placeholders(rng.choice(templates), rng)
    if rng.random() < 0.5:
        return kind, rng.choice(pii_prefixes), value
    return (
        None,
        rng.choice([*non_pii_prefixes, *[f"{_generate_word(rng)}: "] * 3]),
        value,
    )


def _generate_prefix(keywords: list[str] | tuple[str, ...], rng: random.Random) -> str:
    return rng.choice(keywords) + rng.choice(
        [" ", ": ", " = ", "=", " is ", " number ", " no. "]
    )


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices("aaeeeiioouttnnsrrhldcmgb", k=rng.randint(2, 8)))


def _fill_placeholders(template: str, rng: random.Random) -> str:
    case_transforms = rng.choice([[str.lower], [str.lower, str.title], [str.upper]])
    # Real-world numbers repeat digits far more often than uniformly random ones do.
    charsets = _PLACEHOLDERS | {
        "#": rng.sample(string.digits, rng.choice([2, 4, 10, 10]))
    }

    def expand_symbol(symbol: str) -> str:
        if symbol == "~":
            return rng.choice(case_transforms)(_generate_word(rng))
        if symbol == "&":
            return _generate_word(rng).title()
        return rng.choice(charsets.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        digits = "".join(filter(str.isdigit, value))
        return f"{value[:-1]}{-luhn_checksum(digits[:-1] + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_checksum(value):02}{value[4:]}"
    return value
