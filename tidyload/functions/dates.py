"""Date parsing functions. Invalid input returns null regardless of the session's parser policy."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, substring_index, trim, when

ISO_DATE = "yyyy-MM-dd"

# Regex for each date format token. Year 0000 is not a valid calendar year.
_PLACEHOLDERS = {
    "yyyy": r"(?<y>(?!0000)\d{4})",
    "MM": r"(?<M>\d\d)",
    "M": r"(?<M>\d\d?)",
    "dd": r"(?<d>\d\d)",
    "d": r"(?<d>\d\d?)",
}
_CASTABLE_FORMATS = (ISO_DATE, "yyyy-M-d")


def parse_date(text: Column, layout: str = ISO_DATE) -> Column:
    """Parse a valid calendar date that matches ``layout`` exactly, with no surrounding spaces.

    The format consists of ``yyyy``, ``MM`` or ``M``, and ``dd`` or ``d``, with any separators.
    """
    pattern = _date_format_to_regex(layout)
    iso = (
        text
        if layout in _CASTABLE_FORMATS
        else regexp_replace(text, pattern, "${y}-${M}-${d}")
    )
    return when(text.rlike(pattern), iso.try_cast("date"))


def recover_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` (with an optional time), ``dd/MM/yyyy`` or ``yyyyMMdd`` as a date."""
    text = trim(text)
    date_part = substring_index(substring_index(text, " ", 1), "T", 1)
    return coalesce(
        parse_date(date_part, "yyyy-M-d"),
        parse_date(text, "dd/MM/yyyy"),
        parse_date(text, "yyyyMMdd"),
    )


def _date_format_to_regex(layout: str) -> str:
    tokens = re.findall(r"y+|M+|d+|.", layout)
    if sorted(token[0] for token in tokens if token in _PLACEHOLDERS) != [
        "M",
        "d",
        "y",
    ]:
        raise ValueError(
            f"date layout {layout!r} needs one each of yyyy, MM or M, and dd or d"
        )
    return (
        r"\A"
        + "".join(_PLACEHOLDERS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
