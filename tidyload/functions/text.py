"""Text cleaning and profiling functions. All of them return null for null input."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    upper,
    when,
)

# Regex character classes for ``strip_junk``. On the JVM ``\p{Alnum}`` is exactly A-Z, a-z and 0-9,
# and is several times faster to match than those three ranges.
ASCII_WORD_CHARS = r"\p{Alnum} "
UNICODE_WORD_CHARS = r"\p{L}\d "


def trim_text(text: Column) -> Column:
    """Strip leading and trailing spaces (U+0020). Tabs and non-breaking spaces are preserved."""
    return trim(text)


def strip_junk(text: Column, allowed: str = ASCII_WORD_CHARS) -> Column:
    """Remove characters outside the regex class ``allowed``, then trim: ``A-B(`` becomes ``AB``."""
    return trim(regexp_replace(text, f"[^{allowed}]", ""))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, r"\s+", " ")


def tidy_words(text: Column, allowed: str = ASCII_WORD_CHARS) -> Column:
    """Strip disallowed characters, then collapse repeated spaces in the few values with any."""
    words = strip_junk(text, allowed)
    return when(words.contains("  "), collapse_spaces(words)).otherwise(words)


def digits_only(text: Column) -> Column:
    """Keep only 0-9. The result is a string, so leading zeros are preserved."""
    return regexp_replace(text, r"\D", "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z only. Unlike ``upper``, this never maps a non-ASCII letter to an ASCII one."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def snake_case(text: Column) -> Column:
    """Normalize a column header: `` Store Id`` becomes ``store_id``."""
    return lower(btrim(regexp_replace(text, r"\P{Alnum}+", "_"), lit("_")))


def normalize_code(text: Column) -> Column:
    """Normalize a code to uppercase ASCII letters and digits so that its variants compare equal."""
    return upper(regexp_replace(text, r"\P{Alnum}", ""))


def value_pattern(text: Column) -> Column:
    """Mask runs of ASCII letters as ``A`` and of digits as ``9``: ``$12.50`` becomes ``$9.9``."""
    return regexp_replace(regexp_replace(text, r"\p{Alpha}+", "A"), r"\d+", "9")
