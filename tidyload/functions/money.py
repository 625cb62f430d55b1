"""Parse monetary amounts from text. Unparseable text returns null, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, substr, trim, when

# Tolerance for treating two amounts as equal to the cent.
HALF_CENT = 0.005

# Characters to strip before parsing an amount.
NON_NUMERIC_PATTERN = r"[^\d.-]"

_DOLLAR_AMOUNT_PATTERN = r"\A\$\d++\.?\d*+\z"
_PLAIN_MONEY_PATTERN = r"\A *-?\$?(?:\d++|\d{1,3}(?:,\d{3})++)(?:\.\d+)? *\z"
_DECIMAL_COMMA_PATTERN = r",(?=\d\d[^\d.,]*\z)"
_REFUND_PATTERN = r"(?s)\A(?:\(.*\)|.*-)\z"


def parse_money(text: Column) -> Column:
    """Keep digits, ``.`` and ``-`` and cast to double: ``-$1,234.50`` becomes -1234.5.

    Parsing is not locale-aware, so ``1,5`` becomes 15 and ``(5)`` becomes 5; see ``recover_money``.
    """
    # Fast path: nearly all amounts are "$<number>", and substr is cheaper than regexp_replace.
    number = when(text.rlike(_DOLLAR_AMOUNT_PATTERN), substr(text, lit(2))).otherwise(
        regexp_replace(text, NON_NUMERIC_PATTERN, "")
    )
    return _normalize_negative_zero(number.try_cast("double"))


def recover_money(text: Column) -> Column:
    """Like ``parse_money``, but parse ``1.234,50`` as 1234.5, and ``($5)`` and ``$5-`` as -5."""
    text = trim(text)
    has_decimal_comma = text.contains(",") & text.rlike(_DECIMAL_COMMA_PATTERN)
    normalized = regexp_replace(replace(text, lit(".")), _DECIMAL_COMMA_PATTERN, ".")
    text = when(has_decimal_comma, normalized).otherwise(text)
    refund = -F.abs(
        regexp_replace(text, rf"{NON_NUMERIC_PATTERN}|-\z", "").try_cast("double")
    )
    return when(
        text.rlike(_REFUND_PATTERN), _normalize_negative_zero(refund)
    ).otherwise(parse_money(text))


def is_plain_money(text: Column) -> Column:
    """Check whether the text has the format ``-$1,234.50``, where only the digits are required."""
    return text.rlike(_PLAIN_MONEY_PATTERN)


def _normalize_negative_zero(amount: Column) -> Column:
    """Convert -0.0 to 0.0 so that equal amounts hash and print identically."""
    return amount + lit(0.0)
