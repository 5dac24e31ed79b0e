"""Column rules for raw sales and credit-report text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in expressions, so the rules run inside whole-stage code generation and
give the same answer whether or not ANSI mode is on (guards come first and the
casts are ``try_cast``).
"""

from __future__ import annotations

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal number as typed by people: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Whole number: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Only ASCII digits.
DIGITS_PATTERN = r"^[0-9]+$"
# Consultation time as the bureau writes it.
CONSULTED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

QUANTITY_TYPE = DecimalType(10, 2)
PRICE_TYPE = DecimalType(16, 6)
LINE_TOTAL_TYPE = DecimalType(16, 6)
# Wide enough to hold any typed measure without rounding it; the product of
# two of these is computed exactly by Spark and rounded once to 6 places.
_EXACT_OPERAND = DecimalType(38, 18)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed around typed values: space, tab, LF, CR, FF and VT.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_spaces(c: Column | str) -> Column:
    """Trim leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_integer(c: Column | str) -> Column:
    """Text to bigint: trimmed optional sign and digits within 64 bits, else NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def normalize_id(c: Column | str) -> Column:
    """National ID text without leading zeros ('000' gives '0'); NULL unless all digits.

    The result stays text, so IDs of any length never overflow.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(DIGITS_PATTERN), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


def is_number(c: Column | str) -> Column:
    return strip_spaces(c).rlike(NUMBER_PATTERN)


def parse_decimal(c: Column | str, dtype: DecimalType) -> Column:
    """Text to a decimal of ``dtype``, rounded half away from zero.

    NULL for text that is not a plain decimal number (exponents, commas,
    currency signs, words, empty, NULL) and for values that need more integer
    digits than ``dtype`` holds.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(dtype))


def parse_quantity(c: Column | str) -> Column:
    return parse_decimal(c, QUANTITY_TYPE)


def parse_unit_price(c: Column | str) -> Column:
    return parse_decimal(c, PRICE_TYPE)


def line_total(price_text: Column | str, quantity_text: Column | str) -> Column:
    """Exact product of the unrounded price and quantity texts, rounded once to 6 places.

    NULL when either text is not a number, when either typed measure is NULL
    (too many integer digits) or when the total needs more than 10 integer digits.
    """
    price_ok = parse_unit_price(price_text).isNotNull()
    qty_ok = parse_quantity(quantity_text).isNotNull()
    exact = strip_spaces(price_text).try_cast(_EXACT_OPERAND) * strip_spaces(quantity_text).try_cast(
        _EXACT_OPERAND
    )
    return F.when(price_ok & qty_ok, exact.try_cast(LINE_TOTAL_TYPE))


def full_name(given: Column | str, first: Column | str, second: Column | str) -> Column:
    """Three name parts joined by single spaces; NULL if any part is NULL."""
    return F.concat(_col(given), F.lit(" "), _col(first), F.lit(" "), _col(second))


def parse_consulted_at(c: Column | str) -> Column:
    """Consultation time ``YYYY-MM-DDTHH:MM:SS`` read as UTC; NULL for other forms or invalid times.

    The UTC offset is part of the parsed text, so the session time zone does not matter.
    """
    t = _col(c)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(t.rlike(CONSULTED_AT_PATTERN), parsed)


def business_day(source_file: Column | str) -> Column:
    """Date written as 8 digits YYYYMMDD right after the first '_' of a file name; NULL if absent or invalid."""
    digits = F.regexp_extract(_col(source_file), r"^[^_]*_([0-9]{8})", 1)
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of each text (Spark has no built-in for it); NULL stays NULL.

    An Arrow-batched pandas UDF; the body is defined here so it ships to the
    Python workers by value.
    """

    @F.pandas_udf("string")
    def to_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return to_nfc(_col(c))


def fold_name(c: Column | str) -> Column:
    """Canonical form of a product name: NFC, lower case, white-space runs to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(nfc(_col(c))), r"[ \t\r\n]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
