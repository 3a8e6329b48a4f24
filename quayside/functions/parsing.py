"""Parse dates and numbers from trimmed, untrusted strings. Invalid input yields null, not an error.

Spark's casts alone are too lenient (they accept ``1d``, ``0x1p3`` and ``inf`` as numbers), so each
value is validated against a regex first. These expressions run on every value of every row, so
they match and cast a well-formed value only once. They are also kept small: a single generated
method casts all columns of a row, and the JVM does not JIT-compile methods over 8,000 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lpad,
    nanvl,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    when,
)

# Latin-1 whitespace characters.
WHITESPACE_CHARS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# Valid acceptance dates are limited to the range of a 64-bit nanosecond timestamp.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_NUMBER_PATTERN = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_SMALL_INTEGER_PATTERN = r"^[+-]?+[0-9]{1,18}+\z"
_INT64_OVERFLOW_DIGITS = 20


def trim_padding(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def parse_date(text: Column) -> Column:
    """Parse a ``ddMMyyyy`` date, with or without its leading zero."""
    day = lpad(text.substr(-8, 2), 2, "0")
    iso_date = concat_ws("-", text.substr(-4, 4), text.substr(-6, 2), day)
    is_well_formed = text.rlike(r"^[0-9]{7,8}\z") & iso_date.between(MIN_DATE, MAX_DATE)
    return when(is_well_formed, iso_date.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_amount(text: Column, decimal_mark: str = ".") -> Column:
    """Parse a finite decimal number with optional sign and exponent as a double."""
    text = _normalize_decimal_mark(text, decimal_mark)
    # Modulo infinity leaves finite values unchanged and turns an overflow, like 1e999, into NaN.
    finite_value = nanvl(text.try_cast("double") % float("inf"), lit(None))
    return when(text.rlike(_NUMBER_PATTERN), finite_value)


def parse_id(text: Column) -> Column:
    """Parse a number at full precision and truncate toward zero. Return null on int64 overflow."""
    digits = when(text.rlike(_SMALL_INTEGER_PATTERN), text).when(
        text.rlike(_NUMBER_PATTERN), _extract_integer_part(text)
    )
    return digits.try_cast("long")


def parse_code(text: Column, decimal_mark: str = ".") -> Column:
    """Parse a number and round it half to even. Return null on int64 overflow."""
    normalized = _normalize_decimal_mark(text, decimal_mark)
    rounded = bround(normalized.try_cast("decimal(38,19)")).try_cast("long")
    # Skip the decimal cast for tiny values like 1e-999999999, where it would expand every zero.
    rounded = when(F.abs(normalized.try_cast("double")) < 0.25, 0).otherwise(rounded)
    integer_fast_path = when(text.rlike(_SMALL_INTEGER_PATTERN), text.cast("long"))
    return integer_fast_path.when(normalized.rlike(_NUMBER_PATTERN), rounded)


def text_shape(text: Column) -> Column:
    """Mask each digit as ``9`` and each run of ASCII letters as ``A``."""
    return regexp_replace(regexp_replace(text, "[A-Za-z]+", "A"), "[0-9]", "9")


def _normalize_decimal_mark(text: Column, decimal_mark: str) -> Column:
    return text if decimal_mark == "." else replace(text, lit(decimal_mark), lit("."))


def _extract_integer_part(text: Column) -> Column:
    """Extract the integer part, applying the exponent to the string since a cast would round."""
    significand = regexp_replace(text, r"^[-+0.]+|\.|[eE].*", "")
    scale = length(regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = concat(regexp_extract(text, "[eE](.*)", 1), lit(".0")).try_cast("double")
    num_digits = length(significand) - scale + exponent
    num_digits = greatest(least(num_digits, lit(_INT64_OVERFLOW_DIGITS)), lit(0)).cast(
        "int"
    )
    signed_zero = when(text.startswith("-"), "-0").otherwise("0")
    return concat(signed_zero, rpad(significand, num_digits, "0"))
