"""Split delimited lines into fields.

A field that starts with a double quote extends to its closing quote, or to the end of the input if
unclosed. Within it, separators are literal and a doubled quote is an escaped quote. Other quotes
and backslashes are literal. Text after a closing quote is kept as part of the field.

The readers, file audits and record repair share these expressions so that they parse every line
consistently. Spark's CSV reader does not expose a line's field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Field values treated as null, matched before trimming.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or only spaces and tabs, and therefore not a record."""
    # Blank lines sort before "!", so the comparison short-circuits the regex for most lines.
    return (line < "!") & line.rlike(r"^[ \t]*+\z")


def split_fields(
    line: Column, separator: str, fields_needed: int | None = None
) -> Column:
    """Split a line into raw fields, keeping quotes. Any past ``fields_needed`` may stay unsplit."""
    limit = -1 if fields_needed is None else fields_needed + 1
    escaped_sep = _escape_separator(separator)
    quote_aware_fields = regexp_extract_all(
        concat(lit(separator), line),
        lit(f"{escaped_sep}({_field_pattern(escaped_sep)})"),
        1,
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, escaped_sep, limit)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside."""
    content = regexp_extract(field, f'^"({_QUOTED_TEXT})', 1)
    suffix = regexp_replace(field, f'^"{_QUOTED_TEXT}"?', "")
    unquoted = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def normalize_nulls(column: str) -> Column:
    """Replace empty strings and the other ``NULL_MARKERS`` in a string column with null."""
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"if(`{column}` IN ({markers_sql}), NULL, `{column}`)")


def has_unclosed_quote(line: Column, separator: str) -> Column:
    """Check whether a line ends in an unterminated quoted field."""
    escaped_sep = _escape_separator(separator)
    unclosed_pattern = (
        rf'^(?:{_field_pattern(escaped_sep)}{escaped_sep})*+"{_QUOTED_TEXT}\z'
    )
    return line.contains('"') & line.rlike(unclosed_pattern)


def _field_pattern(escaped_sep: str) -> str:
    return f'(?:"{_QUOTED_TEXT}"?+)?+[^{escaped_sep}]*+'


def _escape_separator(separator: str) -> str:
    return separator if separator.isalnum() else "\\" + separator
