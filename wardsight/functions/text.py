"""Column expressions for splitting CSV lines and for parsing and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# By default, Spark's CSV writer trims values and escapes quotes with a backslash.
STANDARD_CSV_OUTPUT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_TRIM_CHARS = "".join(map(chr, range(0x21)))

# Matches a comma and the following field. An unclosed quote extends to the end of the line.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?+)?+[^,]*+)'

_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain spaces or dots."""
    return "`" + name.replace("`", "``") + "`"


def trim_field(text: Column) -> Column:
    """Strip spaces and control characters, up to U+0020, from both ends. Null becomes empty."""
    return btrim(coalesce(text, lit("")), lit(_TRIM_CHARS))


def split_csv(line: Column) -> Column:
    """Split a CSV line, keeping quotes. Unlike ``from_csv``, this preserves the field count."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_CSV_FIELD_PATTERN)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field returned by ``split_csv``."""
    # Drop the enclosing quotes, unescape doubled quotes, and keep any text after the closing quote.
    unquoted = regexp_replace(field, r'(?s)\A"|"(")|"(.*)', "$1$2")
    return when(field.startswith('"'), unquoted).otherwise(field)


def quote_if_needed(value: Column) -> Column:
    """Quote and escape a value for CSV if it contains a quote, comma or line break."""
    quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(r'[",\r\n]'), quoted_value).otherwise(value)


def csv_field(fields: Column, index: int) -> Column:
    """Return the unquoted, trimmed ``split_csv`` field at a 0-based index, or empty if missing."""
    return trim_field(unquote(get(fields, index)))


def is_finite(number: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite. Null stays null."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def parse_amount(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Return null if invalid.

    A cast alone would also accept ``1d``, ``0x1p3`` and ``inf``.
    """
    return when(
        text.rlike(rf"\A[+-]?{_DECIMAL_PATTERN}\z"),
        finite_or_null(text.try_cast("double")),
    )


def parse_statistic(text: Column) -> Column:
    """Parse a decimal number, ``NaN`` or ``Infinity``. Return null if invalid."""
    return when(
        text.rlike(rf"\A[+-]?(?:{_DECIMAL_PATTERN}|NaN|Infinity)\z"),
        text.try_cast("double"),
    )


def parse_flag(text: Column) -> Column:
    """Return true only for ``true``, ignoring case. A cast would also accept ``yes`` and ``1``."""
    return text.rlike(r"(?i)\Atrue\z")


def six_decimals(number: Column) -> Column:
    """Format a number with six decimal places, rounded half up."""
    # The decimal cast is twice as fast as ``format_string``, but cannot hold NaN or huge numbers.
    decimal_text = number.try_cast("decimal(38, 6)").cast("string")
    return coalesce(decimal_text, format_string("%.6f", number))
