"""Strict validation and parsing of single-line CSV records.

A field that starts with a double quote extends to its closing quote and may contain commas and
doubled quotes. Other quotes and backslashes are treated literally, and nothing is trimmed.

Spark's CSV reader is not used because it tolerates invalid quoting and skips blank lines, so
malformed records would be silently loaded or dropped instead of being reported.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from wardmart.functions.text import matches

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def csv_error_reason(line: Column, field_count: int) -> Column:
    """Return an error code, or null if the line is a valid record of ``field_count`` fields."""

    def has_delimiter_count(quantifier: str) -> Column:
        return matches(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+")

    # Fast path: most lines have no quotes, and counting commas is much cheaper than the regex.
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    is_valid_unquoted = ~line.contains('"') & (comma_count == field_count - 1)
    return (
        when(is_valid_unquoted | has_delimiter_count(f"{{{field_count - 1}}}"), None)
        .when(has_delimiter_count(f"{{0,{field_count - 1}}}"), "TOO_FEW_FIELDS")
        .when(has_delimiter_count("*"), "TOO_MANY_FIELDS")
        .otherwise("BAD_QUOTING")
    )


def parse_csv_fields(line: Column) -> Column:
    """Parse a well-formed CSV line into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
