"""Normalization of free text and categorical values. Trimming strips only spaces (U+0020)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    initcap,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    overlay,
    split,
    substring,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "UNKNOWN"

# The few letters whose title case is not their upper case, such as ß, ǆ and ﬁ.
_TITLECASE_EXCEPTIONS = "".join(
    c for c in map(chr, range(0x10000)) if c.lower().upper() != c.title()
)
# Java's regex engine scans this character class linearly, so rule out ASCII characters first.
_TITLECASE_EXCEPTION_PATTERN = rf"\P{{ASCII}}(?<=[{_TITLECASE_EXCEPTIONS}])"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``^...$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def tidy_upper(text: Column) -> Column:
    """Trim and uppercase a string, such as a code."""
    return upper(trim(text))


def tidy_lower(text: Column) -> Column:
    """Trim and lowercase a string, such as an email address."""
    return lower(trim(text))


def tidy_title(text: Column) -> Column:
    """Trim and capitalize each space-separated word of a string, such as a place name.

    ``initcap`` uses title case rather than uppercase, such as Ss for ß, so strings
    containing such characters are processed word by word.
    """
    words = transform(
        split(tidy_lower(text), " "),
        lambda word: overlay(word, upper(substring(word, 1, 1)), 1, 1),
    )
    is_initcap_safe = (octet_length(text) == length(text)) | ~text.rlike(
        _TITLECASE_EXCEPTION_PATTERN
    )
    return when(is_initcap_safe, initcap(trim(text))).otherwise(array_join(words, " "))


def normalize_category(
    text: Column, vocabulary: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Look up the trimmed, uppercased text, returning ``default`` for null or unmapped values."""
    lookup = create_map(*(lit(word) for entry in vocabulary.items() for word in entry))
    return coalesce(try_element_at(lookup, tidy_upper(text)), lit(default))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
