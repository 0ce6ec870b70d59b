"""Date parsing that returns null for invalid dates instead of failing the job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, try_to_date, when

from wardmart.functions.text import matches

_YEAR_PATTERN = r"(?!0000)\d{4}"


class DateFormat(NamedTuple):
    """A Spark date pattern and the regex a string must match to be parsed with it."""

    pattern: str
    shape: str


ISO = DateFormat("yyyy-M-d", rf"{_YEAR_PATTERN}-\d\d?-\d\d?")
MONTH_FIRST = DateFormat("M/d/yyyy", rf"\d\d?/\d\d?/{_YEAR_PATTERN}")
MONTH_NAME = DateFormat("d-MMM-yyyy", rf"\d\d?-[A-Za-z]{{3}}-{_YEAR_PATTERN}")
DAY_FIRST = DateFormat("dd/MM/yyyy", rf"\d\d/\d\d/{_YEAR_PATTERN}")

DEFAULT_FORMATS = (ISO, MONTH_FIRST, MONTH_NAME)


def parse_date(text: Column, formats: Sequence[DateFormat] = DEFAULT_FORMATS) -> Column:
    """Parse the full, untrimmed string with the first format that yields a valid date."""
    return coalesce(*(_parse_with_format(text, date_format) for date_format in formats))


def parse_mixed_date(text: Column) -> Column:
    """Parse a date as ``dd/MM/yyyy``, falling back to the default formats."""
    return parse_date(text, (DAY_FIRST, *DEFAULT_FORMATS))


def is_impossible_day_first(text: Column) -> Column:
    """Check whether the text matches ``nn/nn/nnnn`` but is not a valid ``dd/MM/yyyy`` date."""
    return (
        matches(text, r"\d\d/\d\d/\d{4}") & _parse_with_format(text, DAY_FIRST).isNull()
    )


def _parse_with_format(text: Column, date_format: DateFormat) -> Column:
    # Most dates are ISO, and casting those is faster than parsing with a pattern.
    if date_format == ISO:
        parsed_date = text.try_cast("date")
    else:
        parsed_date = try_to_date(text, date_format.pattern)
    return when(matches(text, date_format.shape), parsed_date)
