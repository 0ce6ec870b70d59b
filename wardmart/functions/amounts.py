"""Monetary amounts as exact decimals: lenient parsing, cleaning and exactly rounded ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    length,
    lit,
    octet_length,
    rint,
    signum,
    substring,
    try_add,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)

from wardmart.functions.text import matches

_DIGITS = r"(?:\d++(?:\.\d*+)?|\.\d++)"
# Spark's cast hangs or throws on huge exponents, so only exponents of up to four digits are cast.
_NUMBER_PATTERN = rf" *[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})? *"
_ZERO_OR_UNDERFLOW_PATTERN = (
    rf" *[+-]?(?:(?:0++(?:\.0*+)?|\.0++)[eE][+-]?\d+|{_DIGITS}[eE]-0*[1-9]\d{{4,}}) *"
)
_SPLIT_FACTOR = Decimal(10**20)


def parse_amount(text: Column, scale: int = 0) -> Column:
    """Parse a string as a decimal, rounding half away from zero to ``scale`` places.

    A sign, an exponent and surrounding spaces are allowed. Returns null for any other input or
    if the result exceeds 38 digits.
    """
    decimal_type = f"decimal(38,{scale})"
    return coalesce(
        when(
            _is_plain_decimal(text) | matches(text, _NUMBER_PATTERN),
            text.try_cast(decimal_type),
        ),
        when(matches(text, _ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(decimal_type)),
    )


def _is_plain_decimal(text: Column) -> Column:
    """Check whether the text is unpadded ASCII without an exponent, as nearly all amounts are.

    The cast alone is strict enough for these values, and skipping the regex halves the cost.
    """
    is_ascii = octet_length(text) == length(text)
    is_unpadded = (text > "!") & (substring(text, -1, 1) > "!")
    return is_ascii & is_unpadded & ~text.contains("e") & ~text.contains("E")


def null_if_negative(amount: Column) -> Column:
    """Replace negative amounts with null."""
    return when(amount >= 0, amount)


def net_amount(gross: Column, discount: Column, tax: Column) -> Column:
    """Compute ``gross - discount + tax``, treating nulls as 0. Null only on 38-digit overflow."""
    discounted = try_subtract(zeroifnull(gross), zeroifnull(discount))
    return try_add(discounted, zeroifnull(tax))


def ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """Return ``factor * numerator / denominator`` as a double, rounded exactly to two places.

    Rounds half away from zero and returns null for a zero denominator. Floating-point error would
    round 14.375 to 14.37, and decimal division rounds twice. Doubles are therefore used only to
    find the nearest rounding midpoint. Exact cross-multiplication then determines which side of
    it the quotient falls on, for operands of any size.
    """
    quotient = try_divide(numerator.cast("double") * factor, denominator.cast("double"))
    lower_hundredths = rint(F.abs(quotient) * 100 - 0.5)
    # Twice the midpoint, in hundredths. Null only where a double can barely resolve two decimals.
    twice_midpoint = ((2 * lower_hundredths + 1) * signum(denominator)).try_cast(
        "decimal(15,0)"
    )
    multiplier = (200 * factor * signum(numerator)).cast("decimal(15,0)")
    high_diff, low_diff = (
        multiplier * numerator_part - twice_midpoint * denominator_part
        for numerator_part, denominator_part in zip(
            _split_high_low(numerator), _split_high_low(denominator), strict=True
        )
    )
    # Clamping is safe: beyond these bounds, the high-order digits alone determine the sign.
    midpoint_diff = (
        greatest(least(high_diff, lit(2 * 10**15)), lit(-2 * 10**15)) * _SPLIT_FACTOR
        + low_diff
    )
    hundredths = lower_hundredths + when(midpoint_diff >= 0, 1).otherwise(0)
    return signum(quotient) * hundredths / 100 + 0.0


def _split_high_low(amount: Column) -> tuple[Column, Column]:
    """Split an amount into high- and low-order parts that multiply without precision loss."""
    divisor = lit(_SPLIT_FACTOR)
    return call_function("div", amount, divisor), (amount % divisor).cast(
        "decimal(22,2)"
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded like :func:`ratio`."""
    return ratio(part, total, factor=100)
