"""Validation, repair and masking of phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, right, when

from wardmart.functions.text import matches, tidy_lower

# The mobile number format, the obfuscated "@" found in source data, and the PII mask formats.
MOBILE_NUMBER_PATTERN = r"[6-9]\d{9}"
OBFUSCATED_AT_SIGN = "[at]"
PHONE_MASK = "XXXXXX"
VISIBLE_PHONE_CHARACTERS = 4
EMAIL_MASK = "***@***.com"


def is_valid_phone(phone: Column) -> Column:
    """Check whether the untrimmed value is ten ASCII digits starting with 6 to 9."""
    return matches(phone, MOBILE_NUMBER_PATTERN)


def validate_phone(phone: Column) -> Column:
    """Return the phone number if it is valid, otherwise null."""
    return when(is_valid_phone(phone), phone)


def restore_at_sign(email: Column) -> Column:
    """Replace every literal ``[at]`` with ``@``."""
    return replace(email, lit(OBFUSCATED_AT_SIGN), lit("@"))


def repair_email(email: Column) -> Column:
    """Trim, lowercase and restore an obfuscated ``@``. The result is not validated."""
    return restore_at_sign(tidy_lower(email))


def mask_phone(phone: Column) -> Column:
    """Mask all but the last four characters, preserving nulls."""
    return concat(lit(PHONE_MASK), right(phone, lit(VISIBLE_PHONE_CHARACTERS)))


def mask_email(_email: Column) -> Column:
    """Return a constant mask, which also hides whether the address is null."""
    return lit(EMAIL_MASK)
