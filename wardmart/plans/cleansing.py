"""Cleansing rules for each feed, and quarantine rules for invalid rows in dirty feeds.

Trusted feeds are only standardised; dirty feeds are also repaired. Ids are never altered, not even
trimmed, because two ids that differ in any way may be two different records.
"""

import operator
from collections.abc import Callable
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, trim

from wardmart.functions.amounts import net_amount, parse_amount, null_if_negative
from wardmart.functions.contacts import repair_email, validate_phone
from wardmart.functions.dates import (
    is_impossible_day_first,
    parse_date,
    parse_mixed_date,
)
from wardmart.functions.text import (
    normalize_category,
    tidy_lower,
    tidy_title,
    tidy_upper,
)
from wardmart.sources.schemas import (
    AMOUNT_COLUMNS,
    APPOINTMENTS,
    DIRTY_BILLING,
    DIRTY_PATIENTS,
    NET_AMOUNT_COMPONENTS,
    PATIENTS,
    TRUSTED_BILLING,
    TRUSTED_PATIENTS,
    Entity,
    Feed,
)

Rule = Callable[[Column], Column]

# The accepted values of each category. Anything else becomes UNKNOWN.
GENDERS = {"M": "MALE", "MALE": "MALE", "F": "FEMALE", "FEMALE": "FEMALE"}
PAYMENT_MODES = ("CASH", "CARD", "UPI", "INSURANCE")
STATUSES = ("SCHEDULED", "COMPLETED", "CANCELLED", "NO-SHOW")

# Values of the data_source lineage column on cleaned patients and bills.
TRUSTED_SOURCE = "clean_source"
DIRTY_SOURCE = "dirty_source"
_DATA_SOURCES = {
    TRUSTED_PATIENTS: TRUSTED_SOURCE,
    TRUSTED_BILLING: TRUSTED_SOURCE,
    DIRTY_PATIENTS: DIRTY_SOURCE,
    DIRTY_BILLING: DIRTY_SOURCE,
}


def column_rules(feed: Feed, amount_scale: int = 0) -> dict[str, Rule]:
    """Return the feed's cleansing rules by column. Columns without a rule are left unchanged."""
    patient_rules: dict[str, Rule] = {
        "full_name": trim,
        "dob": parse_date,
        "gender": partial(normalize_category, vocabulary=GENDERS),
        "email": tidy_lower,
        "city": tidy_title,
        "state": tidy_title,
        "registration_date": parse_date,
    }
    patient_repairs = {
        "dob": parse_mixed_date,
        "phone": validate_phone,
        "email": repair_email,
    }
    appointment_rules: dict[str, Rule] = {
        "appt_date": parse_date,
        "doctor_name": tidy_title,
        "department": tidy_title,
        "slot": trim,
        "status": allowed_values_rule(STATUSES),
    }
    billing_rules: dict[str, Rule] = {
        "bill_date": parse_date,
        "service_code": tidy_upper,
        "service_desc": trim,
        "department": tidy_title,
        **dict.fromkeys(AMOUNT_COLUMNS, partial(parse_amount, scale=amount_scale)),
        "payment_mode": tidy_upper,
        "insurer_name": trim,
    }
    return {
        TRUSTED_PATIENTS: patient_rules,
        DIRTY_PATIENTS: patient_rules | patient_repairs,
        APPOINTMENTS: appointment_rules,
        TRUSTED_BILLING: billing_rules,
        DIRTY_BILLING: billing_rules
        | {"payment_mode": allowed_values_rule(PAYMENT_MODES)},
    }[feed]


def standardise(staged: DataFrame, feed: Feed, amount_scale: int = 0) -> DataFrame:
    """Apply the feed's rules to a batch or streaming DataFrame. Other columns pass through."""
    return reduce(DataFrame.withColumns, _build_projections(feed, amount_scale), staged)


def has_required_ids(feed: Feed) -> Column:
    """Return whether all required ids are non-null. Blank ids count as present."""
    return reduce(operator.and_, map(isnotnull, feed.required))


def clean(staged: DataFrame, feed: Feed, amount_scale: int = 0) -> DataFrame:
    """Drop rows missing ids, standardise the rest and add ``data_source`` to patients and bills."""
    rows_with_ids = staged.select(*feed.columns).filter(has_required_ids(feed))
    cleaned = standardise(rows_with_ids, feed, amount_scale)
    if feed in _DATA_SOURCES:
        return cleaned.withColumn("data_source", lit(_DATA_SOURCES[feed]))
    return cleaned


def fails_validation(entity: Entity, amount_scale: int = 0) -> Column:
    """Return whether a raw row of the dirty feed belongs in the error table. Never null.

    A row fails if its id is null, if it is a patient with an impossible day-first birth date, or
    if it is a bill whose gross amount is negative after rounding.
    """
    if entity == PATIENTS:
        is_invalid = is_impossible_day_first(col("dob"))
    else:
        is_invalid = parse_amount(col("gross_amount"), amount_scale) < 0
    return isnull(entity.id) | is_invalid.eqNullSafe(True)


def quarantine(dirty_df: DataFrame, entity: Entity, amount_scale: int = 0) -> DataFrame:
    """Return a dirty feed's invalid rows, unmodified so they can be corrected at the source."""
    return dirty_df.select(*entity.dirty.columns).filter(
        fails_validation(entity, amount_scale)
    )


def allowed_values_rule(values: tuple[str, ...]) -> Rule:
    """Build a rule that accepts the given upper-case values and maps all others to UNKNOWN."""
    return partial(normalize_category, vocabulary={value: value for value in values})


@cache
def _build_projections(feed: Feed, amount_scale: int) -> tuple[dict[str, Column], ...]:
    """Return the feed's rules as successive projections, so each amount is parsed only once."""
    parsed = {
        name: rule(col(name)) for name, rule in column_rules(feed, amount_scale).items()
    }
    if feed != DIRTY_BILLING:
        return (parsed,)
    non_negative = {name: null_if_negative(col(name)) for name in NET_AMOUNT_COMPONENTS}
    return (
        parsed,
        non_negative,
        {"net_amount": net_amount(*map(col, NET_AMOUNT_COMPONENTS))},
    )
