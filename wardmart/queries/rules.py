"""Profile a single rule's effect on the staged values before changing or extending it.

Each query returns ``source_table``, ``column_name``, each distinct ``raw_value``, the
``cleaned_value`` that the rule produces, and the ``row_count``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim, zeroifnull

from wardmart.functions import amounts, contacts, dates, text
from wardmart.plans import cleansing
from wardmart.plans.quality import union_feed_reports, profile_rule_mappings
from wardmart.plans.staging import Staging
from wardmart.sources.schemas import AMOUNT_COLUMNS, FEEDS, NET_AMOUNT_COMPONENTS

_DATE_COLUMNS = ("dob", "registration_date", "appt_date", "bill_date")


def profile_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trimming of spaces around free text. Tabs and non-breaking spaces are preserved."""
    return _profile_rule(
        spark, data_dir, trim, ["full_name", "slot", "service_desc", "insurer_name"]
    )


def profile_case_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trimming and case normalization: uppercase for codes, lowercase for emails."""
    codes_df = _profile_rule(
        spark, data_dir, text.tidy_upper, ["service_code", "payment_mode"]
    )
    return codes_df.unionByName(
        _profile_rule(spark, data_dir, text.tidy_lower, ["email"])
    )


def profile_title_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile title casing of city, state, department and doctor names."""
    columns = ["city", "state", "department", "doctor_name"]
    return _profile_rule(spark, data_dir, text.tidy_title, columns)


def profile_payment_mode_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the allowed payment modes on both feeds, though only the dirty feed enforces them."""
    return _profile_rule(
        spark,
        data_dir,
        cleansing.allowed_values_rule(cleansing.PAYMENT_MODES),
        ["payment_mode"],
    )


def profile_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parsing of all dates with the default formats (numeric month before day)."""
    return _profile_rule(spark, data_dir, dates.parse_date, _DATE_COLUMNS)


def profile_day_first_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile strict day-first parsing of all dates, to help identify ambiguous ones."""
    rule = partial(dates.parse_date, formats=[dates.DAY_FIRST])
    return _profile_rule(spark, data_dir, rule, _DATE_COLUMNS)


def profile_mixed_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile day-first birth date parsing in both feeds, falling back to the default formats."""
    return _profile_rule(spark, data_dir, dates.parse_mixed_date, ["dob"])


def profile_amount_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parsing of all amounts, rounded to whole units."""
    return _profile_rule(spark, data_dir, amounts.parse_amount, AMOUNT_COLUMNS)


def profile_amount_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gross, discount and tax validation, which nulls negative and unparseable values."""
    return _profile_rule(spark, data_dir, _parse_valid_amount, NET_AMOUNT_COMPONENTS)


def profile_amount_defaulting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile gross, discount and tax as used to recompute net: null or invalid values become 0."""
    return _profile_rule(
        spark,
        data_dir,
        lambda raw: zeroifnull(_parse_valid_amount(raw)),
        NET_AMOUNT_COMPONENTS,
    )


def profile_phone_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile phone validation in both feeds, which nulls anything but a valid mobile number."""
    return _profile_rule(spark, data_dir, contacts.validate_phone, ["phone"])


def profile_at_sign_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile replacing a literal ``[at]`` with ``@`` in both feeds' emails, with no other cleaning."""
    return _profile_rule(spark, data_dir, contacts.restore_at_sign, ["email"])


def profile_email_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile email repair in both feeds: trim, lowercase and restore an obfuscated ``@``."""
    return _profile_rule(spark, data_dir, contacts.repair_email, ["email"])


def profile_phone_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how staged phone numbers are masked in analyst extracts."""
    return _profile_rule(spark, data_dir, contacts.mask_phone, ["phone"])


def profile_email_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how staged emails are masked in analyst extracts."""
    return _profile_rule(spark, data_dir, contacts.mask_email, ["email"])


def _parse_valid_amount(raw: Column) -> Column:
    return amounts.null_if_negative(amounts.parse_amount(raw))


def _profile_rule(
    spark: SparkSession, data_dir: str, rule: cleansing.Rule, columns: Sequence[str]
) -> DataFrame:
    staging = Staging.at(spark, data_dir)
    columns_by_feed = {
        feed: [name for name in columns if name in feed.columns] for feed in FEEDS
    }
    return union_feed_reports(
        {
            feed: profile_rule_mappings(staging.raw(feed), columns_by_feed[feed], rule)
            for feed in FEEDS
            if columns_by_feed[feed]
        }
    )
