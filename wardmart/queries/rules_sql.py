"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.rules`."""

from collections.abc import Callable

from wardmart.queries import warehouse_sql as sql
from wardmart.queries.privacy_sql import MASKED_EMAIL, MASKED_PHONE
from wardmart.queries.quality_sql import rule_mapping_sql
from wardmart.sources.schemas import AMOUNT_COLUMNS, FEEDS, NET_AMOUNT_COMPONENTS

_DATE_COLUMNS = ("dob", "registration_date", "appt_date", "bill_date")


def _build_rule_profile_sql(rule: Callable[[str], str], *columns: str) -> str:
    return sql.union_all(
        rule_mapping_sql(feed.table, column, rule(column))
        for feed in FEEDS
        for column in columns
        if column in feed.columns
    )


TRIMMING = _build_rule_profile_sql(
    sql.trimmed, "full_name", "slot", "service_desc", "insurer_name"
)
CASE_NORMALIZATION = sql.union_all(
    [
        _build_rule_profile_sql(
            lambda raw: f"upper({sql.trimmed(raw)})", "service_code", "payment_mode"
        ),
        _build_rule_profile_sql(lambda raw: f"lower({sql.trimmed(raw)})", "email"),
    ]
)
TITLE_CASING = _build_rule_profile_sql(
    sql.titled, "city", "state", "department", "doctor_name"
)
PAYMENT_MODE_VALIDATION = _build_rule_profile_sql(sql.payment_mode, "payment_mode")
DATE_PARSING = _build_rule_profile_sql(sql.day, *_DATE_COLUMNS)
DAY_FIRST_PARSING = _build_rule_profile_sql(sql.day_first, *_DATE_COLUMNS)
MIXED_DATE_PARSING = _build_rule_profile_sql(
    lambda raw: f"ifnull({sql.day_first(raw)}, {sql.day(raw)})", "dob"
)
AMOUNT_PARSING = _build_rule_profile_sql(sql.amount, *AMOUNT_COLUMNS)
AMOUNT_VALIDATION = _build_rule_profile_sql(sql.valid_amount, *NET_AMOUNT_COMPONENTS)
AMOUNT_DEFAULTING = _build_rule_profile_sql(
    lambda raw: f"greatest({sql.amount(raw)}, 0)", *NET_AMOUNT_COMPONENTS
)
PHONE_VALIDATION = _build_rule_profile_sql(sql.valid_phone, "phone")
AT_SIGN_REPLACEMENT = _build_rule_profile_sql(
    lambda raw: f"{raw}.replace('[at]', '@')", "email"
)
EMAIL_REPAIR = _build_rule_profile_sql(
    lambda raw: f"{sql.trimmed(raw)}.lower().replace('[at]', '@')", "email"
)
PHONE_MASKING = _build_rule_profile_sql(lambda _raw: MASKED_PHONE, "phone")
EMAIL_MASKING = _build_rule_profile_sql(lambda _raw: MASKED_EMAIL, "email")
