"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.quality`."""

from wardmart.queries.warehouse_sql import (
    amount,
    gender,
    with_warehouse_ctes,
    payment_mode,
    status,
    titled,
    trimmed,
    union_all,
    valid_amount,
)
from wardmart.sources.schemas import FEEDS, PATIENTS, Feed

_CLEANED_VIEW_BY_TABLE = {
    "stg_patients_clean": "clean_patients_trusted",
    "stg_patients_dirty": "clean_patients_dirty",
    "stg_appointments_clean": "clean_appointments",
    "stg_billing_clean": "clean_billing_trusted",
    "stg_billing_dirty": "clean_billing_dirty",
}


def rule_mapping_sql(table: str, column: str, cleaned_expr: str) -> str:
    """Build SQL that maps each distinct raw value to its ``cleaned_expr`` result and row count."""
    return f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS raw_value,
           {cleaned_expr} AS cleaned_value, row_count
    FROM (SELECT {column}, count() AS row_count FROM {table} GROUP BY {column})"""


def _column_quality_sql(feed: Feed, column: str) -> str:
    # A rule either sets values to null or fills in nulls, never both.
    required_not_null = " AND ".join(f"{name} NOTNULL" for name in feed.required)
    return f"""
    SELECT '{feed.table}' AS source_table, '{column}' AS column_name,
           count() AS row_count,
           count() - count({column}) AS null_count,
           count() FILTER ({column} SIMILAR TO ' *') AS blank_count,
           count() FILTER (' ' IN ({column}[1], {column}[-1]) AND {column} NOT SIMILAR TO ' *')
               AS padded_count,
           greatest(0, count({column}) FILTER ({required_not_null})
                       - (SELECT count({column}) FROM {_CLEANED_VIEW_BY_TABLE[feed.table]})) AS voided_count,
           max(length({column})) AS max_length
    FROM {feed.table}"""


STAGED_COLUMN_FILL = union_all(f"""
    SELECT '{feed.table}' AS source_table, '{column}' AS column_name,
           count() AS row_count, count({column}) AS filled_count
    FROM {feed.table}""" for feed in FEEDS for column in feed.columns)

FEED_QUALITY_REPORT = with_warehouse_ctes(
    union_all(
        _column_quality_sql(feed, column) for feed in FEEDS for column in feed.columns
    )
)

CATEGORY_MAPPING_AUDIT = union_all(
    [
        rule_mapping_sql("stg_patients_clean", "gender", gender("gender")),
        rule_mapping_sql("stg_patients_dirty", "gender", gender("gender")),
        rule_mapping_sql("stg_appointments_clean", "status", status("status")),
        rule_mapping_sql(
            "stg_billing_clean", "payment_mode", f"upper({trimmed('payment_mode')})"
        ),
        rule_mapping_sql(
            "stg_billing_dirty", "payment_mode", payment_mode("payment_mode")
        ),
    ]
)

BILLING_NET_AUDIT = f"""
SELECT bill_id, stated_net,
       coalesce(gross, 0) - coalesce(discount, 0) + coalesce(tax, 0) AS computed_net,
       stated_net - computed_net AS difference,
       CASE WHEN stated_net ISNULL THEN 'NO_STATED_NET'
            WHEN gross + discount + tax ISNULL THEN 'INVALID_PART'
            ELSE 'WRONG_NET' END AS cause
FROM (SELECT bill_id,
             {amount("net_amount", 2)} AS stated_net,
             {valid_amount("gross_amount", 2)} AS gross,
             {valid_amount("discount_amount", 2)} AS discount,
             {valid_amount("tax_amount", 2)} AS tax
      FROM stg_billing_dirty WHERE bill_id NOTNULL)
WHERE difference IS DISTINCT FROM 0"""

PATIENT_SOURCE_CONFLICTS = with_warehouse_ctes(
    """
    WITH
    trusted_row AS (SELECT DISTINCT ON (patient_id) * FROM clean_patients_trusted ORDER BY ALL),
    dirty_row AS (SELECT DISTINCT ON (patient_id) * FROM clean_patients_dirty ORDER BY ALL)"""
    + union_all(
        f"""
        SELECT patient_id, '{field}' AS field_name,
               trusted_row.{field}::VARCHAR AS trusted_value,
               dirty_row.{field}::VARCHAR AS dirty_value
        FROM trusted_row JOIN dirty_row USING (patient_id)
        WHERE trusted_value IS DISTINCT FROM dirty_value"""
        for field in PATIENTS.attributes
    )
)

DOCTOR_SPELLING_CONFLICTS = with_warehouse_ctes(
    f"""
SELECT *, appointments * (raw_variants - 1) AS surplus_fact_rows
FROM (SELECT doctor_id,
             count() AS raw_variants,
             count(DISTINCT [{titled("doctor_name")}, {titled("department")}]) AS cleaned_variants,
             (SELECT count() FROM clean_appointments WHERE doctor_id = dim_doctor.doctor_id)
                 AS appointments
      FROM dim_doctor WHERE doctor_id NOTNULL GROUP BY doctor_id HAVING raw_variants > 1)"""
)

REPEATED_ID_REPORT = union_all(
    f"""
    SELECT '{feed.table}' AS source_table, {feed.id} AS record_id,
           count() AS row_count, count(DISTINCT staged) AS version_count
    FROM {feed.table} AS staged WHERE {feed.id} NOTNULL GROUP BY {feed.id} HAVING row_count > 1"""
    for feed in FEEDS
)
