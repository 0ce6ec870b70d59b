"""DuckDB SQL for the exact values that :mod:`wardmart.queries.estimates` approximates."""

from wardmart.queries.warehouse_sql import PAYMENT_TYPE, with_warehouse_ctes, union_all
from wardmart.sources.schemas import APPOINTMENTS, BILLING, FEEDS

EXACT_FEED_PROFILE = union_all(f"""
    SELECT '{feed.table}' AS source_table, '{column}' AS column_name,
           count({column}) AS filled_count, count(DISTINCT {column}) AS distinct_values
    FROM {feed.table}""" for feed in FEEDS for column in feed.columns)

EXACT_MONTHLY_PATIENTS = with_warehouse_ctes("""
SELECT department, month_start, count() AS appointments, count(DISTINCT patient_id) AS patients
FROM (SELECT *, date_trunc('month', appt_date)::DATE AS month_start FROM clean_appointments
      WHERE appt_date NOTNULL AND department NOTNULL)
GROUP BY CUBE (department, month_start) HAVING appointments > 0""")

SORTED_BILL_AMOUNTS = with_warehouse_ctes(f"""
SELECT department, {PAYMENT_TYPE} AS payment_type, list(net_amount ORDER BY net_amount) AS amounts
FROM billing_master WHERE net_amount NOTNULL GROUP BY ALL""")

HEAVY_PATIENTS = union_all(
    f"""
    SELECT '{feed.table}' AS source_table, patient_id, count() AS approx_rows,
           (sum(count()) OVER ())::BIGINT AS total_rows
    FROM {feed.table} WHERE patient_id NOTNULL GROUP BY patient_id
    QUALIFY approx_rows * 500 >= total_rows"""
    for feed in (APPOINTMENTS, *BILLING.feeds)
)
