"""DuckDB SQL equivalents of the final results of :mod:`wardmart.queries.streams`.

Both refreshed fact tables assign surrogate keys to new rows as if all changes arrived in a
single micro-batch.
"""

from wardmart.queries.changes_sql import over_merged_facts
from wardmart.queries.star_sql import FACT_KEY_PROFILES
from wardmart.queries.warehouse_sql import day, with_warehouse_ctes

_INSERTS_ONLY = "action = 'INSERT'"

INCREMENTAL_REFRESH_APPOINTMENTS = over_merged_facts(
    "FROM fact_appointment", _INSERTS_ONLY
)
INCREMENTAL_REFRESH_BILLING = over_merged_facts("FROM fact_billing", _INSERTS_ONLY)
REFRESH_BOTH_FACTS = over_merged_facts(FACT_KEY_PROFILES, _INSERTS_ONLY)
DAILY_OPD_TREND = over_merged_facts("FROM kpi_daily_opd_trend", _INSERTS_ONLY)
INSURANCE_MIX = over_merged_facts("FROM kpi_insurance_mix", _INSERTS_ONLY)

PATIENTS_MASTER = with_warehouse_ctes(
    "SELECT * EXCLUDE (priority, rn) FROM patients_master"
)

BILLING_VALIDATION = with_warehouse_ctes(f"""
SELECT bill_date,
       count(received) AS received_rows,
       count(accepted) AS accepted_rows,
       count(quarantined) AS quarantined_rows,
       coalesce(sum(net_amount), 0) AS accepted_net
FROM (SELECT {day("bill_date")} AS bill_date, true AS received FROM stg_billing_dirty
      UNION ALL BY NAME
      SELECT bill_date, true AS accepted, net_amount FROM clean_billing_dirty
      UNION ALL BY NAME
      SELECT {day("bill_date")} AS bill_date, true AS quarantined FROM quarantine_billing)
GROUP BY bill_date""")

REVENUE_MOVEMENT = """
SELECT time_bucket(INTERVAL 5 MINUTE, committed_at) AS window_start,
       count() FILTER (action = 'INSERT') AS inserts,
       count() FILTER (action = 'DELETE') AS deletes,
       coalesce(sum(net_amount) FILTER (action = 'INSERT'), 0) AS net_added,
       coalesce(sum(net_amount) FILTER (action = 'DELETE'), 0) AS net_removed,
       net_added - net_removed AS net_change
FROM (SELECT DISTINCT * FROM billing_changes) GROUP BY window_start"""
