"""The results of :mod:`wardmart.queries.star` in DuckDB SQL."""

from wardmart.queries.warehouse_sql import (
    CSV_LINES,
    KPI_CTES,
    STAGING_FROM_FILES,
    TABLE_CTES,
    with_warehouse_ctes,
    union_all,
)
from wardmart.sources.schemas import FEEDS

# Everything that a full build makes, and the money column of those relations that have one.
RELATIONS = {
    **{feed.table: None for feed in FEEDS},
    "quarantine_patients": None,
    "quarantine_billing": None,
    "clean_appointments": None,
    "patients_master": None,
    "billing_master": "net_amount",
    "dim_patient": None,
    "dim_doctor": None,
    "fact_appointment": None,
    "fact_billing": "net_amount",
    "kpi_dept_appt_summary": None,
    "kpi_daily_opd_trend": None,
    "kpi_revenue_by_dept": "net_revenue",
    "kpi_patient_utilization": "lifetime_revenue",
    "kpi_insurance_mix": "total_revenue",
}

DIM_PATIENT = with_warehouse_ctes("FROM dim_patient")
DIM_DOCTOR = with_warehouse_ctes("FROM dim_doctor")
FACT_APPOINTMENT = with_warehouse_ctes("FROM fact_appointment")
FACT_BILLING = with_warehouse_ctes("FROM fact_billing")

DEDUPLICATED_DIM_DOCTOR = with_warehouse_ctes(
    """
SELECT dense_rank() OVER (ORDER BY doctor_id) AS doctor_key,
       doctor_id, doctor_name, department, NULL::VARCHAR AS specialization
FROM clean_appointments WHERE doctor_id NOTNULL
GROUP BY doctor_id, doctor_name, department
QUALIFY rank() OVER (PARTITION BY doctor_id ORDER BY count() DESC, doctor_name, department) = 1"""
)

ORPHAN_FACT_ROWS = with_warehouse_ctes("""
SELECT 'bill_patient' AS check_name, bill_key AS fact_key, bill_id AS record_id,
       bill_date AS fact_date
FROM fact_billing ANTI JOIN dim_patient USING (patient_key)
UNION ALL
SELECT 'appointment_patient', appt_key, appt_id, appt_date
FROM fact_appointment ANTI JOIN dim_patient USING (patient_key)
UNION ALL
SELECT 'appointment_doctor', appt_key, appt_id, appt_date
FROM fact_appointment ANTI JOIN dim_doctor USING (doctor_key)""")

FACT_KEY_PROFILES = """
SELECT 'fact_appointment' AS relation_name,
       count() AS row_count,
       count(DISTINCT appt_id) AS distinct_ids,
       coalesce(max(appt_key), 0) AS max_key,
       count() - count(patient_key) AS missing_patient_keys,
       count() - count(doctor_key) AS missing_doctor_keys
FROM fact_appointment
UNION ALL
SELECT 'fact_billing', count(), count(DISTINCT bill_id), coalesce(max(bill_key), 0),
       count() - count(patient_key), 0
FROM fact_billing"""

STAR_SCHEMA_BUILD = with_warehouse_ctes(f"""
{FACT_KEY_PROFILES}
UNION ALL
SELECT 'dim_patient', count(), count(DISTINCT patient_id), coalesce(max(patient_key), 0), 0, 0
FROM dim_patient
UNION ALL
SELECT 'dim_doctor', count(), count(DISTINCT doctor_id), coalesce(max(doctor_key), 0), 0, 0
FROM dim_doctor""")

# All that cluster_facts_by_date returns but file_count, which depends on the size of the cluster.
FACT_TOTALS_BY_DATE = with_warehouse_ctes("""
SELECT 'fact_billing' AS fact_name, bill_date AS fact_date, count() AS row_count,
       min(bill_key) AS min_key, max(bill_key) AS max_key, sum(net_amount) AS net_total
FROM fact_billing GROUP BY bill_date
UNION ALL
SELECT 'fact_appointment', appt_date, count(), min(appt_key), max(appt_key), NULL
FROM fact_appointment GROUP BY appt_date""")

WAREHOUSE_FULL_BUILD = f"WITH {CSV_LINES}, {STAGING_FROM_FILES}, {TABLE_CTES}, {KPI_CTES}" + union_all(
    f"""
    SELECT '{name}' AS relation_name, count() AS row_count,
           sum({money or "NULL"}::DECIMAL(38, 0)) AS amount_total
    FROM {name}""" for name, money in RELATIONS.items()
)
