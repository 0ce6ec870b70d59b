"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.kpis`."""

from wardmart.queries.star_sql import DEDUPLICATED_DIM_DOCTOR
from wardmart.queries.warehouse_sql import with_warehouse_ctes, ratio

_PATIENTS_WITH_TOTALS = """(
    SELECT *,
           (SELECT count() FROM fact_appointment WHERE patient_key = patient.patient_key)
               AS total_visits,
           (SELECT max(appt_date) FROM fact_appointment WHERE patient_key = patient.patient_key)
               AS last_visit_date,
           (SELECT count() FROM fact_billing WHERE patient_key = patient.patient_key)
               AS total_bills,
           (SELECT sum(net_amount) FROM fact_billing WHERE patient_key = patient.patient_key)
               AS lifetime_revenue
    FROM dim_patient AS patient)"""

DEPT_APPT_SUMMARY = with_warehouse_ctes("FROM kpi_dept_appt_summary")
DAILY_OPD_TREND = (
    with_warehouse_ctes("FROM kpi_daily_opd_trend") + " ORDER BY appt_date"
)
REVENUE_BY_DEPT = with_warehouse_ctes("FROM kpi_revenue_by_dept")
PATIENT_UTILIZATION = with_warehouse_ctes("FROM kpi_patient_utilization")
INSURANCE_MIX = with_warehouse_ctes("FROM kpi_insurance_mix")

REVENUE_BY_USUAL_DEPT = with_warehouse_ctes(f"""
SELECT doctor.department, sum(net_amount) AS net_revenue, count() AS total_bills,
       {ratio("net_revenue", "count(net_amount)")} AS avg_bill_value
FROM ({DEDUPLICATED_DIM_DOCTOR}) AS doctor JOIN clean_appointments USING (doctor_id)
JOIN dim_patient USING (patient_id) JOIN fact_billing USING (patient_key)
GROUP BY doctor.department""")

REVENUE_BY_BILLED_DEPT = with_warehouse_ctes(f"""
SELECT department, sum(net_amount) AS net_revenue, count() AS total_bills,
       {ratio("net_revenue", "count(net_amount)")} AS avg_bill_value
FROM billing_master GROUP BY department""")

PATIENT_UTILIZATION_COUNTED_ONCE = with_warehouse_ctes(f"""
SELECT patient_id, full_name, total_visits, last_visit_date, lifetime_revenue
FROM {_PATIENTS_WITH_TOTALS}""")

PATIENT_ACTIVITY = with_warehouse_ctes(f"""
SELECT patient_id, full_name, gender, city, state,
       total_visits, last_visit_date, total_bills, lifetime_revenue
FROM {_PATIENTS_WITH_TOTALS}""")

REGIONAL_UTILIZATION = with_warehouse_ctes(f"""
SELECT state, city, gender,
       count() AS patients,
       count() FILTER (total_visits > 0) AS active_patients,
       sum(total_visits)::BIGINT AS total_visits,
       sum(lifetime_revenue) AS net_revenue,
       {ratio("net_revenue", "patients")} AS revenue_per_patient
FROM {_PATIENTS_WITH_TOTALS} GROUP BY state, city, gender""")
