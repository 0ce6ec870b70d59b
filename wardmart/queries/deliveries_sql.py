"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.deliveries`."""

from wardmart.queries.changes_sql import (
    APPOINTMENTS_AFTER_EXPORT,
    BILLS_AFTER_DELIVERY,
    KPI_REPORT,
    merged_fact_sql,
    with_landed,
)
from wardmart.queries.warehouse_sql import (
    KPI_CTES,
    WITH_FOLLOWUPS,
    select_valid_records,
    with_warehouse_ctes,
    patients_master,
    clean_trusted_appointments,
)
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    APPOINTMENTS,
    BILLING_FACT,
    PATIENTS,
)

_DELIVERED_BILLS = merged_fact_sql(
    BILLING_FACT, f"SELECT 'INSERT' AS action, * FROM ({BILLS_AFTER_DELIVERY})"
)
BILLING_DELIVERY_TO_FACT = with_warehouse_ctes(_DELIVERED_BILLS)

_LATEST_RECORDS = f"""
SELECT DISTINCT ON (appt_id) 'INSERT' AS action, *
FROM ({clean_trusted_appointments(f"({select_valid_records(APPOINTMENTS, 'landed_at', 'file_name', 'line_no')})")})
ORDER BY landed_at DESC, file_name DESC, line_no DESC"""
_DELIVERED_APPOINTMENTS = merged_fact_sql(APPOINTMENT_FACT, _LATEST_RECORDS)
APPOINTMENT_DELIVERY_TO_FACT = with_warehouse_ctes(
    _DELIVERED_APPOINTMENTS, WITH_FOLLOWUPS
)

APPOINTMENT_EXPORT_TO_FACT = with_warehouse_ctes(
    merged_fact_sql(
        APPOINTMENT_FACT,
        f"""SELECT DISTINCT ON (appt_id) 'INSERT' AS action, *
            FROM (({APPOINTMENTS_AFTER_EXPORT}) EXCEPT ALL FROM clean_appointments) ORDER BY ALL""",
    )
)

_PATIENTS_AFTER_DELIVERY = f"""
WITH delivered AS (
    SELECT * EXCLUDE (data_source, priority, rn)
    FROM ({patients_master(*map(with_landed, PATIENTS.feeds))})),
known AS (SELECT patient_key, delivered.* FROM delivered JOIN dim_patient USING (patient_id))
SELECT *, 'SAME' AS change_type FROM (FROM known INTERSECT FROM dim_patient)
UNION ALL
SELECT *, 'CHANGED' FROM (FROM known EXCEPT FROM dim_patient)
UNION ALL
SELECT (SELECT count() FROM dim_patient) + rank() OVER (ORDER BY patient_id), *, 'NEW'
FROM delivered ANTI JOIN dim_patient USING (patient_id)"""

DIM_PATIENT_STABLE_KEYS = with_warehouse_ctes(_PATIENTS_AFTER_DELIVERY)

LATE_PATIENT_KEY_REPAIR = with_warehouse_ctes(f"""
SELECT bill_key, bill_id, patient_id, patient.patient_key, bill.net_amount,
       patient.patient_key NOTNULL AS repaired
FROM fact_billing AS bill
JOIN billing_master USING (bill_id)
LEFT JOIN ({_PATIENTS_AFTER_DELIVERY}) AS patient USING (patient_id)
WHERE bill.patient_key ISNULL""")

_DOCTORS_AFTER_DELIVERY = f"""
FROM dim_doctor
UNION ALL
SELECT (SELECT count() FROM dim_doctor) + rank() OVER (ORDER BY doctor_id, doctor_name, department),
       *, NULL
FROM (SELECT doctor_id, doctor_name, department FROM ({select_valid_records(APPOINTMENTS)})
      EXCEPT SELECT doctor_id, doctor_name, department FROM dim_doctor)"""

_REPAIRED_APPOINTMENTS = f"""
WITH lacking AS (
    SELECT appt_id, min(patient_id) AS patient_id
    FROM clean_appointments ANTI JOIN dim_patient USING (patient_id)
    GROUP BY appt_id HAVING count(DISTINCT patient_id) = 1),
doctor AS (
    SELECT doctor_id, min(doctor_key) AS doctor_key
    FROM ({_DOCTORS_AFTER_DELIVERY}) GROUP BY doctor_id)
SELECT fact.* REPLACE (ifnull(fact.patient_key, patient.patient_key) AS patient_key,
                       ifnull(fact.doctor_key, doctor.doctor_key) AS doctor_key),
       fact.patient_key ISNULL AND patient.patient_key NOTNULL
           OR fact.doctor_key ISNULL AND doctor.doctor_key NOTNULL AS repaired,
       fact.patient_key ISNULL OR fact.doctor_key ISNULL AS was_orphan
FROM ({_DELIVERED_APPOINTMENTS}) AS fact
LEFT JOIN lacking USING (appt_id)
LEFT JOIN ({_LATEST_RECORDS}) AS winner USING (appt_id)
LEFT JOIN doctor USING (doctor_id)
LEFT JOIN ({_PATIENTS_AFTER_DELIVERY}) AS patient ON patient.patient_id = if(
    appt_key > (SELECT count() FROM fact_appointment), winner.patient_id, lacking.patient_id)"""

LATE_APPOINTMENT_KEY_REPAIR = with_warehouse_ctes(
    f"""SELECT appt_key, appt_id, patient_key, doctor_key, repaired
        FROM ({_REPAIRED_APPOINTMENTS}) WHERE was_orphan""",
    WITH_FOLLOWUPS,
)

WAREHOUSE_INCREMENTAL_LOAD = with_warehouse_ctes(
    f"""
    WITH patients AS ({_PATIENTS_AFTER_DELIVERY}),
         doctors AS ({_DOCTORS_AFTER_DELIVERY}),
         appointments AS ({_REPAIRED_APPOINTMENTS}),
         bills AS (
            SELECT bill.* REPLACE (ifnull(bill.patient_key, patients.patient_key) AS patient_key)
            FROM ({_DELIVERED_BILLS}) AS bill
            JOIN ({BILLS_AFTER_DELIVERY}) USING (bill_id) LEFT JOIN patients USING (patient_id))
    FROM (WITH dim_patient AS (FROM patients), dim_doctor AS (FROM doctors),
               fact_appointment AS (FROM appointments), fact_billing AS (FROM bills), {KPI_CTES}
          {KPI_REPORT})""",
    WITH_FOLLOWUPS,
)
