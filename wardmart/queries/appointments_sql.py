"""DuckDB reference SQL for :mod:`wardmart.queries.appointments`."""

from wardmart.queries.star_sql import DEDUPLICATED_DIM_DOCTOR
from wardmart.queries.warehouse_sql import (
    with_warehouse_ctes,
    clean_trusted_appointments,
)

AGENDA = (
    with_warehouse_ctes("FROM clean_appointments")
    + " ORDER BY appt_date, slot, appt_id"
)

LATEST_KNOWN = with_warehouse_ctes(f"""
WITH later AS ({clean_trusted_appointments("stg_appointments_reload")})
SELECT DISTINCT ON (appt_id) *
FROM (SELECT *, 1::BIGINT AS priority FROM later
      UNION ALL
      SELECT *, 2 FROM clean_appointments ANTI JOIN later USING (appt_id))
ORDER BY ALL""")

STATUS_COUNTS = with_warehouse_ctes("""
SELECT department, status, count() AS appointments, count(doctor_id) AS with_doctor
FROM clean_appointments GROUP BY ALL""")

MONTHLY_OUTCOMES = with_warehouse_ctes("""
SELECT date_trunc('month', appt_date)::DATE AS month_start,
       count() FILTER (status = 'SCHEDULED') AS scheduled,
       count() FILTER (status = 'COMPLETED') AS completed,
       count() FILTER (status = 'CANCELLED') AS cancelled,
       count() FILTER (status = 'NO-SHOW') AS no_show
FROM clean_appointments GROUP BY ALL""")

DOCTORS_ON_DUTY = with_warehouse_ctes("""
SELECT department, appt_date, count(DISTINCT doctor_id) AS doctors
FROM clean_appointments GROUP BY ALL""")

DOCTOR_ROSTER = with_warehouse_ctes(f"""
SELECT doctor_id, doctor.doctor_name, doctor.department,
       min(appt_date) AS first_date, max(appt_date) AS last_date
FROM ({DEDUPLICATED_DIM_DOCTOR}) AS doctor JOIN clean_appointments USING (doctor_id)
GROUP BY ALL""")
