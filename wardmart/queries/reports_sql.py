"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.reports`."""

from wardmart.queries.warehouse_sql import with_warehouse_ctes, ratio

MONTHLY_PAYMENT_MIX = with_warehouse_ctes(f"""
SELECT *, {ratio("100 * total_revenue", "sum(total_revenue) OVER (PARTITION BY month_start)")}
              AS revenue_percentage
FROM (SELECT date_trunc('month', bill_date)::DATE AS month_start, payment_mode,
             count() AS total_transactions, sum(net_amount) AS total_revenue
      FROM billing_master GROUP BY ALL)""")

INSURER_REVENUE_SHARE = with_warehouse_ctes(f"""
SELECT *, {ratio("100 * net_revenue", "sum(net_revenue) OVER (PARTITION BY department)")}
              AS revenue_percentage
FROM (SELECT department, nullif(upper(insurer_name), '') AS insurer, count() AS total_bills,
             count(DISTINCT patient_id) AS patients, sum(net_amount) AS net_revenue
      FROM billing_master WHERE payment_mode = 'INSURANCE' GROUP BY ALL)""")

DOCTOR_WORKLOAD = with_warehouse_ctes(f"""
SELECT doctor_id, date_trunc('month', appt_date)::DATE AS month_start,
       count() AS total_appointments,
       count() FILTER (status = 'COMPLETED') AS completed_visits,
       count() FILTER (status = 'NO-SHOW') AS no_shows,
       count(DISTINCT patient_id) AS patients,
       count(DISTINCT appt_date) AS working_days,
       count(DISTINCT (appt_date, slot)) FILTER (slot NOTNULL AND holders > 1)
           AS double_booked_slots,
       {ratio("100 * completed_visits", "total_appointments")} AS completion_rate
FROM (SELECT *, count(DISTINCT appt_id) FILTER (status != 'CANCELLED')
                    OVER (PARTITION BY doctor_id, appt_date, slot) AS holders
      FROM clean_appointments WHERE doctor_id NOTNULL AND appt_date NOTNULL)
GROUP BY doctor_id, month_start""")

SLOT_NO_SHOW_RATES = with_warehouse_ctes(f"""
SELECT department, isodow(appt_date) AS weekday, slot,
       count() AS due_visits,
       count() FILTER (status = 'NO-SHOW') AS no_shows,
       {ratio("100 * no_shows", "due_visits")} AS no_show_rate
FROM clean_appointments WHERE appt_date NOTNULL AND status IN ('COMPLETED', 'NO-SHOW')
GROUP BY department, weekday, slot""")

UNBILLED_COMPLETED_VISITS = with_warehouse_ctes(
    """
SELECT DISTINCT appt_id, patient_id, doctor_id, department, appt_date
FROM clean_appointments AS visit
WHERE status = 'COMPLETED' AND appt_date NOTNULL AND NOT EXISTS (
    FROM billing_master
    WHERE patient_id = visit.patient_id AND bill_date BETWEEN appt_date AND appt_date + 7)"""
)
