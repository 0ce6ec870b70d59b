"""DuckDB reference SQL for :mod:`wardmart.queries.changes`."""

from wardmart.queries.warehouse_sql import (
    KPI_CTES,
    billing_master,
    select_valid_records,
    with_warehouse_ctes,
    clean_trusted_appointments,
    union_all,
)
from wardmart.sources.schemas import (
    APPOINTMENT_FACT,
    BILLING,
    BILLING_COLUMNS,
    BILLING_FACT,
    Fact,
    Feed,
)


def latest_changes_sql(fact: Fact, condition: str = "true") -> str:
    """Build SQL that selects the latest change per id among those matching ``condition``."""
    return f"""
    SELECT DISTINCT ON ({fact.id}) * FROM {fact.change_log} WHERE {condition}
    ORDER BY commit_seq DESC, action DESC, {", ".join(fact.image[1:])}"""


def merged_fact_sql(fact: Fact, changes_sql: str, added_keys: str = "") -> str:
    """Build SQL for the fact after upserting the INSERT rows of ``changes_sql``.

    ``added_keys`` holds the select expressions that populate the foreign keys of new rows.
    """
    updates = ", ".join(
        f"if(change.action ISNULL, fact.{column}, change.{column}) AS {column}"
        for column in fact.updatable
    )
    return f"""
    WITH change AS (FROM ({changes_sql}) WHERE action = 'INSERT')
    SELECT fact.* REPLACE ({updates}) FROM {fact.table} AS fact LEFT JOIN change USING ({fact.id})
    UNION ALL BY NAME
    SELECT (SELECT count() FROM {fact.table}) + rank() OVER (ORDER BY {fact.id}) AS {fact.key},
           {fact.id}, {", ".join(fact.updatable)}, {added_keys}
    FROM change ANTI JOIN {fact.table} USING ({fact.id})"""


def over_merged_facts(query: str, condition: str = "true") -> str:
    """Like ``with_warehouse_ctes``, but the facts and KPIs reflect the latest merged changes."""
    return with_warehouse_ctes(f"""
    WITH appointments AS ({merged_fact_sql(APPOINTMENT_FACT, latest_changes_sql(APPOINTMENT_FACT, condition))}),
         bills AS ({merged_fact_sql(BILLING_FACT, latest_changes_sql(BILLING_FACT, condition))})
    FROM (WITH fact_appointment AS (FROM appointments), fact_billing AS (FROM bills), {KPI_CTES}
          {query})""")


def _diff_sql(before: str, after: str) -> str:
    return with_warehouse_ctes(f"""
    WITH earlier AS ({before}), later AS ({after})
    SELECT 'INSERT' AS action, * FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT 'DELETE', * FROM (FROM earlier EXCEPT ALL FROM later)""")


def with_landed(feed: Feed) -> str:
    """Build SQL that unions a feed's staging table with its valid landed records."""
    return f"(FROM {feed.table} UNION ALL {select_valid_records(feed)})"


BILLS_AFTER_DELIVERY = billing_master(*map(with_landed, BILLING.feeds))
_PATIENT_KEY = (
    "(SELECT patient_key FROM dim_patient WHERE patient_id = change.patient_id)"
)
_DOCTOR_KEY = (
    "(SELECT min(doctor_key) FROM dim_doctor WHERE doctor_id = change.doctor_id)"
)

CHANGE_FEED_APPOINTMENTS = _diff_sql(
    "FROM clean_appointments", clean_trusted_appointments("stg_appointments_reload")
)

CHANGE_FEED_BILLING = _diff_sql(
    "SELECT * EXCLUDE (priority, rn) FROM billing_master",
    f"SELECT * EXCLUDE (priority, rn) FROM ({BILLS_AFTER_DELIVERY})",
)

APPOINTMENTS_AFTER_EXPORT = clean_trusted_appointments("stg_appointments_reload")

CHANGED_APPOINTMENT_IDS = f"""
SELECT appt_id,
       count() FILTER (action = 'INSERT') AS inserts, count() FILTER (action = 'DELETE') AS deletes
FROM ({CHANGE_FEED_APPOINTMENTS}) GROUP BY appt_id"""

PENDING_BILL_UPSERTS = f"""
SELECT * EXCLUDE (committed_at) FROM ({latest_changes_sql(BILLING_FACT)}) WHERE action = 'INSERT'"""

MERGE_APPOINTMENTS = over_merged_facts("FROM fact_appointment")
MERGE_BILLING = over_merged_facts("FROM fact_billing")

MERGE_APPOINTMENTS_RESOLVED_KEYS = with_warehouse_ctes(
    merged_fact_sql(
        APPOINTMENT_FACT,
        latest_changes_sql(APPOINTMENT_FACT),
        added_keys=f"{_PATIENT_KEY} AS patient_key, {_DOCTOR_KEY} AS doctor_key",
    )
)

MERGE_BILLING_WITH_DELETES = with_warehouse_ctes(f"""
SELECT bill.* REPLACE (if(change.action ISNULL, bill.patient_key, {_PATIENT_KEY}) AS patient_key)
FROM ({merged_fact_sql(BILLING_FACT, latest_changes_sql(BILLING_FACT))}) AS bill
LEFT JOIN ({latest_changes_sql(BILLING_FACT)}) AS change USING (bill_id)
WHERE change.action IS DISTINCT FROM 'DELETE'""")

KPI_REPORT = """
SELECT 'kpi_dept_appt_summary' AS view_name, department AS group_label,
       total_appointments AS volume, no_shows, NULL AS revenue, completion_rate AS ratio
FROM kpi_dept_appt_summary
UNION ALL
SELECT 'kpi_daily_opd_trend', appt_date::VARCHAR, total_visits, no_shows, NULL,
       avg_appointments_per_doctor
FROM kpi_daily_opd_trend
UNION ALL
SELECT 'kpi_revenue_by_dept', department, total_bills, NULL, net_revenue, avg_bill_value
FROM kpi_revenue_by_dept
UNION ALL
SELECT 'kpi_patient_utilization', patient_id, total_visits, NULL, lifetime_revenue, NULL
FROM kpi_patient_utilization
UNION ALL
SELECT 'kpi_insurance_mix', payment_type, total_transactions, NULL, total_revenue,
       revenue_percentage
FROM kpi_insurance_mix"""

KPI_VIEWS_AFTER_MERGE = over_merged_facts(KPI_REPORT)


def _drift_queries(fact: Fact, amount_expr: str, *dimensions: str) -> list[str]:
    from_clause = f"{fact.table} AS fact JOIN ({latest_changes_sql(fact)}) AS change USING ({fact.id})"
    deleted_sql = f"""
    SELECT '{fact.table}' AS fact_name, {fact.key} AS fact_key, 'DELETED' AS finding,
           {fact.id} AS record_id, NULL::VARCHAR AS stored_id, NULL::VARCHAR AS source_id,
           {amount_expr} AS net_amount
    FROM {from_clause} WHERE action = 'DELETE'"""
    return [deleted_sql] + [
        f"""
        SELECT '{fact.table}', {fact.key}, 'OTHER_{dimension.upper()}', {fact.id},
               stored.{dimension}_id, change.{dimension}_id, {amount_expr}
        FROM {from_clause} JOIN dim_{dimension} AS stored USING ({dimension}_key)
        WHERE action = 'INSERT' AND stored.{dimension}_id IS DISTINCT FROM change.{dimension}_id"""
        for dimension in dimensions
    ]


FACT_DRIFT_REPORT = over_merged_facts(
    union_all(
        _drift_queries(BILLING_FACT, "fact.net_amount", "patient")
        + _drift_queries(APPOINTMENT_FACT, "NULL", "patient", "doctor")
    )
)

REFRESH_RUN_HISTORY = with_warehouse_ctes(
    union_all(
        f"""
        WITH outcome AS (
            SELECT time_bucket(INTERVAL 5 MINUTE, committed_at) AS run_start, {fact.id} AS id,
                   count() AS change_rows,
                   first(action ORDER BY commit_seq DESC, action DESC) = 'INSERT' AS applied
            FROM {fact.change_log} GROUP BY ALL),
        flagged AS (
            SELECT *, id IN (SELECT {fact.id} FROM {baseline_table}) OR EXISTS (
                       FROM outcome AS earlier
                       WHERE earlier.id = outcome.id AND earlier.applied
                         AND earlier.run_start < outcome.run_start) AS known
            FROM outcome)
        SELECT '{fact.table}' AS fact_name, run_start,
               sum(change_rows)::BIGINT AS change_rows,
               count() FILTER (applied AND NOT known) AS ids_inserted,
               count() FILTER (applied AND known) AS ids_updated,
               count() FILTER (NOT applied) AS ids_ignored
        FROM flagged GROUP BY run_start"""
        for fact, baseline_table in (
            (APPOINTMENT_FACT, "clean_appointments"),
            (BILLING_FACT, "billing_master"),
        )
    )
)

BILL_VERSION_HISTORY = f"""
WITH version AS (
    SELECT DISTINCT ON (bill_id, commit_seq) * FROM billing_changes WHERE action = 'INSERT'
    ORDER BY committed_at, {", ".join(BILLING_COLUMNS[1:])}),
ending AS (
    SELECT bill_id, commit_seq,
           lead(min(committed_at)) OVER (PARTITION BY bill_id ORDER BY commit_seq) AS valid_to
    FROM billing_changes GROUP BY bill_id, commit_seq)
SELECT bill_id, rank() OVER (PARTITION BY bill_id ORDER BY commit_seq) AS version_no, commit_seq,
       committed_at AS valid_from, valid_to, valid_to ISNULL AS is_current,
       bill_date, net_amount, payment_mode
FROM version JOIN ending USING (bill_id, commit_seq)"""
