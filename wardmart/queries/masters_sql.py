"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.masters`."""

from wardmart.queries.warehouse_sql import (
    INVALID_BILL_CONDITION,
    INVALID_PATIENT_CONDITION,
    billing_master,
    with_warehouse_ctes,
    patients_master,
    union_all,
)
from wardmart.sources.schemas import ENTITIES

STAGED_APPOINTMENTS = "SELECT * FROM stg_appointments_clean"
APPOINTMENTS_WITH_IDS = f"{STAGED_APPOINTMENTS} WHERE appt_id || patient_id NOTNULL"

CLEANED_VIEW_SIZES = with_warehouse_ctes(
    union_all(
        f"SELECT '{view}' AS view_name, count() AS row_count FROM {view}"
        for entity in ENTITIES
        for view in (f"clean_{entity.name}_trusted", f"clean_{entity.name}_dirty")
    )
)

CLEAN_PATIENTS_TRUSTED = with_warehouse_ctes("FROM clean_patients_trusted")
CLEAN_PATIENTS_DIRTY = with_warehouse_ctes("FROM clean_patients_dirty")
CLEAN_BILLING_TRUSTED = with_warehouse_ctes("FROM clean_billing_trusted")
CLEAN_BILLING_DIRTY = with_warehouse_ctes("FROM clean_billing_dirty")
CLEAN_APPOINTMENTS = with_warehouse_ctes("FROM clean_appointments")
QUARANTINE_PATIENTS = with_warehouse_ctes("FROM quarantine_patients")
QUARANTINE_BILLING = with_warehouse_ctes("FROM quarantine_billing")
PATIENTS_MASTER = with_warehouse_ctes("FROM patients_master")
BILLING_MASTER = with_warehouse_ctes("FROM billing_master")

BILLING_MASTER_CENTS = f"""
SELECT * EXCLUDE (priority, rn)
FROM ({billing_master("stg_billing_clean", "stg_billing_dirty", scale=2)})"""

MASTERS_WITHOUT_QUARANTINED = f"""
WITH valid_patients AS (FROM stg_patients_dirty WHERE NOT {INVALID_PATIENT_CONDITION}),
     valid_bills AS (FROM stg_billing_dirty WHERE NOT {INVALID_BILL_CONDITION})
SELECT 'bill' AS entity, bill_id AS record_id, data_source, bill_date AS record_date, net_amount
FROM ({billing_master("stg_billing_clean", "valid_bills")})
UNION ALL
SELECT 'patient', patient_id, data_source, dob, NULL
FROM ({patients_master("stg_patients_clean", "valid_patients")})"""

MASTER_DATA_BUILD = with_warehouse_ctes(
    union_all(
        f"""
        WITH won AS (FROM {entity.master_table} WHERE priority = {priority})
        SELECT '{feed.table}' AS source_table,
               count() AS staged_rows,
               count() - count({feed.id}) AS missing_id_rows,
               count({feed.id}) - (SELECT count() FROM won) AS superseded_rows,
               (SELECT count() FROM won) AS master_rows,
               (SELECT count() FROM quarantine_{entity.name} WHERE {feed == entity.dirty})
                   AS quarantined_rows
        FROM {feed.table}"""
        for entity in ENTITIES
        for priority, feed in enumerate(entity.feeds, 1)
    )
)
