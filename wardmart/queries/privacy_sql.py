"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.privacy`."""

from wardmart.queries.star_sql import RELATIONS
from wardmart.queries.warehouse_sql import with_warehouse_ctes, union_all

MASKED_PHONE = "'XXXXXX' || phone[-4:]"
MASKED_EMAIL = "'***@***.com'"

_TABLES_WITH_CONTACTS = (
    "stg_patients_clean",
    "stg_patients_dirty",
    "quarantine_patients",
    "patients_master",
    "dim_patient",
)


def _contact_exposure_sql(
    role: str, dataset: str, phone: str = "NULL", email: str = "NULL"
) -> str:
    has_contacts = dataset in _TABLES_WITH_CONTACTS
    return f"""
    SELECT '{role}' AS role_name, '{dataset}' AS dataset, count() AS row_count,
           {f"count(DISTINCT {phone})" if has_contacts else "NULL"} AS distinct_phones,
           {f"count(DISTINCT {email})" if has_contacts else "NULL"} AS distinct_emails
    FROM {dataset}"""


APPLY_MASKING = with_warehouse_ctes(f"""
SELECT 'ADMIN_ROLE' AS role_name, * FROM dim_patient
UNION ALL
SELECT 'ANALYST_ROLE', * REPLACE ({MASKED_PHONE} AS phone, {MASKED_EMAIL} AS email)
FROM dim_patient""")

_PATIENTS_WITHOUT_CONTACTS = """
SELECT * EXCLUDE (patient_key, dob, phone, email, registration_date) FROM dim_patient"""

DOCTOR_PATIENT_VIEW = with_warehouse_ctes(_PATIENTS_WITHOUT_CONTACTS)

ROLE_EXTRACTS = with_warehouse_ctes(
    f"WITH doctor_patient_view AS ({_PATIENTS_WITHOUT_CONTACTS})"
    + union_all(
        [
            *(
                _contact_exposure_sql("ADMIN_ROLE", name, "phone", "email")
                for name in RELATIONS
            ),
            *(
                _contact_exposure_sql("ANALYST_ROLE", name, MASKED_PHONE, MASKED_EMAIL)
                for name in RELATIONS
            ),
            _contact_exposure_sql("DOCTOR_ROLE", "fact_appointment"),
            _contact_exposure_sql("DOCTOR_ROLE", "doctor_patient_view"),
        ]
    )
)
