"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.patients`."""

from wardmart.queries.privacy_sql import MASKED_PHONE
from wardmart.queries.warehouse_sql import with_warehouse_ctes, valid_phone

PATIENT_RECORDS = with_warehouse_ctes("""
SELECT *, if(data_source = 'clean_source', 1, 2)::BIGINT AS priority
FROM (FROM clean_patients_trusted UNION ALL FROM clean_patients_dirty)""")

FEED_OVERLAP = with_warehouse_ctes("""
SELECT in_trusted, in_dirty, count() AS patients
FROM (SELECT (patient_id IN (SELECT patient_id FROM clean_patients_trusted)) AS in_trusted,
             (patient_id IN (SELECT patient_id FROM clean_patients_dirty)) AS in_dirty
      FROM dim_patient)
GROUP BY ALL""")

UNREACHABLE_BY_PHONE = with_warehouse_ctes(
    f"""
SELECT patient_id, full_name, phone, email FROM dim_patient WHERE {valid_phone("phone")} ISNULL"""
)

MASKED_PHONE_CROWDS = with_warehouse_ctes(
    f"""
SELECT {MASKED_PHONE} AS masked_phone, count() AS patients FROM dim_patient GROUP BY ALL"""
)
