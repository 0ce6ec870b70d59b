"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.identity`."""

from wardmart.queries.warehouse_sql import with_warehouse_ctes
from wardmart.sources.schemas import PATIENTS


def _is_usable_sql(field: str) -> str:
    return f"{field}::VARCHAR != '{'UNKNOWN' if field == 'gender' else ''}'"


_CHOSEN_FIELDS = ", ".join(
    f"first({field} ORDER BY ({_is_usable_sql(field)}) IS NOT TRUE, place) AS {field}"
    for field in PATIENTS.attributes
)
_FILLED_FIELD_COUNT = " + ".join(
    f"if(min(place) FILTER ({_is_usable_sql(field)}) > 1, 1, 0)"
    for field in PATIENTS.attributes
)

GOLDEN_RECORD = with_warehouse_ctes(f"""
SELECT patient_id, {_CHOSEN_FIELDS},
       count() AS source_rows, ({_FILLED_FIELD_COUNT})::BIGINT AS filled_fields
FROM (SELECT *, row_number() OVER (
                    PARTITION BY patient_id
                    ORDER BY data_source, {", ".join(PATIENTS.attributes)}) AS place
      FROM (FROM clean_patients_trusted UNION ALL FROM clean_patients_dirty))
GROUP BY patient_id""")

# DuckDB's levenshtein counts bytes, so first re-encode each name pair with one byte per character.
DUPLICATE_CANDIDATES = with_warehouse_ctes("""
WITH person AS (
    SELECT patient_id, dob, city, string_split(lower(full_name), '') AS letters
    FROM patients_master WHERE city != '' AND full_name != ''),
pair AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, dob, city,
           a.letters AS first_name, b.letters AS second_name,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM person AS a JOIN person AS b USING (dob, city) WHERE a.patient_id < b.patient_id)
SELECT patient_id_a, patient_id_b, dob, city,
       levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN first_name], ''),
                   array_to_string([chr(list_position(alphabet, c)) FOR c IN second_name], ''))
           AS name_distance
FROM pair WHERE name_distance <= 2""")

IDENTITY_CLUSTERS = with_warehouse_ctes("""
WITH RECURSIVE contact AS (
    SELECT patient_id, kind, value FROM patients_master UNPIVOT (value FOR kind IN (phone, email))
    WHERE value != '' QUALIFY count() OVER (PARTITION BY kind, value) <= 20),
link AS (
    SELECT a.patient_id AS reached, b.patient_id AS neighbour
    FROM contact AS a JOIN contact AS b USING (kind, value)),
reach AS (
    SELECT patient_id, patient_id AS reached FROM patients_master
    UNION
    SELECT patient_id, neighbour FROM reach JOIN link USING (reached))
SELECT patient_id, min(reached) AS cluster_id, count() AS cluster_size
FROM reach GROUP BY patient_id""")
