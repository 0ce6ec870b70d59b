"""DuckDB SQL equivalents of the queries in :mod:`wardmart.queries.loading`."""

from wardmart.queries.quality_sql import STAGED_COLUMN_FILL
from wardmart.queries.warehouse_sql import (
    CSV_LINES,
    STAGING_FROM_FILES,
    select_valid_records,
    with_warehouse_ctes,
    union_all,
)
from wardmart.sources.schemas import APPOINTMENTS, BILLING, FEEDS, PATIENTS, Feed


def _loaded_records_sql(*feeds: Feed) -> str:
    return with_warehouse_ctes(
        union_all(select_valid_records(feed, "file_name", "feed") for feed in feeds)
    )


STAGE_LIST = """
SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, max(landed_at) AS landed_at
FROM landing_lines GROUP BY file_name"""

INGEST_FEED_FILES = with_warehouse_ctes("""
SELECT file_name, feed,
       count() FILTER (line_no != 1) AS rows_parsed,
       count() FILTER (line_no != 1 AND reason ISNULL) AS rows_loaded,
       rows_parsed - rows_loaded AS rows_rejected,
       CASE 0 WHEN rows_rejected THEN 'LOADED'
              WHEN rows_loaded THEN 'LOAD_FAILED'
              ELSE 'PARTIALLY_LOADED' END AS load_status
FROM csv_lines GROUP BY file_name, feed""")

STREAM_FILE_INGEST = with_warehouse_ctes("""
SELECT feed, file_name, fields[1] AS record_id, len(fields) - list_count(fields) AS null_fields
FROM csv_lines WHERE line_no != 1 AND reason ISNULL""")

LOAD_PATIENT_FILES = _loaded_records_sql(*PATIENTS.feeds)
LOAD_APPOINTMENT_FILES = _loaded_records_sql(APPOINTMENTS)
LOAD_BILLING_FILES = _loaded_records_sql(*BILLING.feeds)

_FEED_NAMES = "|".join(feed.name for feed in FEEDS)
LOAD_NAMED_FILES = with_warehouse_ctes(
    """
    SELECT file_name, 'stg_' || nullif(feed, '') AS staging_table,
           count() FILTER (line_no != 1 AND reason ISNULL) AS rows_loaded,
           count() FILTER (line_no != 1 AND reason != 'UNKNOWN_FEED') AS rows_rejected,
           sum(if(line_no != 1 AND reason ISNULL, len(fields) - list_count(fields), 0))::BIGINT
               AS null_fields
    FROM csv_lines GROUP BY file_name, feed""",
    rf"""landing_lines AS (
        SELECT * REPLACE (
            regexp_extract(file_name, '^({_FEED_NAMES})_.*\d{{4}}-\d\d-\d\d\.csv$', 1) AS feed)
        FROM landing_lines)""",
)

LOAD_REJECTED_LINES = with_warehouse_ctes("""
SELECT file_name, line_no, feed, line_text, reason
FROM csv_lines WHERE line_no != 1 AND reason NOTNULL""")

LOADED_COLUMN_FILL = f"WITH {CSV_LINES}, {STAGING_FROM_FILES} {STAGED_COLUMN_FILL}"

REJECTION_SUMMARY = f"""
SELECT feed, reason, count() AS lines, count(DISTINCT file_name) AS files
FROM ({LOAD_REJECTED_LINES}) GROUP BY feed, reason"""
