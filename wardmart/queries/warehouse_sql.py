"""Cleaning rules and warehouse relations in DuckDB SQL, shared by the other SQL modules."""

from collections.abc import Iterable

from wardmart.sources.schemas import BILLING_COLUMNS, FEEDS, PATIENT_COLUMNS, Feed


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def titled(text: str) -> str:
    words = f"string_split(lower({trimmed(text)}), ' ')"
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN {words}], ' ')"


def day(text: str) -> str:
    pattern = r"\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d\d?-[A-Za-z]{3}-\d{4}"
    return _parse_date_if_matches(text, pattern, "['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y']")


def day_first(text: str) -> str:
    return _parse_date_if_matches(text, r"\d\d/\d\d/\d{4}", "'%d/%m/%Y'")


def _parse_date_if_matches(text: str, pattern: str, formats: str) -> str:
    is_well_formed = f"{text} SIMILAR TO '{pattern}' AND NOT contains({text}, '0000')"
    return f"if({is_well_formed}, try_strptime({text}, {formats})::DATE, NULL)"


def amount(text: str, scale: int = 0) -> str:
    is_numeric = rf"{text} SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"if({is_numeric}, try_cast({trimmed(text)} AS DECIMAL(38, {scale})), NULL)"


def valid_amount(text: str, scale: int = 0) -> str:
    return f"[n FOR n IN [{amount(text, scale)}] IF n >= 0][1]"


def valid_phone(text: str) -> str:
    return f"if({text} SIMILAR TO '[6-9][0-9]{{9}}', {text}, NULL)"


def gender(text: str) -> str:
    gender_map = "MAP {'M': 'MALE', 'MALE': 'MALE', 'F': 'FEMALE', 'FEMALE': 'FEMALE'}"
    return f"coalesce({gender_map}[upper({trimmed(text)})], 'UNKNOWN')"


def status(text: str) -> str:
    return _normalize_category(
        text, "['SCHEDULED', 'COMPLETED', 'CANCELLED', 'NO-SHOW']"
    )


def payment_mode(text: str) -> str:
    return _normalize_category(text, "['CASH', 'CARD', 'UPI', 'INSURANCE']")


def _normalize_category(text: str, allowed_values: str) -> str:
    return f"coalesce([v FOR v IN {allowed_values} IF v = upper({trimmed(text)})][1], 'UNKNOWN')"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL that divides two integers with exact rounding to two decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    hundredths = f"(200 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    return f"(sign({dividend}) * sign({divisor}) * ({hundredths}))::DOUBLE / 100"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def clean_trusted_patients(source: str) -> str:
    return f"""
    SELECT * REPLACE (
               {trimmed("full_name")} AS full_name,
               {day("dob")} AS dob,
               {gender("gender")} AS gender,
               lower({trimmed("email")}) AS email,
               {titled("city")} AS city,
               {titled("state")} AS state,
               {day("registration_date")} AS registration_date),
           'clean_source' AS data_source
    FROM {source} WHERE patient_id NOTNULL"""


def clean_dirty_patients(source: str) -> str:
    repaired_source = f"""(
        SELECT * REPLACE (
                   coalesce({day_first("dob")}::VARCHAR, dob) AS dob,
                   {valid_phone("phone")} AS phone,
                   lower(email).replace('[at]', '@') AS email)
        FROM {source})"""
    return f"SELECT * REPLACE ('dirty_source' AS data_source) FROM ({clean_trusted_patients(repaired_source)})"


def clean_trusted_appointments(source: str) -> str:
    return f"""
    SELECT * REPLACE (
               {day("appt_date")} AS appt_date,
               {titled("doctor_name")} AS doctor_name,
               {titled("department")} AS department,
               {trimmed("slot")} AS slot,
               {status("status")} AS status)
    FROM {source} WHERE appt_id NOTNULL AND patient_id NOTNULL"""


def clean_trusted_bills(source: str, scale: int = 0) -> str:
    return f"""
    SELECT * REPLACE (
               {day("bill_date")} AS bill_date,
               upper({trimmed("service_code")}) AS service_code,
               {trimmed("service_desc")} AS service_desc,
               {titled("department")} AS department,
               {amount("gross_amount", scale)} AS gross_amount,
               {amount("discount_amount", scale)} AS discount_amount,
               {amount("tax_amount", scale)} AS tax_amount,
               {amount("net_amount", scale)} AS net_amount,
               upper({trimmed("payment_mode")}) AS payment_mode,
               {trimmed("insurer_name")} AS insurer_name),
           'clean_source' AS data_source
    FROM {source} WHERE bill_id NOTNULL"""


def clean_dirty_bills(source: str, scale: int = 0) -> str:
    return f"""
    SELECT * REPLACE (
               if(gross_amount >= 0, gross_amount, NULL) AS gross_amount,
               if(discount_amount >= 0, discount_amount, NULL) AS discount_amount,
               if(tax_amount >= 0, tax_amount, NULL) AS tax_amount,
               greatest(gross_amount, 0) - greatest(discount_amount, 0) + greatest(tax_amount, 0)
                   AS net_amount,
               {payment_mode("payment_mode")} AS payment_mode,
               'dirty_source' AS data_source)
    FROM ({clean_trusted_bills(source, scale)})"""


def master(trusted_query: str, dirty_query: str, columns: tuple[str, ...]) -> str:
    return f"""
    SELECT DISTINCT ON ({columns[0]})
           *, if(data_source = 'clean_source', 1, 2)::BIGINT AS priority, 1::BIGINT AS rn
    FROM ({union_all([trusted_query, dirty_query])})
    ORDER BY priority, {", ".join(columns[1:])}"""


def patients_master(trusted_source: str, dirty_source: str) -> str:
    return master(
        clean_trusted_patients(trusted_source),
        clean_dirty_patients(dirty_source),
        PATIENT_COLUMNS,
    )


def billing_master(trusted_source: str, dirty_source: str, scale: int = 0) -> str:
    return master(
        clean_trusted_bills(trusted_source, scale),
        clean_dirty_bills(dirty_source, scale),
        BILLING_COLUMNS,
    )


def select_valid_records(feed: Feed, *leading_columns: str) -> str:
    """Build SQL that selects a feed's well-formed records from ``csv_lines``."""
    fields = (
        f"fields[{position}] AS {name}" for position, name in enumerate(feed.columns, 1)
    )
    return f"""
    SELECT {", ".join([*leading_columns, *fields])}
    FROM csv_lines WHERE feed = '{feed.name}' AND line_no != 1 AND reason ISNULL"""


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'
_FEED_COLUMN_COUNTS = ", ".join(f"'{feed.name}': {len(feed.columns)}" for feed in FEEDS)

CSV_LINES = f"""
csv_lines AS (
    SELECT *,
           [nullif(if(field[1] = '"', field[2:-2].replace('""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields,
           MAP {{{_FEED_COLUMN_COUNTS}}}[feed] AS width,
           CASE WHEN width ISNULL THEN 'UNKNOWN_FEED'
                WHEN line_text NOT SIMILAR TO '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*' THEN 'BAD_QUOTING'
                WHEN len(fields) < width THEN 'TOO_FEW_FIELDS'
                WHEN len(fields) > width THEN 'TOO_MANY_FIELDS' END AS reason
    FROM landing_lines)"""

WITH_FOLLOWUPS = (
    "landing_lines AS (FROM landing_lines UNION ALL FROM appointment_followup_lines)"
)

STAGING_FROM_FILES = ", ".join(
    f"{feed.table} AS ({select_valid_records(feed)})" for feed in FEEDS
)

INVALID_PATIENT_CONDITION = rf"""coalesce(
    patient_id ISNULL OR dob SIMILAR TO '\d\d/\d\d/\d{{4}}' AND {day_first("dob")} ISNULL, false)"""
INVALID_BILL_CONDITION = (
    f"coalesce(bill_id ISNULL OR {amount('gross_amount')} < 0, false)"
)
PAYMENT_TYPE = "if(payment_mode = 'INSURANCE', 'INSURANCE', 'SELF_PAY')"

TABLE_CTES = f"""
clean_patients_trusted AS ({clean_trusted_patients("stg_patients_clean")}),
clean_patients_dirty AS ({clean_dirty_patients("stg_patients_dirty")}),
clean_billing_trusted AS ({clean_trusted_bills("stg_billing_clean")}),
clean_billing_dirty AS ({clean_dirty_bills("stg_billing_dirty")}),
clean_appointments AS ({clean_trusted_appointments("stg_appointments_clean")}),
quarantine_patients AS (FROM stg_patients_dirty WHERE {INVALID_PATIENT_CONDITION}),
quarantine_billing AS (FROM stg_billing_dirty WHERE {INVALID_BILL_CONDITION}),
patients_master AS (
    {master("FROM clean_patients_trusted", "FROM clean_patients_dirty", PATIENT_COLUMNS)}),
billing_master AS (
    {master("FROM clean_billing_trusted", "FROM clean_billing_dirty", BILLING_COLUMNS)}),
dim_patient AS (
    SELECT rank() OVER (ORDER BY patient_id) AS patient_key, * EXCLUDE (data_source, priority, rn)
    FROM patients_master),
dim_doctor AS (
    SELECT rank() OVER (ORDER BY doctor_id, doctor_name, department) AS doctor_key,
           doctor_id, doctor_name, department, NULL::VARCHAR AS specialization
    FROM stg_appointments_clean GROUP BY doctor_id, doctor_name, department),
fact_appointment AS (
    SELECT row_number() OVER (ORDER BY appt_id, patient_key, doctor_key, appt_date, slot, status)
               AS appt_key,
           appt_id, patient_key, doctor_key, appt_date, slot, status
    FROM clean_appointments
    LEFT JOIN dim_patient USING (patient_id) LEFT JOIN dim_doctor USING (doctor_id)),
fact_billing AS (
    SELECT rank() OVER (ORDER BY bill_id) AS bill_key,
           bill_id, patient_key, bill_date, net_amount, payment_mode
    FROM billing_master LEFT JOIN dim_patient USING (patient_id))"""

# Join bills to appointments at row level, to cross-check the totals that the Spark
# implementation computes by multiplication.
KPI_CTES = f"""
kpi_dept_appt_summary AS (
    SELECT department,
           count() AS total_appointments,
           count() FILTER (status = 'COMPLETED') AS completed_visits,
           count() FILTER (status = 'NO-SHOW') AS no_shows,
           {ratio("100 * completed_visits", "total_appointments")} AS completion_rate
    FROM fact_appointment JOIN dim_doctor USING (doctor_key) GROUP BY department),
kpi_daily_opd_trend AS (
    SELECT appt_date,
           count() AS total_visits,
           count() FILTER (status = 'NO-SHOW') AS no_shows,
           {ratio("total_visits", "count(DISTINCT doctor_key)")} AS avg_appointments_per_doctor
    FROM fact_appointment GROUP BY appt_date),
kpi_revenue_by_dept AS (
    SELECT department,
           sum(net_amount) AS net_revenue,
           count() AS total_bills,
           {ratio("net_revenue", "count(net_amount)")} AS avg_bill_value
    FROM fact_appointment JOIN dim_doctor USING (doctor_key) JOIN fact_billing USING (patient_key)
    GROUP BY department),
kpi_patient_utilization AS (
    SELECT patient_id, full_name,
           count(appt_key) AS total_visits,
           max(appt_date) AS last_visit_date,
           sum(net_amount) AS lifetime_revenue
    FROM dim_patient
    LEFT JOIN fact_appointment USING (patient_key) LEFT JOIN fact_billing USING (patient_key)
    GROUP BY ALL),
kpi_insurance_mix AS (
    SELECT {PAYMENT_TYPE} AS payment_type,
           count() AS total_transactions,
           sum(net_amount) AS total_revenue,
           {ratio("100 * total_revenue", "(SELECT sum(net_amount) FROM fact_billing)")}
               AS revenue_percentage
    FROM fact_billing GROUP BY payment_type)"""


def with_warehouse_ctes(query: str, *input_ctes: str) -> str:
    """Wrap ``query`` with CTEs that build every warehouse relation from the input tables.

    ``input_ctes`` are CTE definitions that override input tables.
    """
    return f"WITH {', '.join([*input_ctes, CSV_LINES, TABLE_CTES, KPI_CTES])}\nSELECT * FROM ({query})"
