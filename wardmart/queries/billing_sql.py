"""DuckDB reference SQL for :mod:`wardmart.queries.billing`."""

from wardmart.queries.warehouse_sql import (
    PAYMENT_TYPE,
    clean_dirty_bills,
    with_warehouse_ctes,
    payment_mode,
    ratio,
    clean_trusted_bills,
)

BILL_RECORDS = with_warehouse_ctes(
    "FROM clean_billing_trusted UNION ALL FROM clean_billing_dirty"
)

BILLS_TO_REVIEW = with_warehouse_ctes("""
FROM billing_master
WHERE (net_amount >= 0) IS NOT TRUE
   OR payment_mode = 'INSURANCE' AND ifnull(insurer_name, '') = ''""")

UNUSUALLY_PAID_BILLS = with_warehouse_ctes(f"""
FROM billing_master WHERE {payment_mode("payment_mode")} = 'UNKNOWN'""")

BILL_PAYMENT_TYPES = with_warehouse_ctes(f"""
SELECT bill_id, payment_mode, {PAYMENT_TYPE} AS payment_type FROM fact_billing""")

BILL_PATIENT_KEYS = with_warehouse_ctes(
    """
SELECT bill_id, patient_id, patient_key FROM fact_billing JOIN billing_master USING (bill_id)"""
)

RECOMPUTED_NETS = f"""
SELECT bill_id, COLUMNS('_amount') FROM ({clean_dirty_bills("stg_billing_dirty", scale=2)})"""

TRUSTED_NET_GAPS = f"""
SELECT bill_id, COLUMNS('_amount'),
       net_amount - ifnull(gross_amount, 0) + ifnull(discount_amount, 0) - ifnull(tax_amount, 0)
           AS gap
FROM ({clean_trusted_bills("stg_billing_clean", scale=2)}) WHERE gap != 0"""

SERVICE_CATALOGUE = (
    f"SELECT DISTINCT service_code, service_desc, department FROM ({BILL_RECORDS})"
)

DIM_SERVICE = f"""
SELECT rank() OVER (ORDER BY service_code, service_desc, department) AS service_key, *
FROM ({SERVICE_CATALOGUE})"""

SERVICE_REVENUE = with_warehouse_ctes(f"""
SELECT service_code, sum(net_amount) AS net_revenue,
       {ratio("net_revenue", "count(net_amount)")} AS avg_bill_value,
       max(bill_date) AS last_bill_date
FROM billing_master GROUP BY service_code""")

PAYMENT_TYPE_TOTALS = with_warehouse_ctes(f"""
SELECT {PAYMENT_TYPE} AS payment_type,
       count() AS row_count, count(net_amount) AS priced, sum(net_amount) AS revenue
FROM fact_billing GROUP BY payment_type""")

DEPARTMENT_REVENUE_SHARES = with_warehouse_ctes(f"""
SELECT department, sum(net_amount) AS revenue,
       {ratio("100 * revenue", "(SELECT sum(net_amount) FROM billing_master)")} AS revenue_share
FROM billing_master GROUP BY department""")

DEPARTMENT_DISCOUNT_RATES = with_warehouse_ctes(f"""
SELECT department, {ratio("100 * sum(discount_amount)", "sum(gross_amount)")} AS discount_rate
FROM billing_master WHERE gross_amount NOTNULL GROUP BY department""")
