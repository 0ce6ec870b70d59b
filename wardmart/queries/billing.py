"""Operational queries and aggregates for the billing office."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_subtract

from wardmart.functions.amounts import net_amount, percentage, ratio
from wardmart.functions.text import empty_to_null
from wardmart.operators.numbering import number_rows
from wardmart.operators.totals import share_of_total
from wardmart.plans import kpis, star
from wardmart.plans.cleansing import PAYMENT_MODES
from wardmart.plans.staging import Staging
from wardmart.policy import Policy
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import (
    AMOUNT_COLUMNS,
    BILLING,
    NET_AMOUNT_COMPONENTS,
    PATIENTS,
)

_SERVICE_COLUMNS = ("service_code", "service_desc", "department")
_CENT_PRECISION_POLICY = Policy(amount_scale=2)


def bill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records of both billing feeds, before deduplication into the master."""
    return Staging.at(spark, data_dir).records(BILLING)


def bills_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills with a negative or null net amount, and insurance claims without an insurer."""
    net = col("net_amount")
    has_no_insurer = empty_to_null(col("insurer_name")).isNull()
    is_claim_without_insurer = (col("payment_mode") == "INSURANCE") & has_no_insurer
    return _read_billing_master(spark, data_dir).filter(
        (net < 0) | net.isNull() | is_claim_without_insurer
    )


def unusually_paid_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills with a null or invalid payment mode."""
    mode = col("payment_mode")
    return _read_billing_master(spark, data_dir).filter(
        mode.isNull() | ~mode.isin(*PAYMENT_MODES)
    )


def bill_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill with its payment type, as classified by the insurance mix KPI."""
    return _read_billing_master(spark, data_dir).select(
        "bill_id", "payment_mode", kpis.payment_type()
    )


def bill_patient_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's patient id and surrogate key. The fact table stores only the key."""
    patients = star.assign_patient_keys(
        Staging.at(spark, data_dir).master_ids(PATIENTS), ScratchSpace(spark)
    )
    keyed_bills = star.with_patient_key(_read_billing_master(spark, data_dir), patients)
    return keyed_bills.select("bill_id", "patient_id", "patient_key")


def recomputed_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dirty bill's valid amounts and recomputed net amount, at cent precision."""
    dirty_bills = Staging.at(spark, data_dir, _CENT_PRECISION_POLICY).cleaned(
        BILLING.dirty
    )
    return dirty_bills.select("bill_id", *AMOUNT_COLUMNS)


def trusted_net_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trusted bills whose net amount, accepted as supplied, does not match its components."""
    trusted_bills = Staging.at(spark, data_dir, _CENT_PRECISION_POLICY).cleaned(
        BILLING.trusted
    )
    discrepancy = try_subtract(
        "net_amount", net_amount(*map(col, NET_AMOUNT_COMPONENTS))
    )
    return trusted_bills.select(
        "bill_id", *AMOUNT_COLUMNS, discrepancy.alias("gap")
    ).filter("gap != 0")


def service_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct service code, description and department combinations across both feeds."""
    return bill_records(spark, data_dir).select(*_SERVICE_COLUMNS).distinct()


def dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension from the service catalogue, with gap-free surrogate keys."""
    services = service_catalogue(spark, data_dir)
    return number_rows(services, "service_key", _SERVICE_COLUMNS, ScratchSpace(spark))


def service_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue, average bill value and latest bill date per service."""
    return (
        _read_billing_master(spark, data_dir)
        .groupBy("service_code")
        .agg(
            F.sum("net_amount").alias("net_revenue"),
            ratio(F.sum("net_amount"), count("net_amount")).alias("avg_bill_value"),
            F.max("bill_date").alias("last_bill_date"),
        )
    )


def payment_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insurance mix KPI's underlying totals, with row and non-null amount counts."""
    return kpis.payment_totals(_read_billing_master(spark, data_dir))


def department_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing department's share of total revenue."""
    totals = kpis.bill_totals(_read_billing_master(spark, data_dir), "department")
    return totals.select(
        "department", "revenue", share_of_total("revenue").alias("revenue_share")
    )


def department_discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute discounts as a percentage of the gross amount per department."""
    discount_rate = percentage(F.sum("discount_amount"), F.sum("gross_amount"))
    bills_with_gross = _read_billing_master(spark, data_dir).dropna(
        subset=["gross_amount"]
    )
    return bills_with_gross.groupBy("department").agg(
        discount_rate.alias("discount_rate")
    )


def _read_billing_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging.at(spark, data_dir).master(BILLING)
