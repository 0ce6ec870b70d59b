"""Approximate profiles of the staged feeds."""

from pyspark.sql import DataFrame, SparkSession

from wardmart.plans import estimates
from wardmart.plans.staging import Staging
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import APPOINTMENTS, BILLING


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each staged column."""
    return estimates.estimate_feed_cardinalities(Staging.at(spark, data_dir))


def monthly_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per department and month, with subtotals and a grand total."""
    return estimates.estimate_monthly_patients(
        Staging.at(spark, data_dir).cleaned(APPOINTMENTS)
    )


def bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bill amount quantiles per department and payment type (insurance or self-pay)."""
    return estimates.estimate_bill_quantiles(
        Staging.at(spark, data_dir).master(BILLING), ScratchSpace(spark)
    )


def heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's heavy-hitter patient ids, which inflate the per-patient KPIs."""
    return estimates.find_heavy_hitter_patients(Staging.at(spark, data_dir))
