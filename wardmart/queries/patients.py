"""Operational reports for maintaining the patient registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, isnull

from wardmart.functions.contacts import is_valid_phone, mask_phone
from wardmart.plans.cleansing import DIRTY_SOURCE, TRUSTED_SOURCE
from wardmart.plans.masters import with_priority
from wardmart.plans.staging import Staging
from wardmart.sources.schemas import PATIENTS


def patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records from both feeds with source and priority, before deduplication."""
    return with_priority(Staging.at(spark, data_dir).records(PATIENTS))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients found only in the trusted feed, only in the dirty feed, and in both."""
    source_flags = (
        patient_records(spark, data_dir)
        .groupBy("patient_id")
        .agg(
            bool_or(col("data_source") == TRUSTED_SOURCE).alias("in_trusted"),
            bool_or(col("data_source") == DIRTY_SOURCE).alias("in_dirty"),
        )
    )
    return source_flags.groupBy("in_trusted", "in_dirty").agg(
        count("*").alias("patients")
    )


def unreachable_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients without a valid mobile number, who cannot receive phone reminders."""
    patients = Staging.at(spark, data_dir).master(PATIENTS)
    is_unreachable = isnull("phone") | ~is_valid_phone(col("phone"))
    return patients.filter(is_unreachable).select(
        "patient_id", "full_name", "phone", "email"
    )


def masked_phone_crowds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per masked phone number. A unique value is a re-identification risk."""
    patients = Staging.at(spark, data_dir).master(PATIENTS)
    masked_phone = mask_phone(col("phone")).alias("masked_phone")
    return patients.groupBy(masked_phone).agg(count("*").alias("patients"))
