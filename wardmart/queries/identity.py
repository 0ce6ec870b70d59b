"""Patient identity resolution queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmart.plans import identity
from wardmart.plans.staging import Staging
from wardmart.scratch import materialize_result
from wardmart.sources.schemas import PATIENTS


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master patient, filling missing values from other records with the same id."""
    return identity.build_golden_records(Staging.at(spark, data_dir).records(PATIENTS))


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient id pairs with the same birth date and city and a fuzzy name match."""
    patients = Staging.at(spark, data_dir).master(PATIENTS)
    return materialize_result(spark, partial(identity.duplicate_candidates, patients))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into individuals or households by shared phone numbers and emails."""
    patients = Staging.at(spark, data_dir).master(PATIENTS)
    return materialize_result(spark, partial(identity.identity_clusters, patients))
