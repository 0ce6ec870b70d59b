"""Queries that build, validate and cluster the star schema, and run the full warehouse build."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit

from wardmart.jobs import build, layout
from wardmart.operators.bags import union_tables
from wardmart.plans import star
from wardmart.plans.staging import Staging
from wardmart.policy import Policy
from wardmart.queries.starting_points import (
    create_landing_folder,
    create_staged_warehouse,
    create_warehouse_with_facts,
)
from wardmart.scratch import ScratchSpace, new_temp_path
from wardmart.sources.schemas import APPOINTMENT_FACT, BILLING_FACT, FACTS, Fact


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient dimension, with consecutive surrogate keys ordered by patient ID."""
    return build.write_dim_patient(create_staged_warehouse(spark, data_dir))


def dim_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the doctor dimension, with one row per spelling variant in the raw appointment feed."""
    return build.write_dim_doctor(create_staged_warehouse(spark, data_dir))


def build_deduplicated_dim_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dimension row per doctor, so spelling variants cannot cause join fan-out."""
    policy = Policy(one_row_per_doctor=True)
    return build.write_dim_doctor(create_staged_warehouse(spark, data_dir, policy))


def fact_appointment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the appointment fact table, with surrogate keys for patient and doctor."""
    return create_warehouse_with_facts(spark, data_dir, APPOINTMENT_FACT).read(
        APPOINTMENT_FACT.table
    )


def fact_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the billing fact table, with a surrogate patient key and net amount as its measure."""
    return create_warehouse_with_facts(spark, data_dir, BILLING_FACT).read(
        BILLING_FACT.table
    )


def find_orphan_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose patient or doctor key could not be resolved."""
    return star.orphans(
        star.facts_from_staging(Staging.at(spark, data_dir), FACTS, ScratchSpace(spark))
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dimensions and both fact tables, then validate and profile their keys."""
    warehouse = create_staged_warehouse(spark, data_dir)
    build.build_star(warehouse)
    return union_tables(
        star.profile_keys(name, warehouse.read(name)) for name in star.STAR_TABLES
    )


def cluster_facts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both fact tables clustered by date, and return totals and file counts per date."""
    warehouse = create_staged_warehouse(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        fact_dfs = star.facts_from_staging(warehouse.staging, FACTS, scratch)
        layout.write_clustered(warehouse, fact_dfs)

    def summarize_by_date(fact: Fact) -> DataFrame:
        net_total = F.sum("net_amount") if fact == BILLING_FACT else lit(None)
        return (
            warehouse.read(fact.table)
            .withColumn("file", input_file_name())
            .groupBy(
                lit(fact.table).alias("fact_name"), col(fact.date).alias("fact_date")
            )
            .agg(
                count("*").alias("row_count"),
                F.min(fact.key).alias("min_key"),
                F.max(fact.key).alias("max_key"),
                net_total.alias("net_total"),
                count_distinct("file").alias("file_count"),
            )
        )

    return union_tables(map(summarize_by_date, FACTS))


def get_appointment_file_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a stored appointment fact table by date, and return each file's date range."""
    warehouse = create_warehouse_with_facts(spark, data_dir, APPOINTMENT_FACT)
    layout.cluster_facts(warehouse, [APPOINTMENT_FACT])
    return (
        warehouse.read(APPOINTMENT_FACT.table)
        .groupBy(input_file_name().alias("file"))
        .agg(
            F.min("appt_date").alias("first_date"),
            F.max("appt_date").alias("last_date"),
            count("*").alias("row_count"),
        )
        .drop("file")
    )


def warehouse_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full warehouse from the landing files alone, and return a reconciliation report."""
    landing_dir = create_landing_folder(spark, data_dir)
    output_dir = new_temp_path(spark, "warehouse")
    return build.build_reconciliation_report(
        build.full_build(spark, landing_dir, output_dir)
    )
