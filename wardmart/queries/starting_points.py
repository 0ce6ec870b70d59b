"""Shared setup helpers that create warehouses, landing folders and fact tables for the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmart.operators.bags import union_tables
from wardmart.plans import star
from wardmart.policy import DEFAULT_POLICY, Policy
from wardmart.scratch import ScratchSpace, new_temp_path
from wardmart.sources.inputs import read_input
from wardmart.sources.landing import restore_files
from wardmart.sources.schemas import LANDING_LINES, Fact, Feed
from wardmart.warehouse import Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with no staged data."""
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def create_staged_warehouse(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> Warehouse:
    """Create a warehouse seeded with the staging tables in ``data_dir``."""
    return Warehouse(spark, new_temp_path(spark, "warehouse"), data_dir, policy)


def create_warehouse_with_facts(
    spark: SparkSession, data_dir: str, *facts: Fact
) -> Warehouse:
    """Create a staged warehouse and write only the given fact tables to it."""
    warehouse = create_staged_warehouse(spark, data_dir)
    with ScratchSpace(spark) as scratch:
        fact_dfs = star.facts_from_staging(warehouse.staging, facts, scratch)
        warehouse.replace_all({fact.table: df for fact, df in fact_dfs.items()})
    return warehouse


def read_archived_lines(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = (),
    archive_tables: Sequence[str] = (LANDING_LINES,),
) -> DataFrame:
    """Read the landing file lines in ``archive_tables``, optionally filtered to ``feeds``."""
    lines_df = union_tables(
        read_input(spark, data_dir, name) for name in archive_tables
    )
    return (
        lines_df.filter(col("feed").isin([feed.name for feed in feeds]))
        if feeds
        else lines_df
    )


def create_landing_folder(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = (),
    archive_tables: Sequence[str] = (LANDING_LINES,),
) -> str:
    """Create a landing folder with the output of :func:`read_archived_lines` as CSV files."""
    landing_dir = new_temp_path(spark, "landing")
    restore_files(
        read_archived_lines(spark, data_dir, feeds, archive_tables), landing_dir
    )
    return landing_dir
