"""Publish one folder of datasets per role, so that access can be granted at folder level."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, substring_index
from pyspark.sql.types import StructType

from wardmart.filesystem import escape_glob, exists, move
from wardmart.jobs.build import get_relations
from wardmart.operators.profiles import profile_tables
from wardmart.parallel import run_for_each
from wardmart.plans import privacy, star
from wardmart.sources.copies import copy_dataset
from wardmart.sources.schemas import APPOINTMENT_FACT
from wardmart.sources.table import Table
from wardmart.sources.versions import FULL
from wardmart.warehouse import Warehouse

Extracts = Mapping[tuple[str, str], DataFrame]


def get_datasets_for_role(
    role: str, relations: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the datasets a role may access, given the output of :func:`get_relations`.

    Admins get every dataset unmasked, and analysts get every dataset with contact details masked.
    Doctors get the appointments and a restricted view of the patients.
    """
    if role == privacy.DOCTOR:
        return {
            APPOINTMENT_FACT.table: relations[APPOINTMENT_FACT.table],
            privacy.DOCTOR_PATIENT_VIEW: privacy.doctor_patient_view(
                relations[star.DIM_PATIENT]
            ),
        }
    if role not in privacy.ROLES:
        raise ValueError(
            f"unknown role {role!r}; the roles are {', '.join(privacy.ROLES)}"
        )
    return {name: privacy.apply_masking(df, role) for name, df in relations.items()}


def publish_extracts(
    warehouse: Warehouse, output_dir: str, roles: Sequence[str] = privacy.ROLES
) -> Extracts:
    """Replace the plain Parquet extracts at ``<output_dir>/<role>/<dataset>`` and return them.

    All datasets are written under the admin folder first, then moved into place. Previous extracts
    are archived in that folder under ``_superseded``, so no other role can read a removed row.
    A dataset already stored in the form a role needs is copied rather than re-encoded.
    """
    spark, run_id = warehouse.spark, uuid.uuid4().hex
    admin_dir = f"{output_dir}/{privacy.ADMIN}"
    relations, schemas = get_relations(warehouse), {}
    copyable = {
        name: df
        for name, df in relations.items()
        if _is_plain_snapshot(warehouse[name], df)
    }

    def read_extract(path: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(escape_glob(path))

    def write_extract(
        role: str, datasets: Mapping[str, DataFrame], name: str
    ) -> DataFrame:
        path = f"{admin_dir}/_unpublished/{run_id}/{role}/{name}"
        if datasets[name] is copyable.get(name):
            copy_dataset(datasets[name], path)
        else:
            datasets[name].write.parquet(path)
        schemas[role, name] = datasets[name].schema
        return read_extract(path, schemas[role, name])

    def promote_extract(extract_key: tuple[str, str]) -> DataFrame:
        subpath = "/".join(extract_key)
        if exists(spark, f"{output_dir}/{subpath}"):
            move(
                spark,
                f"{output_dir}/{subpath}",
                f"{admin_dir}/_superseded/{run_id}/{subpath}",
            )
        move(
            spark,
            f"{admin_dir}/_unpublished/{run_id}/{subpath}",
            f"{output_dir}/{subpath}",
        )
        return read_extract(f"{output_dir}/{subpath}", schemas[extract_key])

    for role in roles:
        datasets = get_datasets_for_role(role, relations)
        written = run_for_each(spark, partial(write_extract, role, datasets), datasets)
        if role == privacy.ADMIN:
            # Reuse the admin extracts for later roles to avoid recomputing the KPIs.
            relations = copyable = written
    return run_for_each(spark, promote_extract, sorted(schemas))


def _is_plain_snapshot(table: Table, df: DataFrame) -> bool:
    """Check whether ``df`` is one full snapshot of the table, with no patches or hidden columns."""
    latest = table.versions()[-1:]
    if not latest or latest[0].kind != FULL:
        return False
    snapshot = table.spark.read.parquet(escape_glob(latest[0].path))
    return snapshot.schema == df.schema and set(snapshot.inputFiles()) == set(
        df.inputFiles()
    )


def build_pii_exposure_report(extracts: Extracts) -> DataFrame:
    """Count the rows, distinct phone numbers and distinct emails in each published dataset."""
    contacts = {
        f"{role}/{dataset}": df.select(
            [name for name in privacy.MASKS if name in df.columns]
        )
        for (role, dataset), df in extracts.items()
    }
    distinct_counts = (
        count_distinct(name).alias(f"distinct_{name}s") for name in privacy.MASKS
    )
    report = profile_tables(
        {name: df for name, df in contacts.items() if not df.columns}
    )
    if with_contacts := {name: df for name, df in contacts.items() if df.columns}:
        report = report.unionByName(
            profile_tables(with_contacts, *distinct_counts), allowMissingColumns=True
        )
    role, dataset = (substring_index("name", "/", count) for count in (1, -1))
    return report.select(
        role.alias("role_name"), dataset.alias("dataset"), *report.columns[1:]
    )
