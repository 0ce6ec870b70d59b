"""Patient entity resolution: golden records, duplicate candidates and household clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    when,
)

from wardmart.functions.ordering import sort_key
from wardmart.functions.text import UNKNOWN, empty_to_null
from wardmart.operators.components import connected_components
from wardmart.operators.pairing import sharded_join
from wardmart.operators.similarity import find_similar_texts
from wardmart.plans.masters import with_priority
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import PATIENTS

MAX_NAME_EDITS = 2
# A phone or email shared by more patients than this is treated as a placeholder.
MAX_PATIENTS_PER_CONTACT = 20
CONTACT_COLUMNS = ("phone", "email")


def build_golden_records(patient_records: DataFrame) -> DataFrame:
    """Return each patient's master record, filling missing fields from their other cleaned records.

    Each field takes the first usable value in the master's ranking order: by priority, then field
    by field. Fields after the target field cannot affect the result, so one ``min`` per field is
    enough. These aggregates are combined map-side, however many duplicates an id has.
    """
    fields = PATIENTS.attributes
    string_fields = {
        name for name, dtype in patient_records.dtypes if dtype == "string"
    }

    def is_usable(name: str, value: Column) -> Column:
        if name in string_fields:
            return value.isNotNull() & (value != (UNKNOWN if name == "gender" else ""))
        return value.isNotNull()

    def get_first_usable(name: str) -> Column:
        rank_key = sort_key("priority", *fields[: fields.index(name) + 1])
        return F.min(when(is_usable(name, col(name)), rank_key))[name].alias(name)

    def is_filled(name: str) -> Column:
        return (~is_usable(name, col(f"winner.{name}")) & isnotnull(name)).cast(
            "bigint"
        )

    return (
        with_priority(patient_records)
        .groupBy("patient_id")
        .agg(
            count("*").alias("source_rows"),
            F.min(sort_key("priority", *fields)).alias("winner"),
            *map(get_first_usable, fields),
        )
        .select(
            "patient_id",
            *(coalesce(name, f"winner.{name}").alias(name) for name in fields),
            "source_rows",
            sum(map(is_filled, fields)).alias("filled_fields"),
        )
    )


def duplicate_candidates(
    patients_master: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find all patient pairs with the same birth date and city and names within edit distance 2."""
    block_keys = ["dob", "city"]
    patients = scratch.pin(
        patients_master.select(
            "dob",
            empty_to_null(col("city")).alias("city"),
            empty_to_null(lower("full_name")).alias("name"),
            "patient_id",
        ).dropna()
    )
    return find_similar_name_pairs(patients, block_keys, scratch)


def find_similar_name_pairs(
    patients: DataFrame, block_keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Find all id pairs that match on ``block_keys`` and have a ``name`` within edit distance 2."""
    duplicate_names = patients.groupBy(*block_keys, "name").count().filter("count > 1")
    name_pairs = find_similar_texts(
        patients, block_keys, "name", MAX_NAME_EDITS, scratch
    ).union(duplicate_names.select(*block_keys, "name", "name", lit(0)))
    # These joins only expand name pairs that already match into patient id pairs.
    id_lookup = patients.select(*block_keys, "name", "patient_id")
    left = name_pairs.join(
        id_lookup.toDF(*block_keys, "text_a", "one"), [*block_keys, "text_a"]
    )
    return (
        sharded_join(
            left,
            id_lookup.toDF(*block_keys, "text_b", "other"),
            [*block_keys, "text_b"],
            scratch,
        )
        .filter("distance > 0 OR one < other")
        .select(
            least("one", "other").alias("patient_id_a"),
            greatest("one", "other").alias("patient_id_b"),
            *block_keys,
            col("distance").cast("bigint").alias("name_distance"),
        )
    )


def identity_clusters(
    patients_master: DataFrame,
    scratch: ScratchSpace,
    max_holders: int = MAX_PATIENTS_PER_CONTACT,
) -> DataFrame:
    """Cluster patients who are transitively connected by shared phones and emails.

    Patients who share a contact are linked only to the lowest patient id among them, which yields
    the same connected components as linking all pairs.
    """
    patients = scratch.pin(patients_master.select("patient_id", *CONTACT_COLUMNS))
    contact_key = ["kind", "value"]
    contacts = patients.unpivot(
        "patient_id", list(CONTACT_COLUMNS), *contact_key
    ).filter("value != ''")
    shared_contacts = (
        contacts.groupBy("value", "kind")
        .agg(F.min("patient_id").alias("b"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_holders))
    )
    edges = contacts.join(scratch.pin(shared_contacts), contact_key).select(
        col("patient_id").alias("a"), "b"
    )
    clusters = connected_components(edges, scratch).withColumnRenamed(
        "node", "patient_id"
    )
    return patients.join(clusters, "patient_id", "left").select(
        "patient_id",
        coalesce("component", "patient_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
