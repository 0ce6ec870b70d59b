"""Change data capture (CDC): the latest change per id, and history derived from the change log.

A change log has one row per captured row image. An update is a DELETE of the old image and an
INSERT of the new one under the same ``commit_seq``. Rows can arrive late or be duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
    window,
    zeroifnull,
)

from wardmart.functions.ordering import nulls_last, sort_key
from wardmart.operators.bags import INSERT
from wardmart.operators.numbering import add_running_count_and_lead
from wardmart.operators.ranking import first_per_key
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import Fact

REFRESH_INTERVAL = "5 minutes"
# Column that stores the precedence of the change last applied to a fact row.
APPLIED_CHANGE = "_applied_change"


def is_insert() -> Column:
    """Return whether a change is an INSERT, i.e. the image of a new or updated row."""
    return col("action") == INSERT


def refresh_window() -> Column:
    """Return the tumbling refresh window, aligned to the hour, that contains the commit time."""
    return window("committed_at", REFRESH_INTERVAL)


def get_latest_changes(changes: DataFrame, fact: Fact) -> DataFrame:
    """Return the latest change per id. Ties prefer INSERT over DELETE, then the lowest values."""
    order = [desc("commit_seq"), is_insert().desc(), *nulls_last(*fact.image[1:])]
    return first_per_key(changes, [fact.id], order)


def precedence(fact: Fact) -> Column:
    """Return an ascending sort key that ranks an id's INSERTs like :func:`get_latest_changes`."""
    newest_first = bitwise_not("commit_seq").alias("inverted_commit_seq")
    return struct(newest_first, sort_key(*fact.image[1:]).alias("image"))


def is_from_later_commit(change: Column, other: Column) -> Column:
    """Return whether the :func:`precedence` value ``change`` has a later commit than ``other``."""
    return change["inverted_commit_seq"] < other["inverted_commit_seq"]


def build_run_history(
    changes: DataFrame, known_ids: DataFrame, fact: Fact
) -> DataFrame:
    """Count the ids that a merge after each refresh interval would insert, update and ignore.

    The runs need not be replayed sequentially: an id missing from ``known_ids`` is inserted by the
    first run whose latest change to it is an INSERT, and updated by every later such run.
    """
    last_insert_seq = F.max(when(is_insert(), col("commit_seq")))
    outcomes = changes.groupBy(
        refresh_window()["start"].alias("run_start"), fact.id
    ).agg(
        count("*").alias("change_rows"),
        last_insert_seq.eqNullSafe(F.max("commit_seq")).alias("applied"),
    )
    runs = outcomes.groupBy("run_start").agg(
        F.sum("change_rows").alias("change_rows"),
        count_if("applied").alias("ids_applied"),
        count_if(~col("applied")).alias("ids_ignored"),
    )
    first_runs = (
        outcomes.filter("applied")
        .groupBy(fact.id)
        .agg(F.min("run_start").alias("start"))
    )
    inserts_per_run = (
        first_runs.join(known_ids.withColumn("known", lit(True)), fact.id, "left")
        .groupBy(col("start").alias("run_start"))
        .agg(count_if(isnull("known")).alias("ids_inserted"))
    )
    inserted_count = zeroifnull("ids_inserted")
    return runs.join(inserts_per_run, "run_start", "left").select(
        lit(fact.table).alias("fact_name"),
        "run_start",
        "change_rows",
        inserted_count.alias("ids_inserted"),
        (col("ids_applied") - inserted_count).alias("ids_updated"),
        "ids_ignored",
    )


def build_version_history(
    changes: DataFrame, fact: Fact, scratch: ScratchSpace
) -> DataFrame:
    """Build SCD Type 2 history: each version is valid from its commit to the id's next commit."""
    image = when(is_insert(), sort_key("committed_at", *fact.image[1:]))
    commits = (
        changes.groupBy(fact.id, "commit_seq")
        .agg(F.min("committed_at").alias("committed_at"), F.min(image).alias("image"))
        .select(
            fact.id,
            "commit_seq",
            "committed_at",
            isnotnull("image").alias("is_version"),
            col("image.committed_at").alias("valid_from"),
            *(f"image.{name}" for name in fact.updatable),
        )
    )
    numbered_commits = add_running_count_and_lead(
        commits,
        fact.id,
        "commit_seq",
        counted="is_version",
        ahead="committed_at",
        scratch=scratch,
    )
    return numbered_commits.filter("is_version").select(
        fact.id,
        col("running_count").alias("version_no"),
        "commit_seq",
        "valid_from",
        col("next_value").alias("valid_to"),
        isnull("next_value").alias("is_current"),
        *fact.updatable,
    )


def deduplicate_changes(billing_changes: DataFrame) -> DataFrame:
    """Return the distinct changes with their ``digest``, ``day`` and revenue-related columns.

    Rows that match on all columns are duplicate deliveries and have the same digest.
    """
    digest = unhex(sha2(to_json(struct(*billing_changes.columns)), 256))
    day = to_date("committed_at").cast("string")
    return billing_changes.select(
        digest.alias("digest"), day.alias("day"), "committed_at", "action", "net_amount"
    ).distinct()


def revenue_movement(deduplicated_changes: DataFrame) -> DataFrame:
    """Sum revenue added and removed per refresh interval, from :func:`deduplicate_changes`."""

    def sum_revenue_if(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("net_amount"))))

    totals = deduplicated_changes.groupBy(refresh_window()).agg(
        count_if(is_insert()).alias("inserts"),
        count_if(~is_insert()).alias("deletes"),
        sum_revenue_if(is_insert()).alias("net_added"),
        sum_revenue_if(~is_insert()).alias("net_removed"),
    )
    return totals.select(
        col("window.start").alias("window_start"),
        *totals.columns[1:],
        (col("net_added") - col("net_removed")).alias("net_change"),
    )
