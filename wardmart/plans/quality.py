"""Data quality reports on issues in the feeds and how cleansing handles them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from wardmart.functions.amounts import parse_amount
from wardmart.functions.text import tidy_title
from wardmart.operators.bags import union_tables
from wardmart.operators.profiles import profile_columns
from wardmart.parallel import run_for_each
from wardmart.plans import cleansing, masters
from wardmart.plans.staging import Staging
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import (
    APPOINTMENTS,
    BILLING,
    DIRTY_BILLING,
    DOCTOR_COLUMNS,
    FEEDS,
    NET_AMOUNT_COMPONENTS,
    Entity,
    Feed,
)

CATEGORY_COLUMNS = ("gender", "status", "payment_mode")
CENT_SCALE = 2


def union_feed_reports(reports: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the per-feed reports, adding ``source_table`` as the first column."""
    return union_tables(
        report.select(lit(feed.table).alias("source_table"), "*")
        for feed, report in reports.items()
    )


def column_completeness(staging: Staging) -> DataFrame:
    """Count total rows and non-null values for each declared column of the staging tables."""
    measures = {"row_count": "count(*)", "filled_count": "count({0})"}
    return union_feed_reports(
        {
            feed: profile_columns(staging.raw(feed), feed.columns, measures)
            for feed in FEEDS
        }
    )


def feed_quality(staging: Staging) -> DataFrame:
    """Count values that are null, blank, padded or nulled by cleansing, per staged column."""
    return union_feed_reports({feed: _column_quality(staging, feed) for feed in FEEDS})


def _column_quality(staging: Staging, feed: Feed) -> DataFrame:
    raw_df = staging.raw(feed).withColumns(
        {"kept": cleansing.has_required_ids(feed)}
        | {f"raw_{name}": col(name) for name in feed.columns}
    )
    measures = {
        "row_count": "count(*)",
        "null_count": "count_if(raw_{0} IS NULL)",
        "blank_count": "count_if(trim(raw_{0}) = '')",
        "padded_count": "count_if(trim(raw_{0}) NOT IN ('', raw_{0}))",
        "voided_count": "count_if(kept AND raw_{0} IS NOT NULL AND {0} IS NULL)",
        "max_length": "bigint(max(length(raw_{0})))",
    }
    raw_and_cleaned = cleansing.standardise(raw_df, feed, staging.policy.amount_scale)
    return profile_columns(raw_and_cleaned, feed.columns, measures)


def profile_rule_mappings(
    raw_df: DataFrame, columns: Sequence[str], rule: cleansing.Rule
) -> DataFrame:
    """Return each distinct raw value in ``columns`` with its cleaned value and row count."""
    return (
        raw_df.unpivot([], list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            rule(col("raw_value")).alias("cleaned_value"), count("*").alias("row_count")
        )
    )


def category_mappings(staging: Staging) -> DataFrame:
    """Report how each raw gender, status and payment mode is standardised in each feed."""
    return union_feed_reports(
        {
            feed: profile_rule_mappings(staging.raw(feed), [name], rule)
            for feed in FEEDS
            for name, rule in cleansing.column_rules(feed).items()
            if name in CATEGORY_COLUMNS
        }
    )


def net_mismatches(dirty_billing: DataFrame) -> DataFrame:
    """Find dirty bills whose stated and recomputed net differ at cent precision, with the cause."""
    stated = col("stated_net")
    computed = col("net_amount")
    with_stated_net = dirty_billing.filter(
        cleansing.has_required_ids(DIRTY_BILLING)
    ).withColumn("stated_net", parse_amount(col("net_amount"), CENT_SCALE))
    gross_is_null, discount_is_null, tax_is_null = map(isnull, NET_AMOUNT_COMPONENTS)
    cause = (
        when(stated.isNull(), "NO_STATED_NET")
        .when(gross_is_null | discount_is_null | tax_is_null, "INVALID_PART")
        .otherwise("WRONG_NET")
    )
    return (
        cleansing.standardise(with_stated_net, DIRTY_BILLING, CENT_SCALE)
        .filter(~(stated == computed).eqNullSafe(True))
        .select(
            "bill_id",
            stated,
            computed.alias("computed_net"),
            try_subtract(stated, computed).alias("difference"),
            cause.alias("cause"),
        )
    )


def validation_totals(dirty_billing: DataFrame, amount_scale: int = 0) -> DataFrame:
    """Count received, accepted and quarantined dirty bills and sum accepted net, per bill date."""
    flagged = dirty_billing.withColumns(
        {
            "accepted": cleansing.has_required_ids(DIRTY_BILLING),
            "quarantined": cleansing.fails_validation(BILLING, amount_scale),
        }
    )
    accepted_net = F.sum(when(col("accepted"), col("net_amount")))
    return (
        cleansing.standardise(flagged, DIRTY_BILLING, amount_scale)
        .groupBy("bill_date")
        .agg(
            count("*").alias("received_rows"),
            count_if("accepted").alias("accepted_rows"),
            count_if("quarantined").alias("quarantined_rows"),
            zeroifnull(accepted_net).alias("accepted_net"),
        )
    )


def source_conflicts(staging: Staging, entity: Entity) -> DataFrame:
    """For ids in both feeds, list the fields that differ between each feed's top-ranked record."""

    def get_master_values(feed: Feed, output_col: str) -> DataFrame:
        feed_master = masters.master(staging.cleaned(feed), entity)
        values = array(*(col(name).cast("string") for name in entity.attributes))
        return feed_master.select(entity.id, values.alias(output_col))

    return (
        get_master_values(entity.trusted, "trusted_value")
        .join(get_master_values(entity.dirty, "dirty_value"), entity.id)
        .withColumn("field_name", lit(list(entity.attributes)))
        .select(
            entity.id, inline(arrays_zip("field_name", "trusted_value", "dirty_value"))
        )
        .filter("trusted_value IS DISTINCT FROM dirty_value")
    )


def doctor_spelling_conflicts(raw_appointments: DataFrame) -> DataFrame:
    """Find doctors with multiple spellings and count the extra fact rows these cause."""
    spellings = (
        raw_appointments.dropna(subset=["doctor_id"])
        .groupBy(*DOCTOR_COLUMNS)
        .agg(count_if(cleansing.has_required_ids(APPOINTMENTS)).alias("kept"))
    )
    cleaned_spelling = struct(
        tidy_title(col("doctor_name")), tidy_title(col("department"))
    )
    return (
        spellings.groupBy("doctor_id")
        .agg(
            count("*").alias("raw_variants"),
            count_distinct(cleaned_spelling).alias("cleaned_variants"),
            F.sum("kept").alias("appointments"),
        )
        .filter("raw_variants > 1")
        .withColumn(
            "surplus_fact_rows", col("appointments") * (col("raw_variants") - 1)
        )
    )


def repeated_ids(staging: Staging, scratch: ScratchSpace) -> DataFrame:
    """Find duplicate ids in each feed. A ``version_count`` of 1 means exact duplicates."""

    def find_duplicate_ids(feed: Feed) -> DataFrame:
        # Count by id first, so only the few rows with duplicate ids are compared on all columns.
        raw_df = staging.raw(feed)
        duplicate_ids = scratch.pin(raw_df.groupBy(feed.id).count().filter("count > 1"))
        # Packing rows into a struct forces a new shuffle, which lets the join split a skewed id.
        duplicates = raw_df.join(duplicate_ids.toDF(feed.id, "row_count"), feed.id)
        versions = duplicates.select(
            struct(*feed.columns).alias("version"), "row_count"
        ).distinct()
        return versions.groupBy(
            col("version")[feed.id].alias("record_id"), "row_count"
        ).agg(count("*").alias("version_count"))

    return union_feed_reports(run_for_each(scratch.spark, find_duplicate_ids, FEEDS))


def reconcile_row_counts(
    staging: Staging, entity: Entity, master: DataFrame, errors: DataFrame
) -> DataFrame:
    """Reconcile an entity's staged rows per feed into missing-id, superseded and master counts."""

    def reconcile_feed(feed: Feed, source: str, quarantined: DataFrame) -> DataFrame:
        master_records = master.filter(col("data_source") == source)
        id_status = when(isnull(feed.id), "missing_id").otherwise("with_id")
        tagged_dfs = (
            staging.raw(feed).select(id_status.alias("place")),
            master_records.select(lit("master").alias("place")),
            quarantined.select(lit("error").alias("place")),
        )
        missing_id_count, with_id_count, master_count, error_count = (
            count_if(col("place") == tag)
            for tag in ("missing_id", "with_id", "master", "error")
        )
        return union_tables(tagged_dfs).agg(
            (missing_id_count + with_id_count).alias("staged_rows"),
            missing_id_count.alias("missing_id_rows"),
            (with_id_count - master_count).alias("superseded_rows"),
            master_count.alias("master_rows"),
            error_count.alias("quarantined_rows"),
        )

    return union_feed_reports(
        {
            entity.trusted: reconcile_feed(
                entity.trusted, cleansing.TRUSTED_SOURCE, errors.limit(0)
            ),
            entity.dirty: reconcile_feed(entity.dirty, cleansing.DIRTY_SOURCE, errors),
        }
    )
