"""Approximate profiles from fixed-size sketches, for when exact results need a costly shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from wardmart.operators.heavy_hitters import heavy_hitters
from wardmart.operators.profiles import profile_columns
from wardmart.plans.kpis import payment_type
from wardmart.plans.quality import union_feed_reports
from wardmart.plans.reports import month_start
from wardmart.plans.staging import Staging
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import APPOINTMENTS, BILLING, FEEDS

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A patient is a heavy hitter with at least 1 / HEAVY_HITTER_ONE_IN of a feed's rows.
HEAVY_HITTER_ONE_IN = 500

# The quantile sketch stores doubles. Amounts this large lose precision and need an exact lookup.
_MAX_EXACT_DOUBLE = 1e11
_GRAINS_BY_GROUPING_ID = ["DEPARTMENT_MONTH", "DEPARTMENT", "MONTH", "ALL"]


def estimate_feed_cardinalities(staging: Staging) -> DataFrame:
    """Return the non-null count and approximate distinct count of each staged column."""
    # Hash the values first, because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_BITS})"
    measures = {
        "filled_count": "count({0})",
        "approx_distinct": f"hll_sketch_estimate({sketch})",
    }
    return union_feed_reports(
        {
            feed: profile_columns(staging.raw(feed), feed.columns, measures)
            for feed in FEEDS
        }
    )


def estimate_monthly_patients(appointments: DataFrame) -> DataFrame:
    """Estimate distinct patients per department and month, with subtotals and a grand total.

    The totals merge the monthly sketches, which avoids double counting and a second scan.
    """
    monthly_sketches = (
        appointments.groupBy("department", month_start("appt_date"))
        .agg(
            count("*").alias("appointments"),
            hll_sketch_agg(xxhash64("patient_id"), SKETCH_BITS).alias("sketch"),
        )
        .dropna(subset=["department", "month_start"])
    )
    grain = get(lit(_GRAINS_BY_GROUPING_ID), grouping_id().cast("int"))
    return (
        monthly_sketches.cube("department", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("appointments").alias("appointments"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
        )
        .select("grain", "department", "month_start", "appointments", "approx_patients")
    )


def estimate_bill_quantiles(
    billing_master: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Estimate net amount quantiles per department and payment type.

    Each quantile is an amount that occurs in its group.
    """
    group_key = struct("department", payment_type()).alias("group")
    bills = billing_master.dropna(subset=["net_amount"]).select(group_key, "net_amount")
    net_as_double = col("net_amount").cast("double")
    percentiles = percentile_approx(
        net_as_double, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = scratch.pin(
        bills.groupBy("group").agg(
            count("*").alias("total_bills"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
    if estimates.filter(
        greatest(*map(F.abs, QUANTILES)) >= _MAX_EXACT_DOUBLE
    ).isEmpty():
        net_type = bills.schema["net_amount"].dataType
        estimates = estimates.withColumns(
            {name: col(name).cast(net_type) for name in QUANTILES}
        )
    else:
        exact_amounts = scratch.pin(
            bills.groupBy("group", net_as_double).agg(F.min("net_amount"))
        )
        for name in QUANTILES:
            estimates = estimates.join(
                exact_amounts.toDF("group", name, "amount"), ["group", name]
            )
            estimates = estimates.drop(name).withColumnRenamed("amount", name)
    return estimates.select("group.*", "total_bills", *QUANTILES)


def find_heavy_hitter_patients(
    staging: Staging, one_in: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Find patient ids with an outsized share of a feed, such as a shared walk-in account."""
    feeds = (APPOINTMENTS, *BILLING.feeds)
    reports = {
        feed: heavy_hitters(staging.raw(feed), "patient_id", one_in) for feed in feeds
    }
    return union_feed_reports(reports).withColumnRenamed("row_count", "approx_rows")
