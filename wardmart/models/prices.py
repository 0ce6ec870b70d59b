"""Gross amount imputation, used to estimate the revenue lost when cleaning voids an amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expm1, lit, log1p, percentile

from wardmart.scratch import ScratchSpace

# Price lookup keys in fallback order, from most to least specific.
PRICE_LEVELS = ("service_code", "service_desc", "department")
# Prices are binned in 0.5% steps so that the median has few distinct values to sort.
PRICE_STEP = 0.005


def estimate_gross(
    trusted_bills: DataFrame, bills: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``estimated_gross`` to cleaned bills without using their own amounts.

    The estimate is the median trusted gross at the first of the ``PRICE_LEVELS`` with trusted
    bills, falling back to the overall median, then 0. The median is robust to long-tailed prices.
    """
    price_bin = F.round(log1p("gross_amount") / PRICE_STEP).alias("step")
    priced_bills = trusted_bills.filter("gross_amount >= 0")
    histogram = scratch.pin(priced_bills.groupBy(*PRICE_LEVELS, price_bin).count())
    median = F.round(expm1(percentile("step", 0.5, col("count")) * PRICE_STEP), 2)
    overall_median = histogram.agg(median).first()[0] or 0.0

    bills_with_prices = bills
    for level in PRICE_LEVELS:
        median_prices = histogram.groupBy(level).agg(median.alias(f"{level}_price"))
        bills_with_prices = bills_with_prices.join(
            scratch.pin(median_prices), level, "left"
        )
    estimate = coalesce(
        *(f"{level}_price" for level in PRICE_LEVELS), lit(overall_median)
    )
    return bills_with_prices.select(*bills.columns, estimate.alias("estimated_gross"))
