"""Model training and inference on the staged feeds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmart.models import forecast, matching, no_shows, prices, segments
from wardmart.plans.staging import Staging
from wardmart.queries.kpis import patient_activity
from wardmart.scratch import ScratchSpace, materialize_result
from wardmart.sources.schemas import APPOINTMENTS, BILLING, PATIENTS

NO_SHOW_CUTOFF = date(2025, 10, 1)
FORECAST_LEARNING_PERIOD = (date(2024, 1, 1), date(2025, 11, 30))
FORECAST_DAYS = 28


def no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict no-show risk for appointments on or after the cutoff, training on earlier ones."""
    staging = Staging.at(spark, data_dir)
    appointments = staging.cleaned(APPOINTMENTS)
    patients = staging.master(PATIENTS)

    def score_appointments(scratch: ScratchSpace) -> DataFrame:
        return no_shows.predict_no_show_risk(
            appointments, patients, NO_SHOW_CUTOFF, scratch
        ).select(
            "appt_id",
            "patient_id",
            "appt_date",
            "slot",
            "status",
            "no_show_probability",
        )

    return materialize_result(spark, score_appointments)


def daily_visit_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a four-week forecast of daily appointments per department, with actual counts."""
    appointments = Staging.at(spark, data_dir).cleaned(APPOINTMENTS)
    return forecast.daily_visit_forecast(
        appointments, *FORECAST_LEARNING_PERIOD, FORECAST_DAYS, ScratchSpace(spark)
    )


def gross_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dirty bill's gross amount from the prices in the trusted bills."""
    trusted, dirty = map(Staging.at(spark, data_dir).cleaned, BILLING.feeds)
    estimates = prices.estimate_gross(trusted, dirty, ScratchSpace(spark))
    return estimates.select(
        "bill_id", "service_code", "gross_amount", "estimated_gross"
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by visit count and revenue."""
    activity = patient_activity(spark, data_dir)
    utilization = activity.select("patient_id", "total_visits", "lifetime_revenue")
    return segments.segment_patients(utilization, ScratchSpace(spark))


def patient_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate patient id pairs with their match probabilities for manual review."""
    patients = Staging.at(spark, data_dir).master(PATIENTS)
    return materialize_result(spark, partial(matching.match_scores, patients))
