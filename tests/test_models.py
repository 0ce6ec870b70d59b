"""Tests for model holdout accuracy, data leakage and behavior with sparse training data."""

import random
from datetime import date
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, median, when

from tests.helpers import collect_sorted_rows, write_inputs
from wardmart.models import forecast, no_shows
from wardmart.plans.staging import Staging
from wardmart.queries import predictions
from wardmart.queries.predictions import FORECAST_LEARNING_PERIOD, NO_SHOW_CUTOFF
from wardmart.scratch import new_temp_path
from wardmart.sources.schemas import APPOINTMENTS, BILLING, PATIENTS


@pytest.fixture(scope="module")
def samples(sample_tables):
    return str(sample_tables / "sf0.01")


def make_appointment(appt_id, appt_date, status="Completed"):
    return {
        "appt_id": str(appt_id),
        "patient_id": "1",
        "appt_date": appt_date,
        "status": status,
    }


def test_no_show_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, samples):
    scored_pdf = predictions.no_show_risk(spark, samples).toPandas()
    labeled_pdf = scored_pdf[scored_pdf.status.isin(["COMPLETED", "NO-SHOW"])]
    is_no_show = labeled_pdf.status == "NO-SHOW"
    mean_rank = labeled_pdf.no_show_probability.rank()[is_no_show].mean()
    roc_auc = (mean_rank - (is_no_show.sum() + 1) / 2) / (~is_no_show).sum()
    assert roc_auc > 0.7
    assert labeled_pdf.no_show_probability.mean() == pytest.approx(
        is_no_show.mean(), abs=0.03
    )


def test_no_show_risk_scores_all_holdout_rows_without_label_leakage(
    spark, awkward_tables, scratch
):
    staging = Staging.at(spark, awkward_tables)
    appointments_df = staging.cleaned(APPOINTMENTS)
    patients_df = staging.master(PATIENTS)
    is_holdout = col("appt_date") >= NO_SHOW_CUTOFF
    relabeled_df = appointments_df.withColumn(
        "status", when(is_holdout, "NO-SHOW").otherwise(col("status"))
    )

    def predict_sorted_scores(df):
        scored_df = no_shows.predict_no_show_risk(
            df, patients_df, NO_SHOW_CUTOFF, scratch
        )
        return sorted(row.no_show_probability for row in scored_df.collect())

    scores = predict_sorted_scores(appointments_df)
    assert len(scores) == appointments_df.where(is_holdout).count()
    assert 0 < scores[0] < scores[-1] < 1
    assert predict_sorted_scores(relabeled_df) == pytest.approx(scores)


@pytest.mark.parametrize(("past_visits", "probability"), [(0, 0.5), (8, 0.1)])
def test_no_show_risk_without_positive_labels(
    spark, tmp_path, past_visits, probability
):
    rows = [make_appointment(i, "2025-01-01") for i in range(past_visits)]
    input_dir = write_inputs(
        tmp_path, stg_appointments_clean=[*rows, make_appointment(99, "2025-10-01")]
    )
    scored_df = predictions.no_show_risk(spark, input_dir)
    assert collect_sorted_rows(scored_df, "appt_id", "no_show_probability") == [
        ("99", probability)
    ]


def test_forecast_beats_daily_mean_baseline_without_data_leakage(
    spark, samples, scratch
):
    start, end = FORECAST_LEARNING_PERIOD
    history_df = (
        Staging.at(spark, samples).cleaned(APPOINTMENTS).where(col("appt_date") <= end)
    )
    visits_by_dept = dict(
        history_df.where(col("appt_date") >= start)
        .groupBy("department")
        .count()
        .collect()
    )
    sort_columns = ["department", "forecast_date"]
    forecast_pdf = (
        predictions.daily_visit_forecast(spark, samples)
        .orderBy(sort_columns)
        .toPandas()
    )
    daily_mean = forecast_pdf.department.map(visits_by_dept) / ((end - start).days + 1)

    assert len(forecast_pdf) == 28 * len(visits_by_dept.keys() - {None})
    total_abs_error = (
        (forecast_pdf.actual_visits - forecast_pdf.forecast_visits).abs().sum()
    )
    assert total_abs_error < 0.9 * (forecast_pdf.actual_visits - daily_mean).abs().sum()
    history_only_pdf = (
        forecast.daily_visit_forecast(history_df, start, end, 28, scratch)
        .orderBy(sort_columns)
        .toPandas()
    )
    assert list(history_only_pdf.forecast_visits) == pytest.approx(
        list(forecast_pdf.forecast_visits)
    )


def test_forecast_error_is_well_below_daily_mean_baseline_on_larger_sample(
    spark, sample_tables
):
    input_dir, (start, end) = str(sample_tables / "sf0.1"), FORECAST_LEARNING_PERIOD
    appointments_df = Staging.at(spark, input_dir).cleaned(APPOINTMENTS)
    history_df = appointments_df.where(col("appt_date").between(start, end))
    visits_by_dept = dict(history_df.groupBy("department").count().collect())
    forecast_pdf = predictions.daily_visit_forecast(spark, input_dir).toPandas()
    daily_mean = forecast_pdf.department.map(visits_by_dept) / ((end - start).days + 1)
    total_abs_error = (
        (forecast_pdf.actual_visits - forecast_pdf.forecast_visits).abs().sum()
    )
    assert total_abs_error < 0.7 * (forecast_pdf.actual_visits - daily_mean).abs().sum()


@pytest.mark.parametrize(
    "days",
    [["2024-01-01"], ["2025-11-30"], ["2024-01-01", *["2025-11-30"] * 50]],
    ids=len,
)
def test_forecast_is_bounded_on_sparse_history(spark, tmp_path, days):
    rows = [
        make_appointment(i, day) | {"department": "Eyes"} for i, day in enumerate(days)
    ]
    input_dir = write_inputs(tmp_path, stg_appointments_clean=rows)
    forecast_pdf = predictions.daily_visit_forecast(spark, input_dir).toPandas()
    assert len(forecast_pdf) == 28
    assert forecast_pdf.forecast_visits.between(0, len(days) + 0.01).all()


def test_estimated_gross_beats_global_median_baseline(spark, samples):
    trusted_df = (
        Staging.at(spark, samples).cleaned(BILLING.trusted).where("gross_amount >= 0")
    )
    global_median = trusted_df.agg(median("gross_amount")).first()[0]
    estimates_pdf = predictions.gross_amount_estimate(spark, samples).toPandas()
    gross = estimates_pdf.gross_amount.astype(float)
    assert (estimates_pdf.estimated_gross >= 0).all()
    assert (gross - estimates_pdf.estimated_gross).abs().median() < 0.5 * (
        gross - global_median
    ).abs().median()


def test_estimated_gross_falls_back_to_department_then_global_estimate(spark, tmp_path):
    def make_bills(*rows):
        columns = ("bill_id", "service_code", "department", "gross_amount")
        return [dict(zip(columns, row)) for row in rows]

    trusted_bills = make_bills(
        ("1", "a", "x", "100"), ("2", "b", "y", "200"), ("3", "c", "z", "900")
    )
    dirty_bills = make_bills(
        ("4", "A", "z", "-1"), ("5", "new", "z", "7"), ("6", None, None, None)
    )
    input_dir = write_inputs(
        tmp_path, stg_billing_clean=trusted_bills, stg_billing_dirty=dirty_bills
    )
    estimates = collect_sorted_rows(predictions.gross_amount_estimate(spark, input_dir))
    assert [row[-1] for row in estimates] == pytest.approx([100, 900, 200], rel=0.005)

    input_dir = write_inputs(tmp_path / "untrained", stg_billing_dirty=dirty_bills)
    assert [
        row[-1]
        for row in collect_sorted_rows(
            predictions.gross_amount_estimate(spark, input_dir)
        )
    ] == [0] * 3


def test_segments_have_low_inertia_and_are_ordered_by_activity(spark, samples):
    segments_pdf = predictions.patient_segments(spark, samples).toPandas()
    revenue = segments_pdf.lifetime_revenue.astype(float).fillna(0).clip(lower=0)
    features = np.log1p(np.column_stack([segments_pdf.total_visits, revenue]))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98
    assert (
        squared_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        < 0.1 * (features**2).sum()
    )
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


@pytest.mark.parametrize("patients", [0, 3])
def test_patients_with_identical_features_share_one_segment(spark, tmp_path, patients):
    rows = [{"patient_id": str(i)} for i in range(patients)]
    segments_df = predictions.patient_segments(
        spark, write_inputs(tmp_path, stg_patients_clean=rows)
    )
    assert collect_sorted_rows(segments_df, "segment") == [(0,)] * patients


def test_match_scores_distinguish_injected_duplicates_from_relatives(spark, tmp_path):
    # All patients, phone numbers and addresses are randomly generated test data.
    rng = random.Random(5)

    def generate_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    def generate_patient(patient_id):
        return {
            "patient_id": patient_id,
            "full_name": f"{generate_word()} {generate_word()}",
            "dob": str(date.fromordinal(rng.randint(710_000, 735_000))),
            "phone": str(rng.randint(6 * 10**9, 10**10 - 1)),
            "email": f"{generate_word()}@ward.test",
            "city": f"City {rng.randint(1, 8)}",
        }

    patients = [generate_patient(f"P{i}") for i in range(600)]
    rows, duplicate_pairs = list(patients), set()
    for i, original in enumerate(patients[:120]):
        given_name, family_name = original["full_name"].split()
        overrides = [
            {"full_name": f"{given_name[1:]} {family_name}", "phone": None},
            {
                "full_name": f"{family_name}, {given_name}",
                "email": f"{generate_word()}@ward.test",
            },
            {"dob": "1900-01-01"},
            {"phone": "9000000000", "email": None},
        ][i % 4]
        rows.append(original | overrides | {"patient_id": f"Q{i}"})
        duplicate_pairs.add((f"P{i}", f"Q{i}"))
    for i, original in enumerate(patients[100:300]):
        family_name = original["full_name"].split()[1]
        shared_fields = {
            "full_name": f"{generate_word()} {family_name}",
            "phone": original["phone"],
            "city": original["city"],
        }
        rows.append(generate_patient(f"R{i}") | shared_fields)

    scored_df = predictions.patient_match_scores(
        spark, write_inputs(tmp_path, stg_patients_clean=rows)
    )
    scores = {row[:2]: row.match_probability for row in scored_df.collect()}
    assert {
        pair for pair, probability in scores.items() if probability > 0.5
    } == duplicate_pairs
    assert len(scores) >= len(duplicate_pairs) + 200


def test_match_scores_cover_all_candidate_pairs_and_downweight_common_values(
    spark, tmp_path
):
    # Synthetic data. Records 2, 3 and 4 are the same patient; record 1 is a relative.
    columns = ("patient_id", "full_name", "dob", "phone")
    patients = [
        ("1", "Bo Vale", "1950-05-05", "6000000001"),
        ("2", "Ann Vale", "1970-01-01", "6000000001"),
        ("3", "Ann Vale", "1970-01-01", "6000000001"),
        ("4", "Annabel Vale-Reed", "1970-01-01", "6000000001"),
        ("5", "Cy Late", None, "6000000002"),
        ("6", "Cy Late", None, "6000000002"),
        ("7", "Di Orn", None, "9000000000"),
        ("8", "Di Orn", None, "9000000000"),
        *((f"X{i}", str(i) * 4, None, "9000000000") for i in range(100, 200)),
    ]
    input_dir = write_inputs(
        tmp_path, stg_patients_clean=[dict(zip(columns, row)) for row in patients]
    )
    scratch_dir = Path(urlparse(new_temp_path(spark, "probe")).path).parent
    existing_files = set(scratch_dir.rglob("*.parquet"))
    scored_pairs = {
        row[:2]: row
        for row in predictions.patient_match_scores(spark, input_dir).collect()
    }

    assert {*combinations("1234", 2), ("5", "6"), ("7", "8")} == {
        pair for pair in scored_pairs if pair[0] < "X"
    }
    assert (
        scored_pairs["2", "3"].dob_agreement == "SAME"
        and scored_pairs["2", "3"].match_probability > 0.5
    )
    assert scored_pairs["7", "8"].phone_agreement == "SAME"
    assert (
        scored_pairs["7", "8"].match_probability
        < scored_pairs["5", "6"].match_probability
    )
    new_files = set(scratch_dir.rglob("*.parquet")) - existing_files
    assert all("match_probability" in pq.read_schema(file).names for file in new_files)
