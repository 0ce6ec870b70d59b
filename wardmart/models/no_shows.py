"""Appointment no-show risk prediction."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log,
    regexp_extract,
    weekday,
    year,
    zeroifnull,
)

from wardmart.plans.reports import due_visits
from wardmart.scratch import ScratchSpace

# Smoothing strength: at this many visits, the patient and hospital rates have equal weight.
PRIOR_VISITS = 8
AGE_BAND_YEARS = 10
NUM_HASH_FEATURES = 1 << 12
REGULARISATION = 0.002
MAX_ITERATIONS = 12

_CATEGORICAL_FEATURES = ["department", "weekday", "hour", "age_band"]
_FEATURES = [*_CATEGORICAL_FEATURES, "habit"]


def predict_no_show_risk(
    appointments: DataFrame, patients: DataFrame, cutoff: date, scratch: ScratchSpace
) -> DataFrame:
    """Return the cleaned appointments on or after ``cutoff`` with a ``no_show_probability``.

    Trains a logistic regression on visits due before ``cutoff``, using department, weekday, hour,
    age band and the patient's no-show rate on other visits. If there is no training data, every
    probability is 0.5.
    """
    history = due_visits(appointments).filter(col("appt_date") < cutoff)
    history = history.withColumn("missed", (col("status") == "NO-SHOW").cast("int"))
    upcoming = appointments.filter(col("appt_date") >= cutoff)

    attendance = history.groupBy("patient_id").agg(
        count("*").alias("visits"), F.sum("missed").alias("misses")
    )
    profiles = scratch.pin(
        attendance.join(patients.select("patient_id", "dob"), "patient_id", "full")
    )
    total_visits, total_no_shows = (
        profiles.groupBy().sum("visits", "misses").fillna(0).first()
    )
    base_rate = (total_no_shows + 1) / (total_visits + 2)
    if total_no_shows in (0, total_visits):
        return upcoming.withColumn("no_show_probability", lit(base_rate))

    def add_features(
        df: DataFrame, excluded_visits: int, excluded_no_shows: Column
    ) -> DataFrame:
        """Add features, using a leave-one-out rate for ``habit`` to avoid target leakage."""
        smoothed_rate = (
            zeroifnull("misses") - excluded_no_shows + PRIOR_VISITS * base_rate
        ) / (zeroifnull("visits") - excluded_visits + PRIOR_VISITS)
        age = year("appt_date") - year("dob")
        return df.join(profiles, "patient_id", "left").withColumns(
            {
                "weekday": weekday("appt_date"),
                "hour": regexp_extract("slot", r"\A(\d\d?):", 1).try_cast("int"),
                "age_band": floor(age / AGE_BAND_YEARS),
                "habit": F.round(log(smoothed_rate / (1 - smoothed_rate)), 1),
            }
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    training_data = scratch.pin(
        add_features(history, 1, col("missed")).groupBy(*_FEATURES, "missed").count()
    )
    model = LogisticRegression(
        labelCol="missed",
        weightCol="count",
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
    ).fit(hasher.transform(training_data))
    predictions = model.transform(hasher.transform(add_features(upcoming, 0, lit(0))))
    probability = vector_to_array(col("probability"))[1].alias("no_show_probability")
    return predictions.select(*appointments.columns, probability)
