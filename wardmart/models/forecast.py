"""Forecast daily appointments per department for staffing.

A ridge Poisson regression on hospital-wide daily totals models the trend and the yearly and weekly
seasonality. The forecast is allocated to departments by their recency-weighted share of visits,
then adjusted by a weekday factor that shrinks towards 1 for low-volume departments.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    cos,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    sin,
    var_pop,
    zeroifnull,
)

from wardmart.scratch import ScratchSpace

YEAR_DAYS = 365.25
SHARE_HALF_LIFE_DAYS = 180
# A department's own weekday pattern gets 50% weight at this many visits on that weekday.
PRIOR_VISITS = 300
# Prior scale of the coefficients on log visits. Shrinks them towards zero when the history is
# short or a bulk import has concentrated it on a few days.
PRIOR_EFFECT = 0.3


def daily_visit_forecast(
    appointments: DataFrame,
    train_start: date,
    train_end: date,
    horizon_days: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``forecast_visits`` and ``actual_visits`` for ``horizon_days`` after ``train_end``.

    Covers departments with at least one appointment in the training period. Rows dated after that
    period are used only for the actuals.
    """
    forecast_start = train_end + timedelta(1)
    forecast_end = train_end + timedelta(horizon_days)
    counts = (
        appointments.groupBy("department", col("appt_date").alias("day"))
        .count()
        .dropna()
    )
    counts = scratch.pin(counts.filter(col("day").between(train_start, forecast_end)))
    history = counts.filter(col("day") <= train_end)
    # Safe to broadcast: one row per training or forecast day, regardless of input size.
    hospital_visits = broadcast(
        scratch.pin(_fit_hospital_daily_visits(history, train_end, forecast_end))
    )

    weekday = F.weekday("day").alias("weekday")
    decay = F.pow(0.5, datediff(lit(train_end), "day") / SHARE_HALF_LIFE_DAYS)
    expected = hospital_visits.filter(col("day") <= train_end).groupBy(weekday)
    expected = expected.agg(F.sum(decay * col("visits")).alias("expected"))
    observed = history.groupBy("department", weekday).agg(
        F.sum(decay * col("count")).alias("seen")
    )
    total_expected = expected.agg(F.sum("expected")).scalar()
    department_totals = observed.groupBy("department").agg(
        F.sum("seen").alias("all_seen")
    )

    share = col("all_seen") / total_expected
    weekday_factor = (zeroifnull("seen") + PRIOR_VISITS) / (
        share * zeroifnull("expected") + PRIOR_VISITS
    )
    return (
        department_totals.withColumn(
            "day", explode(sequence(lit(forecast_start), lit(forecast_end)))
        )
        .select("*", weekday)
        .join(hospital_visits, "day")
        .join(expected, "weekday", "left")
        .join(observed, ["department", "weekday"], "left")
        .join(counts, ["department", "day"], "left")
        .select(
            "department",
            col("day").alias("forecast_date"),
            zeroifnull("count").alias("actual_visits"),
            (col("visits") * share * weekday_factor).alias("forecast_visits"),
        )
    )


def _fit_hospital_daily_visits(
    history: DataFrame, train_end: date, forecast_end: date
) -> DataFrame:
    """Return predicted total ``visits`` per ``day``, from first appointment to ``forecast_end``."""
    history_start = history.agg(F.min("day")).first()[0] or train_end
    days = history.sparkSession.range(
        0, (forecast_end - history_start).days + 1, numPartitions=1
    ).select(date_add(lit(history_start), col("id").cast("int")).alias("day"))
    years = datediff("day", lit(train_end)) / YEAR_DAYS
    feature_cols = [
        (F.weekday("day") == weekday).cast("double") for weekday in range(7)
    ]
    feature_cols += [years, sin(2 * math.pi * years), cos(2 * math.pi * years)]
    days = days.withColumn("features", array_to_vector(array(*feature_cols)))

    train_df = (
        days.filter(col("day") <= train_end)
        .join(history.groupBy("day").agg(F.sum("count").alias("total")), "day", "left")
        .fillna(0, "total")
    )
    n_visits, mean, variance = train_df.agg(
        *(f("total") for f in (F.sum, avg, var_pop))
    ).first()
    if not n_visits:
        return days.select("day", lit(0.0).alias("visits"))
    # Overdispersed counts are less informative, so scale the regularisation by the dispersion.
    dispersion = 1 + variance / mean
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="total",
        regParam=dispersion / n_visits / PRIOR_EFFECT**2,
        tol=1e-3,
    )
    predictions = regression.fit(train_df).transform(days)
    return predictions.select("day", col("prediction").alias("visits"))
