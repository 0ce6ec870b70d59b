"""Patient segmentation by utilization and revenue."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    floor,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from wardmart.parallel import run_for_each
from wardmart.scratch import ScratchSpace

NUM_SEGMENTS = 5
NUM_RESTARTS = 3
# Cell width in standard deviations. Patients in the same cell are fitted as one weighted point.
GRID_CELL_WIDTH = 0.05


def segment_patients(
    utilization: DataFrame, scratch: ScratchSpace, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a ``segment`` column, from 0 (least active) to ``num_segments - 1`` (most active).

    Runs k-means on the standardised logarithms of ``total_visits`` and ``lifetime_revenue``. The
    model is fitted to a fine grid of weighted cells whose size does not grow with the patient
    count, so restarts are cheap. The model with the lowest training cost is used.
    """
    patients = scratch.pin(utilization)
    features = _standardise_features(
        patients, log1p("total_visits"), log1p(greatest("lifetime_revenue", lit(0)))
    )
    cells = patients.groupBy(
        *(floor(feature / GRID_CELL_WIDTH) for feature in features)
    ).agg(array(*map(avg, features)).alias("centre"), count("*").alias("weight"))
    cells = scratch.pin(cells.select("centre", "weight").sortWithinPartitions("centre"))
    if cells.count() < 2:
        return patients.withColumn("segment", lit(0).cast("bigint"))

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments, seed=seed, weightCol="weight", maxIter=50, tol=1e-3
        )
        return estimator.fit(cells.withColumn("features", array_to_vector("centre")))

    models = run_for_each(scratch.spark, fit_kmeans, range(NUM_RESTARTS))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    activity_scores = [
        (centroid.sum(), index)
        for index, centroid in enumerate(best_model.clusterCenters())
    ]
    cluster_ranks = lit(
        [sorted(activity_scores).index(entry) for entry in activity_scores]
    )
    predictions = best_model.transform(
        patients.withColumn("features", array_to_vector(array(*features)))
    )
    return predictions.select(
        *patients.columns,
        get(cluster_ranks, "prediction").cast("bigint").alias("segment")
    )


def _standardise_features(df: DataFrame, *features: Column) -> list[Column]:
    stats = df.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - (mean or 0.0)) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
