"""Cluster patients by utilization and cost, as a data-driven alternative to the high-utilizer rule."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from caretrail.models.learning import log_scale
from caretrail.session import map_concurrently
from caretrail.sources.scratch import materialize

MEASURES = (
    "outpatient_visits",
    "emergency_visits",
    "inpatient_stays",
    "total_cost",
    "abnormal_lab_orders",
)

# k-means converges to a local optimum, so try several initializations. Random initialization starts with
# no empty clusters, even when there are barely more points than clusters.
_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")
_POINTS_PER_TASK = 250_000


def patient_segments(
    journeys: DataFrame, num_segments: int = 6, seed: int = 42
) -> DataFrame:
    """Return each patient's k-means `segment` and `distance` from its centroid.

    Each measure is log-transformed and standardized across all patients before clustering.
    """
    points = _standardize(
        materialize(
            journeys.select("patient_id", *(log_scale(m).alias(m) for m in MEASURES))
        )
    )
    weighted_points = points.groupBy("identity", *MEASURES).agg(
        count("*").alias("weight")
    )
    num_distinct = weighted_points.count()
    if num_distinct < 2:
        return points.select(
            "patient_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    # Initial centroids are sampled per partition, so partitioning and row order must be deterministic.
    partitioned = weighted_points.repartition(
        1 + num_distinct // _POINTS_PER_TASK, "identity"
    ).sortWithinPartitions("identity")
    features = array_to_vector(array(*MEASURES))
    examples = partitioned.select(features.alias("features"), "weight").persist()
    try:
        model = _fit_best_model(examples, min(num_segments, num_distinct), seed)
    finally:
        examples.unpersist()

    assigned = assign_to_all_centres(
        points, model.clusterCenters(), min(num_segments, num_distinct)
    )
    centroids = assigned.groupBy("segment").agg(
        struct(*(avg(m).alias(m) for m in MEASURES)).alias("centre")
    )
    distance = sqrt(sum((col(m) - col("centre")[m]) ** 2 for m in MEASURES))
    return assigned.join(broadcast(centroids), "segment").select(
        "patient_id", "segment", distance.alias("distance")
    )


def assign_to_all_centres(
    points: DataFrame, centroids: Sequence[Sequence[float]], num_segments: int
) -> DataFrame:
    """Assign each point to the `segment` of its nearest centroid, reseeding empty clusters with the farthest points.

    A centroid placed on a point always retains that point, so at most `num_segments` replacements are needed.
    """

    def find_nearest() -> Column:
        sq_dists = (
            sum((col(m) - float(coord)) ** 2 for m, coord in zip(MEASURES, centroid))
            for centroid in centroids
        )
        return array_min(
            array(
                *(
                    struct(sq_dist.alias("gap"), lit(i).alias("n"))
                    for i, sq_dist in enumerate(sq_dists)
                )
            )
        )

    for _ in range(num_segments):
        farthest = (
            points.groupBy(find_nearest()["n"])
            .agg(F.max(struct(find_nearest()["gap"], *MEASURES)))
            .collect()
        )
        if len(farthest) == num_segments:
            break
        centroids = [
            *(centroids[segment] for segment, _ in sorted(farthest)),
            max(point for _, point in farthest)[1:],
        ]
    return points.withColumn("segment", find_nearest()["n"])


def _standardize(points: DataFrame) -> DataFrame:
    """Scale each measure to zero mean and unit variance, or set it to 0 if it is constant.

    `identity` is a hash of the unscaled point, so it is unaffected by floating-point error in the means.
    """
    stats = points.agg(
        *(struct(avg(m), stddev_pop(m), F.min(m) < F.max(m)) for m in MEASURES)
    ).first()
    scaled = {
        name: (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(MEASURES, stats)
    }
    return points.withColumn("identity", xxhash64(*MEASURES)).withColumns(scaled)


def _fit_best_model(examples: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means once per initialization and return the model with the lowest training cost."""

    def fit(init_config: tuple[str, int]) -> KMeansModel:
        init_mode, init_seed = init_config
        params = {"initMode": init_mode, "seed": init_seed, "maxIter": 40, "tol": 0.005}
        return KMeans(
            k=num_segments, weightCol="weight", predictionCol="segment", **params
        ).fit(examples)

    models = map_concurrently(
        examples.sparkSession, fit, zip(_INIT_MODES, itertools.count(seed))
    ).values()
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))
