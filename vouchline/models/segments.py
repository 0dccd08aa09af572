"""Behavioural segmentation of referrers using k-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from vouchline.fraud.referrers import referrer_scorecard
from vouchline.operators.collapse import aggregate
from vouchline.session import run_concurrently
from vouchline.sources.scratch import materialize

NUM_SEGMENTS = 5
NUM_INITIALIZATIONS = 2
FEATURES = {
    "log_referrals": "ln(referrals)",
    "success_share": "successful / referrals",
    "invalid_share": "invalid_share",
}

Centroids = list[Sequence[float]]


def assign_segments(df: DataFrame, features: Sequence[str], k: int) -> DataFrame:
    """Add a k-means ``segment`` from 0 to ``k - 1``, with features standardized to zero mean and unit variance.

    Identical feature vectors are deduplicated into one weighted point, and the lowest-cost initialization is kept.
    """
    moments = df.selectExpr(
        *(f"struct(nvl(avg({name}), 0), stddev_pop({name}))" for name in features)
    ).first()
    scaled_cols = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, moments, strict=True)
    )
    scaled_df = df.withColumn("point", array(*scaled_cols))
    points = materialize(aggregate(scaled_df, ["point"], weight="count(*)"))
    centroids = [row.point for row in points.take(k + 1)]
    if len(centroids) > k:
        centroids = _reseed_empty_clusters(points, _fit_best_centroids(points, k), k)
    return _with_nearest_centroid(
        scaled_df, sorted(centroids) or [[0.0] * len(features)]
    ).drop("point", "distance")


def _fit_best_centroids(points: DataFrame, k: int) -> Centroids:
    vectors = points.select(array_to_vector(col("point")).alias("features"), "weight")

    def fit(seed: int) -> KMeansModel:
        return KMeans(weightCol="weight", k=k, seed=seed, maxIter=30, tol=0.005).fit(
            vectors
        )

    best_model = min(
        run_concurrently(points.sparkSession, fit, range(NUM_INITIALIZATIONS)),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Reseed each cluster that k-means left empty with the point farthest from its nearest centroid."""
    while True:
        outliers = (
            _with_nearest_centroid(points, centroids)
            .groupBy("segment")
            .agg(F.max(struct("distance", "point")))
            .collect()
        )
        if len(outliers) == k:
            return centroids
        centroids = [
            *(centroids[segment] for segment, _ in outliers),
            max(farthest for _, farthest in outliers).point,
        ]


def _with_nearest_centroid(points: DataFrame, centroids: Centroids) -> DataFrame:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )

    distances_expr = f"array({', '.join(map(squared_distance_sql, centroids))})"
    with_distance = points.withColumn(
        "distance", F.expr(f"array_min({distances_expr})")
    )
    return with_distance.withColumn(
        "segment", F.expr(f"int(array_position({distances_expr}, distance)) - 1")
    )


def segment_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster referrers into five segments by volume, success and rule violations, numbered by ascending volume."""
    feature_exprs = (f"{expr} AS {name}" for name, expr in FEATURES.items())
    referrers = materialize(
        referrer_scorecard(spark, data_dir).selectExpr("referrer_id", *feature_exprs)
    )
    return assign_segments(referrers, list(FEATURES), NUM_SEGMENTS)
