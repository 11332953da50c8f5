"""K-means customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    date_diff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from martsmith.functions.times import wall_clock_date
from martsmith.plans.restaurant.sales import order_count, total_sales, with_prices
from martsmith.session import materialize, run_concurrently

FEATURES = ("recency_days", "order_count", "total_sales")

_KMEANS_RUNS = 3


def segment_customers(
    lines: DataFrame, menu: DataFrame, num_segments: int
) -> DataFrame:
    """Return each customer's RFM features and ``segment``, numbered in descending order of spend.

    Features are log-transformed and standardized. K-means is fitted to all customers;
    identical feature vectors are collapsed into one weighted row.
    """
    profiles = _build_rfm_profiles(lines, menu)
    features = _standardize_features(profiles)
    centroids = _fit_centroids(_build_weighted_points(profiles, features), num_segments)
    distances = array(
        *(
            sum((x - float(c)) * (x - float(c)) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return profiles.withColumn(
        "segment", array_position(distances, array_min(distances)).cast("int")
    )


def _build_rfm_profiles(lines: DataFrame, menu: DataFrame) -> DataFrame:
    # Filter out null customers only after finding the last day, since their lines may be the most recent.
    totals = with_prices(lines, menu).groupBy("cust_id")
    totals = materialize(
        totals.agg(
            wall_clock_date(F.max("created_at")).alias("day"),
            order_count(),
            total_sales(),
        ),
        "profiles",
    )
    last_day = lit(totals.agg(F.max("day")).first()[0])
    return (
        totals.filter(col("cust_id").isNotNull())
        .withColumn("recency_days", date_diff(last_day, "day"))
        .select("cust_id", *FEATURES)
        .fillna({"total_sales": 0})
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in FEATURES
    ]
    stats = profiles.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    return [
        (x - mean) / stddev if varies else lit(0.0)
        for x, (mean, stddev, varies) in zip(log_features, stats)
    ]


def _build_weighted_points(profiles: DataFrame, features: list[Column]) -> DataFrame:
    return materialize(
        profiles.groupBy(array(*features).alias("point")).agg(
            count("*").alias("weight")
        ),
        "points",
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the lowest-cost centroids from several runs, since one run can waste a centroid on an outlier."""
    centroids = [row.point for row in points.take(num_segments + 1)] or [
        [0.0] * len(FEATURES)
    ]
    if len(centroids) > num_segments:
        vectors = points.select(
            array_to_vector(col("point")).alias("features"), "weight"
        )
        kmeans = KMeans(
            k=num_segments, weightCol="weight", initSteps=3, maxIter=100, tol=0.003
        )
        fit_tasks = [
            partial(kmeans.fit, vectors, {kmeans.seed: seed})
            for seed in range(_KMEANS_RUNS)
        ]
        best_model = min(
            run_concurrently(points.sparkSession, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = [list(centroid) for centroid in best_model.clusterCenters()]
    return sorted(centroids, key=lambda centroid: centroid[::-1], reverse=True)
