"""Clustering of source hosts by traffic behavior, such as servers, clients and scanners."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.aggregates import count_by
from tallymill.plans.traffic.hosts import contacts

FEATURE_COLUMNS = ["n_packets", "n_bytes", "n_destinations"]

# K-means occasionally produces an empty cluster; the fit is then retried with a different seed.
MAX_FITS = 5


def source_measures(trace: DataFrame) -> DataFrame:
    """Aggregate TCP traffic into `FEATURE_COLUMNS` for each `src_ip`."""
    return (
        contacts(trace)
        .groupBy("src_ip")
        .agg(F.sum("n_packets"), F.sum("n_bytes"), F.count("*"))
        .toDF("src_ip", *FEATURE_COLUMNS)
    )


def _with_feature_vector(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    )


def fit(features: DataFrame, k: int = 5) -> KMeansModel:
    """Fit k-means on log-scaled features, deduplicating identical points and weighting by count."""
    # Each initialization step almost certainly adds a new point, so `k` steps find `k` centroids
    # given enough distinct points. The block solver would fail when all points are identical.
    k_means = KMeans(
        k=k,
        featuresCol="point",
        predictionCol="cluster_no",
        weightCol="n",
        initSteps=k,
        maxIter=100,
        tol=1e-3,
        solver="row",
    )
    points = _with_feature_vector(count_by(features, *FEATURE_COLUMNS))
    for seed in range(MAX_FITS):
        model = k_means.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model


def assign(features: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the predicted `cluster_no` for each source host."""
    return model.transform(_with_feature_vector(features)).drop("point")
