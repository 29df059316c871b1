"""Behavioural client segmentation by clustering on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderneta.operators.lineage import materialize

NUM_SEGMENTS = 5
_SEED = 7

# A standard deviation this small is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-9


def with_segments(rfm: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` column using k-means over all buyers. Segments are numbered in ascending order of spend.

    Visits and spend are log-transformed so that a few outliers do not each form their own
    cluster, and all three features are standardised.
    """
    rfm = materialize(rfm)
    features = [
        F.col("recency_days"),
        F.log("visit_days"),
        F.log1p(F.greatest("spend", F.lit(0))),
    ]
    num_buyers, means, stddevs = rfm.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if not num_buyers or max(stddevs) <= _MIN_STDDEV:
        return rfm.withColumn("segment", F.lit(0))

    scaled = [
        (value - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for value, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = rfm.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(k=num_segments, seed=_SEED, maxIter=50, tol=0.01).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast("int") - 1
    )
    return model.transform(features_df).select(*rfm.columns, segment.alias("segment"))


def profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's client count and mean recency, visit days and spend."""
    means = (
        F.avg(F.col(name).cast("double")).alias(name)
        for name in ("recency_days", "visit_days", "spend")
    )
    return segmented.groupBy("segment").agg(F.count("*").alias("clients"), *means)
