"""Customer segmentation by recency, frequency, average line value and discount usage."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from tillroll.common.scratch import materialise
from tillroll.datasets import load_curated
from tillroll.functions.numbers import is_finite
from tillroll.reports.aggregates import line_count
from tillroll.reports.customers import recency_days

# K-means occasionally produces an empty cluster; the fit is then retried with the next seed.
SEEDS = (1, 2, 3, 4, 5)
# K-means has converged when no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01


def customer_traits(curated: DataFrame) -> DataFrame:
    """Compute each customer's recency, line count, mean sales and share of high-discount lines."""
    customer_lines = curated.filter("customer_id IS NOT NULL")
    customers = customer_lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        line_count(),
        avg("sales").alias("avg_sales"),
        (count_if(col("discount_band") == "High") / count("*")).alias(
            "high_discount_share"
        ),
    )
    recency = recency_days(curated, "last_order_date")
    return customers.select(
        "customer_id", recency, "line_count", "avg_sales", "high_discount_share"
    )


def segment_customers(curated: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster standardised ``customer_traits`` with k-means, adding a zero-based ``segment_no``."""
    features = materialise(customer_traits(curated), "customer-traits")
    scaled_columns = _standardise_features(features)
    if not scaled_columns:
        return features.withColumn("segment_no", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(scaled_columns)))
    return _fit_kmeans(vectors, num_segments).transform(vectors).drop("features")


def _standardise_features(features: DataFrame) -> list[Column]:
    """Return the non-constant features scaled to mean 0 and variance 1. Infinities become 0."""
    columns = [
        col("recency_days"),
        log("line_count"),
        when(is_finite(col("avg_sales")), col("avg_sales")),
        col("high_discount_share"),
    ]
    moments = features.agg(
        *(array(avg(column), stddev_pop(column)) for column in columns)
    ).first()
    return [
        zeroifnull((column - mean) / stddev)
        for column, (mean, stddev) in zip(columns, moments, strict=True)
        if stddev and math.isfinite(stddev)
    ]


def _fit_kmeans(vectors: DataFrame, num_segments: int) -> KMeansModel:
    for seed in SEEDS:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            tol=CONVERGENCE_TOLERANCE,
            maxIter=100,
            predictionCol="segment_no",
        )
        model = kmeans.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == len(
            model.clusterCenters()
        ):
            break
    return model


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by purchasing behaviour, for campaign targeting."""
    return segment_customers(load_curated(spark, data_dir, "customer_id"))
