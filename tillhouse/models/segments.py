"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.operators.months import RetainedMonthRange
from tillhouse.plans.model import open_model
from tillhouse.scratch import checkpoint

_SEED = 7


def cluster_customers_by_value(
    fact: DataFrame, month_range: RetainedMonthRange, num_clusters: int = 6
) -> DataFrame:
    """Cluster customers by k-means on recency, frequency and spend.

    The features are log-transformed and standardised so that a few outlier accounts do not form their own cluster.
    """
    customers = checkpoint(compute_rfm_metrics(fact, month_range))
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0)))
        for name in customers.columns[1:]
    ]
    agg_exprs = (
        F.count("*"),
        array(*map(avg, log_cols)),
        array(*map(stddev_pop, log_cols)),
    )
    count, means, stddevs = customers.agg(*agg_exprs).first()
    if count == 0:
        return customers.withColumn("cluster_id", lit(0))
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    kmeans_model = KMeans(
        k=num_clusters, seed=_SEED, maxIter=40, tol=0.01, predictionCol="cluster_id"
    ).fit(features_df)
    return kmeans_model.transform(features_df).drop("features")


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into six segments by recency, frequency and spend."""
    model = open_model(spark, folder)
    return cluster_customers_by_value(model.fact, model.kept)
