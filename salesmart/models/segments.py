"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from salesmart.functions.amounts import sum_columns
from salesmart.models.holdout import latest_order_day
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import Source, load_tables

_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means. ``segment_id`` 1 is the highest-spending segment.

    The three RFM features are heavily skewed, so they are log-transformed and standardized.
    """
    customer_totals = materialize(
        grains.compute_order_totals(load_tables(spark, source))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("order_date"),
            count("*").alias("orders"),
            *sum_columns("revenue"),
        ),
        "buyers",
    )
    # Filter out anonymous orders only after aggregating, since one of them may be the latest order.
    customers = customer_totals.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        datediff(latest_order_day(customer_totals), "order_date").alias("recency_days"),
        "orders",
        "revenue",
    )
    log_features = [
        log1p(greatest(F.col(name), lit(0)))
        for name in ("recency_days", "orders", "revenue")
    ]
    feature_stats = [
        array(*map(agg_func, log_features)) for agg_func in (avg, stddev_pop)
    ]
    num_customers, means, stddevs = customers.agg(count("*"), *feature_stats).first()
    if not any(stddevs):
        return customers.withColumn("segment_id", lit(1))

    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*z_scores)))
    # K-means initialization samples each partition in row order, so partitioning and ordering must be deterministic.
    partitioned_df = features_df.repartition(
        max(num_customers // _CUSTOMERS_PER_TASK, _MIN_TASKS), "customer_id"
    )
    # The block solver fails if there are fewer distinct customers than segments.
    kmeans = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    model = kmeans.fit(partitioned_df.sortWithinPartitions("customer_id"))

    centroid_revenue = [center[-1] for center in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenue)), key=centroid_revenue.__getitem__, reverse=True
    )
    segment_id = array_position(lit(clusters_by_revenue), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *customers.columns, segment_id.alias("segment_id")
    )
