"""Customer segmentation by purchasing behaviour, using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count,
    date_diff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.analytics.customers import filter_with_customer_and_date
from tillhouse.functions.money import mean
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.storage.workspace import checkpoint

FEATURES = ("recency_days", "orders", "avg_sales", "avg_quantity")


def build_customer_features(orders_df: DataFrame) -> DataFrame:
    """Return each customer's days since last order, order count, mean sales and mean quantity."""
    customers_df = checkpoint(
        filter_with_customer_and_date(orders_df)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last"),
            count("*").alias("orders"),
            mean("sales").alias("avg_sales"),
            F.avg("quantity").alias("avg_quantity"),
        )
    )
    latest_date = lit(customers_df.agg(F.max("last")).first()[0]).cast("date")
    return customers_df.withColumn(
        "recency_days", date_diff(latest_date, "last")
    ).select("customer_id", *FEATURES)


def cluster_customers(
    customers_df: DataFrame, num_clusters: int = 5, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Add each customer's ``cluster``, numbered from 0 in ascending order of the centroid's order count.

    Features are log-transformed, so that a few outlier accounts don't each get a cluster, and standardized.
    k-means can converge to a poor local optimum, so the lowest-cost model from several runs is used.
    """
    if customers_df.isEmpty():
        return customers_df.withColumn("cluster", lit(0))
    features_df = customers_df.withColumn(
        "features", array_to_vector(array(*_standardized_logs(customers_df)))
    )

    def fit(run_index: int) -> KMeansModel:
        # One initialization step per additional centroid finds them all, even with very few distinct points.
        return KMeans(
            k=num_clusters,
            initSteps=num_clusters - 1,
            maxIter=100,
            tol=0.01,
            seed=seed + run_index,
        ).fit(training_df)

    training_df = features_df.select("features").persist()
    try:
        models = run_in_parallel(customers_df.sparkSession, fit, range(num_runs))
    finally:
        training_df.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    frequencies = [
        centroid[FEATURES.index("orders")] for centroid in best_model.clusterCenters()
    ]
    clusters_by_frequency = sorted(range(len(frequencies)), key=frequencies.__getitem__)
    cluster_id = array_position(lit(clusters_by_frequency), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *customers_df.columns, cluster_id.cast("int").alias("cluster")
    )


def _standardized_logs(customers_df: DataFrame) -> list[Column]:
    log_features = [log1p(greatest(F.col(name), lit(0))) for name in FEATURES]
    stats = customers_df.agg(
        *[
            struct(F.avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    ).first()
    return [
        (col - avg) / stddev if has_variance else lit(0.0)
        for col, (avg, stddev, has_variance) in zip(log_features, stats)
    ]
