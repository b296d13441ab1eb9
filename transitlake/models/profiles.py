"""Cluster routes by the hourly distribution of their delays."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from transitlake.concurrency import run_concurrently
from transitlake.delays.records import delay_records
from transitlake.storage.scratch import save


def cluster_routes(
    raw_delay: DataFrame,
    num_clusters: int = 3,
    min_records: int = 20,
    num_runs: int = 4,
) -> DataFrame:
    """Assign each route with enough timed `records` a k-means `cluster` by its hourly shares.

    A single run may waste a cluster on one outlier route, so the lowest-cost of several is used.
    Clusters are numbered by peak hour, which keeps the labels consistent across runs.
    """
    shares = array(*(expr(f"count_if(hour = {hour}) / count(*)") for hour in range(24)))
    profiles = save(
        delay_records(raw_delay, "route", "hour")
        .groupBy("route")
        .agg(count("*").alias("records"), shares.alias("shares"))
        .filter(col("records") >= min_records)
    )
    if profiles.metrics["count"] == 0:
        return profiles.rows.select("route", "records", lit(0).alias("cluster"))
    features = profiles.rows.withColumn("features", array_to_vector("shares"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-6).fit(features)

    models = (
        run.result()
        for run in run_concurrently(features.sparkSession, fit, range(num_runs))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    peaks = [
        (centroid.argmax(), i) for i, centroid in enumerate(best_model.clusterCenters())
    ]
    labels = lit([sorted(peaks).index(peak) for peak in peaks])
    cluster = labels[col("prediction")]
    return best_model.transform(features).select(
        "route", "records", cluster.alias("cluster")
    )
