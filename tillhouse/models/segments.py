"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_values
from tillhouse.schemas import INT, MONEY
from tillhouse.storage.tables import checkpoint, run_concurrently

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
FEATURE_COLUMNS = tuple(f"{name}_feature" for name in RFM_COLUMNS)

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
NUM_KMEANS_RUNS = 3


def customer_segments(sales: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each customer a ``segment``, numbered from 1 in ascending order of spend.

    Features are the log-transformed, standardised RFM values. Negative spend is clipped to 0.
    """
    spend = F.greatest("monetary", F.lit(0)).cast(MONEY)
    customers = compute_rfm_values(sales).withColumn("monetary", spend)
    log_values = [F.log1p(name) for name in RFM_COLUMNS]
    moments = (
        F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
        for x in log_values
    )
    stats = customers.agg(*moments).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(1))

    standardised = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_values, stats)
    ]
    points = customers.withColumns(dict(zip(FEATURE_COLUMNS, standardised)))
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    weighted_points = points.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    model = _fit_best_kmeans(assembler.transform(weighted_points), n_segments)

    predictions = model.transform(assembler.transform(points))
    cluster_spend = (
        predictions.groupBy("prediction").agg(F.avg("monetary_feature")).collect()
    )
    ranked_clusters = [
        cluster for cluster, _ in sorted(cluster_spend, key=lambda row: row[::-1])
    ]
    segment = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast(INT)
    return predictions.select(*customers.columns, segment.alias("segment"))


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    points = checkpoint(points.select("features", "weight"))
    estimators = (
        KMeans(k=k, weightCol="weight", initSteps=k, maxIter=100, tol=5e-3, seed=seed)
        for seed in range(NUM_KMEANS_RUNS)
    )
    models = run_concurrently(
        points.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)
