"""K-means segmentation of users by activity mix."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from shoptrail.catalog import query
from shoptrail.functions.urls import KIND_PREFIXES, action_kind
from shoptrail.operators.reshape import filter_not_null
from shoptrail.plans.shop import Shop
from shoptrail.sources.scratch import materialize, materialize_with_count

# K-means only finds a local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 2
MAX_STARTS = 10


def cluster_users(
    events: DataFrame, segments: int = 4, min_actions: int = 10
) -> DataFrame:
    """Return the four action shares and k-means segment of users with at least `min_actions`."""
    shares = {
        f"{kind}_share": count_if(col("kind") == kind) / count("*")
        for kind in KIND_PREFIXES
    }
    users = materialize(
        filter_not_null(events, "user_id")
        .withColumn("kind", action_kind())
        .filter(col("kind") != "other")
        .groupBy("user_id")
        .agg(
            count("*").alias("actions"),
            *(share.alias(name) for name, share in shares.items()),
        )
        .filter(col("actions") >= min_actions)
        .drop("actions")
    )
    features = array_to_vector(array(*shares))
    weighted_points, num_distinct = materialize_with_count(
        users.groupBy(*shares).count()
    )
    if num_distinct < 2:
        return users.withColumn("segment", lit(0))
    model = _fit_kmeans(
        weighted_points.withColumn("features", features), min(segments, num_distinct)
    )
    return model.transform(users.withColumn("features", features)).drop("features")


def _fit_kmeans(weighted_points: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost of up to `NUM_INITIALIZATIONS` fits with `k` non-empty clusters."""
    models = []
    for seed in range(MAX_STARTS):
        estimator = KMeans(
            k=k,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=5e-4,
        )
        model = estimator.setInitSteps(2 + seed).fit(weighted_points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            models.append(model)
        if len(models) == NUM_INITIALIZATIONS:
            break
    if not models:
        raise RuntimeError(
            f"none of {MAX_STARTS} fits used all {k} segments; ask for fewer"
        )
    return min(models, key=lambda fitted: fitted.summary.trainingCost)


@query
def segment_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their mix of searches, views, store visits and payments."""
    return cluster_users(Shop(spark, data_dir).events())
