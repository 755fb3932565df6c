"""K-means clustering of accounts into peer groups with a similar mix of usage types."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, lit, sqrt, when

from costloom.functions.money import exact_sum, safe_ratio, sum_or_zero
from costloom.operators.pricing import LIST_RATES
from costloom.session import run_concurrently
from costloom.sources.scratch import materialize

USAGE_CATEGORIES = (*LIST_RATES, "other")

PROFILES_PER_TASK = 200_000
NUM_INITS = 3


def build_usage_profiles(line_items: DataFrame) -> DataFrame:
    """Compute each account's ``total_cost`` and ``profile`` (cost share per usage category) from positive charges."""
    category = when(col("usage_type").isin(*LIST_RATES), col("usage_type")).otherwise(
        "other"
    )
    shares = [
        safe_ratio(sum_or_zero(when(col("kind") == name, col("cost_usd"))), exact_sum())
        for name in USAGE_CATEGORIES
    ]
    return (
        line_items.filter(col("account_id").isNotNull() & (col("cost_usd") > 0))
        .groupBy("account_id", category.alias("kind"))
        .agg(exact_sum().alias("cost_usd"))
        .groupBy("account_id")
        .agg(exact_sum().alias("total_cost"), array(*shares).alias("profile"))
    )


def peer_groups(line_items: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Return each account's ``cluster_no`` and the Euclidean distance from its profile to the cluster centroid."""
    profiles = materialize(build_usage_profiles(line_items), "usage-profiles")
    assignments = _assign_clusters(profiles, k, seed)
    means = [avg(col("profile")[i]) for i in range(len(USAGE_CATEGORIES))]
    centroids = assignments.groupBy("cluster_no").agg(array(*means).alias("centre"))
    squared_distance = sum(
        (col("profile")[i] - col("centre")[i]) ** 2
        for i in range(len(USAGE_CATEGORIES))
    )
    # Safe to broadcast: there are at most `k` centroids.
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "account_id",
        "total_cost",
        "cluster_no",
        sqrt(squared_distance).alias("centre_distance"),
    )


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    num_accounts, min_profile, max_profile = profiles.agg(
        count("*"), F.min("profile"), F.max("profile")
    ).first()
    if min_profile == max_profile:
        return profiles.withColumn("cluster_no", lit(0))
    # Partition and sort by profile so that the seeded fit is reproducible across runs.
    points = profiles.select("profile").repartition(
        1 + num_accounts // PROFILES_PER_TASK, "profile"
    )
    features = array_to_vector("profile")
    model = _fit_best_model(
        points.sortWithinPartitions("profile").withColumn("features", features), k, seed
    )
    return model.transform(profiles.withColumn("features", features)).drop("features")


def _fit_best_model(points: DataFrame, k: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model over several initializations, since a single run can merge distinct clusters."""

    def fit(init_index: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + init_index, predictionCol="cluster_no").fit(
            points
        )

    models = run_concurrently(
        points.sparkSession, {str(i): partial(fit, i) for i in range(NUM_INITS)}
    )
    # Round the training cost so that floating-point noise does not break ties between equally good fits.
    return min(
        models.values(), key=lambda model: float(f"{model.summary.trainingCost:.6e}")
    )
