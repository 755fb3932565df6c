"""A mergeable quantile sketch stored as DataFrame rows of logarithmic bucket counts (DDSketch, Masson et al. 2019).

Sketches are merged by summing their counts. Merging is exact, so quantiles are independent of partitioning and
merge order, and sketches from separate crawls can be stored and combined later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.002
# Smaller values share one bucket, so that values up to a billion need fewer than 9,000 buckets.
SMALLEST_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Aggregate a column of non-negative values into ``keys, bucket, weight`` rows, ignoring nulls."""
    bucket = ceil(
        log(greatest(col(value_col), lit(SMALLEST_VALUE)))
        / math.log(_BUCKET_GROWTH_FACTOR)
    ).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket weights."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``weight`` and one named quantile column per entry in ``probabilities``.

    Each quantile is the smallest value whose cumulative fraction of the weight reaches the given probability.
    """
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("weight").over(window.orderBy("bucket")) / F.sum(
        "weight"
    ).over(window)
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = [
        F.min(when(col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"), *quantiles)
    )
