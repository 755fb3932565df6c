"""Approximate aggregates using mergeable sketches. Tasks shuffle one small sketch per group instead of line items."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
    xxhash64,
)

from costloom.functions.money import MICROS_PER_DOLLAR
from costloom.schemas import COST

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.04%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def active_resources(line_items_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each service's distinct resources per day and over a trailing window of ``days`` days."""
    daily_sketches_df = (
        line_items_df.filter(
            col("usage_date").isNotNull() & col("resource_id").isNotNull()
        ).groupBy("service", "usage_date")
        # Hash the ID first because the sketch would skip an empty string.
        .agg(
            hll_sketch_agg(xxhash64("resource_id"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            )
        )
    )
    return (
        daily_sketches_df.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("service", date_add("usage_date", "age").alias("usage_date"))
        .agg(
            F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
                "day_resources"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_resources"),
        )
        .filter(col("day_resources").isNotNull())
    )


def cost_quantiles(
    line_items_df: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate line item cost quantiles per service and usage type, with one column per named quantile.

    The sketch stores integer micro-dollars, so every estimate is the exact cost of an actual line item.
    """
    cost_micros = (col("cost_usd") * MICROS_PER_DOLLAR).cast("bigint")
    sketches_df = (
        line_items_df.filter(col("cost_usd").isNotNull())
        .groupBy("service", "usage_type")
        .agg(
            count("*").alias("line_count"),
            kll_sketch_agg_bigint(cost_micros, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
        for name, rank in quantiles.items()
    }
    estimates_usd = {
        name: (estimate / MICROS_PER_DOLLAR).cast(COST)
        for name, estimate in estimates.items()
    }
    return sketches_df.withColumns(estimates_usd).drop("sketch")
