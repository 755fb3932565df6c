"""Spend by individual resource, the finest and fastest-growing grain of billing data."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    when,
    xxhash64,
)

from costloom.functions.money import exact_sum, safe_ratio, sum_or_zero
from costloom.operators.relational import join_null_safe, top_n_per_group


def top_resources(line_items_df: DataFrame, n: int = 25) -> DataFrame:
    """Return each team's top ``n`` resources by cost, with their share of the team's resource spend."""
    totals_df = (
        line_items_df.filter(
            col("resource_id").isNotNull() & col("cost_usd").isNotNull()
        )
        .groupBy("team", "resource_id")
        .agg(exact_sum().alias("total_cost"))
    )
    # Use an aggregate because a window sum would shuffle all of a team's resources to one task.
    team_totals_df = totals_df.groupBy("team").agg(
        exact_sum("total_cost").alias("team_cost")
    )
    top_n_df = top_n_per_group(
        totals_df, n, [desc("total_cost"), asc("resource_id")], ["team"], "cost_rank"
    )
    return join_null_safe(top_n_df, team_totals_df, ["team"]).select(
        "team",
        "cost_rank",
        "resource_id",
        "total_cost",
        safe_ratio(col("total_cost"), col("team_cost")).alias("team_share"),
    )


def heavy_resources(
    line_items_df: DataFrame,
    min_share: Decimal = Decimal("0.001"),
    bucket_bits: int = 14,
) -> DataFrame:
    """Return the heavy hitters: resources with at least ``min_share`` of all charges, with their exact totals.

    Aggregating every resource would shuffle nearly every line item, so a first pass sums by hash bucket, like a
    count-min sketch. Credits are excluded, so a bucket's total is at least that of any resource in it. The
    second pass aggregates only the resources in buckets that reach the threshold.
    """
    charges_df = line_items_df.filter(
        col("resource_id").isNotNull() & (col("cost_usd") > 0)
    ).select(
        "resource_id",
        "cost_usd",
        xxhash64("resource_id").bitwiseAND(2**bucket_bits - 1).alias("bucket"),
    )
    sketch_df = charges_df.groupBy("bucket").agg(exact_sum().alias("bucket_cost"))
    threshold = sketch_df.agg(exact_sum("bucket_cost")).scalar() * lit(min_share)
    # Safe to broadcast: at most 1 / min_share buckets can reach the threshold.
    heavy_buckets_df = broadcast(
        sketch_df.withColumn("limit", threshold).filter(
            col("bucket_cost") >= col("limit")
        )
    )
    return (
        charges_df.join(heavy_buckets_df, "bucket")
        .groupBy("resource_id", "limit")
        .agg(exact_sum().alias("total_cost"))
        .filter(col("total_cost") >= col("limit"))
        .drop("limit")
    )


def new_resource_spend(line_items_df: DataFrame) -> DataFrame:
    """Return the count and cost of new and previously seen resources per day and service."""
    first_seen_date = F.min("usage_date").over(Window.partitionBy("resource_id"))
    is_new, cost = col("is_new"), col("cost_usd")
    return (
        line_items_df.filter(
            col("usage_date").isNotNull() & col("resource_id").isNotNull()
        )
        .groupBy("resource_id", "usage_date", "service")
        .agg(exact_sum().alias("cost_usd"))
        .withColumn("is_new", col("usage_date") == first_seen_date)
        .groupBy("usage_date", "service")
        .agg(
            count_if(is_new).alias("new_resources"),
            count_if(~is_new).alias("known_resources"),
            sum_or_zero(when(is_new, cost)).alias("new_cost"),
            sum_or_zero(when(~is_new, cost)).alias("known_cost"),
        )
    )
