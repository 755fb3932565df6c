"""Tag-based cost attribution: tag normalization and coverage, chargeback and ownership history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lead, when

from costloom.functions.money import exact_sum, coalesce_zero, safe_ratio, sum_or_zero
from costloom.functions.tags import normalize_numbered_tag, normalize_env, is_missing
from costloom.schemas import TAG_COLUMNS


def normalize_tags(lines: DataFrame) -> DataFrame:
    """Normalize the team, env and app tags to their canonical values."""
    return lines.withColumns(
        {
            "team": normalize_numbered_tag(col("team"), "team"),
            "env": normalize_env(col("env")),
            "app": normalize_numbered_tag(col("app"), "app"),
        }
    )


def normalized_tag_spend(lines: DataFrame) -> DataFrame:
    """Aggregate spend by normalized team, env and app, counting the raw variants merged into each group."""
    # Aggregate before normalizing so the regexes run once per tag combination instead of once per line item.
    variants_df = lines.groupBy(*TAG_COLUMNS).agg(
        count("*").alias("lines"), exact_sum().alias("cost_usd")
    )
    return (
        normalize_tags(variants_df)
        .groupBy(*TAG_COLUMNS)
        .agg(
            count("*").alias("spellings"),
            F.sum("lines").alias("line_count"),
            exact_sum().alias("total_cost"),
        )
    )


def tag_coverage(lines: DataFrame) -> DataFrame:
    """Count the line items missing each tag and sum the spend missing any tag, per account and vendor."""
    has_missing_tag = is_missing("team") | is_missing("env") | is_missing("app")
    return lines.groupBy("account_id", "cloud_vendor").agg(
        count("*").alias("line_count"),
        *(count_if(is_missing(tag)).alias(f"no_{tag}_lines") for tag in TAG_COLUMNS),
        sum_or_zero().alias("total_cost"),
        sum_or_zero(when(has_missing_tag, col("cost_usd"))).alias("untagged_cost"),
    )


def allocate_untagged_cost(lines: DataFrame) -> DataFrame:
    """Allocate each account's untagged (null-team) spend to its teams in proportion to their direct spend.

    Only teams with positive spend are eligible. The null-team row gets an offsetting allocation.
    """
    account_window = Window.partitionBy("account_id")
    direct_cost = col("direct_cost")
    is_untagged = col("team").isNull()
    is_eligible = ~is_untagged & (direct_cost > 0)
    untagged_cost = coalesce_zero(
        F.sum(when(is_untagged, direct_cost)).over(account_window)
    )
    eligible_cost = F.sum(when(is_eligible, direct_cost)).over(account_window)
    allocated_cost = (
        when(
            is_eligible,
            untagged_cost.cast("double") * safe_ratio(direct_cost, eligible_cost),
        )
        .when(is_untagged & eligible_cost.isNotNull(), (-untagged_cost).cast("double"))
        .otherwise(0.0)
    )
    team_costs_df = lines.groupBy("account_id", "team").agg(
        sum_or_zero().alias("direct_cost")
    )
    return team_costs_df.withColumn("allocated_cost", allocated_cost)


def resource_tag_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each resource's team, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The owner on each day is the team with the most line items. Days without line items do not close an interval.
    """
    team_counts_df = (
        lines.dropna(subset=["resource_id", "usage_date", "team"])
        .groupBy("resource_id", "usage_date", "team")
        .count()
    )
    # All three windows partition by resource alone, so they share one shuffle and one sort.
    resource_window = Window.partitionBy("resource_id")
    rank_window = resource_window.orderBy("usage_date", desc("count"), "team")
    date_window = resource_window.orderBy("usage_date")
    return (
        team_counts_df.withColumn(
            "outvoted",
            lag("usage_date").over(rank_window).eqNullSafe(col("usage_date")),
        )
        .filter(~col("outvoted"))
        .withColumn("unchanged", lag("team").over(date_window).eqNullSafe(col("team")))
        .filter(~col("unchanged"))
        .select(
            "resource_id",
            col("usage_date").alias("valid_from"),
            lead("usage_date").over(date_window).alias("valid_to"),
            "team",
        )
    )
