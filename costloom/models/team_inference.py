"""Infer a line item's team from its other attributes.

The model is a rule table that maps feature values, at decreasing levels of specificity, to the team with the most
weighted votes. Recent line items weigh more because resource ownership changes. The most specific match is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    struct,
    when,
)

from costloom.sources.scratch import materialize

FEATURES = ("account_id", "service", "region", "env", "app")
RULE_LEVELS = (
    FEATURES,
    ("account_id", "service", "region"),
    ("account_id", "app"),
    ("app",),
    ("account_id",),
)
# Vote weights halve with each week of age, down to 1. Integer weights keep sums independent of aggregation order.
HALVINGS = 8


def infer_teams(line_items: DataFrame, cutoff: date) -> DataFrame:
    """Train on tagged line items before ``cutoff`` and predict a team for each feature combination on or after it."""
    age_weeks = floor(datediff(lit(cutoff), "usage_date") / 7)
    weight = F.pow(2, greatest(HALVINGS - age_weeks, lit(0))).cast("bigint")
    training_data = line_items.filter(
        (col("usage_date") < cutoff) & col("team").isNotNull()
    )
    votes = materialize(
        training_data.groupBy(*FEATURES, "team").agg(F.sum(weight).alias("votes")),
        "team-votes",
    )

    # Materializing gives Spark size statistics, so it can broadcast the rules or split skewed join partitions.
    rules = materialize(
        _top_team_per_key(votes.select(_rule_keys(), "team", "votes"), "rule"),
        "team-rules",
    )
    inference_data = (
        line_items.filter(col("usage_date") >= cutoff)
        .groupBy(*FEATURES)
        .agg(
            count("*").alias("line_count"),
            count_if(col("team").isNull()).alias("untagged_lines"),
        )
    )
    most_specific_match = min_by(
        "team", when(col("team").isNotNull(), col("rule.level"))
    )
    return (
        inference_data.select("*", _rule_keys())
        .join(rules, "rule", "left")
        .groupBy(*inference_data.columns)
        .agg(most_specific_match.alias("predicted_team"))
        .withColumn(
            "predicted_team",
            coalesce("predicted_team", _top_team_per_key(votes).scalar()),
        )
    )


def _rule_keys() -> Column:
    """Explode each row into one ``rule`` join key per level, with the level's unused features set to null."""
    keys = [
        struct(
            lit(level).alias("level"),
            *(
                (
                    col(name) if name in level_features else lit(None).cast("string")
                ).alias(name)
                for name in FEATURES
            ),
        )
        for level, level_features in enumerate(RULE_LEVELS)
    ]
    return explode(array(*keys)).alias("rule")


def _top_team_per_key(votes: DataFrame, *keys: str) -> DataFrame:
    """Return the team with the most votes per key, breaking ties by ascending team name."""
    vote_totals = votes.groupBy(*keys, "team").agg(F.sum("votes").alias("votes"))
    return vote_totals.groupBy(*keys).agg(
        F.min(struct(-col("votes"), "team"))["team"].alias("team")
    )
