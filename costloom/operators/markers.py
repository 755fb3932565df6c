"""Transform watermarks: entries in the key-value job state that record the last load date transformed.

There is one watermark for the whole job, and one per account under ``last_transform_dt/<account_id>``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from costloom.functions.dates import parse_iso_date, load_day
from costloom.functions.money import exact_sum
from costloom.operators.relational import get_rows_to_insert
from costloom.sources.scratch import materialize

TRANSFORM_WATERMARK_KEY = "last_transform_dt"


def _account_watermark_key() -> Column:
    return concat(lit(f"{TRANSFORM_WATERMARK_KEY}/"), "account_id")


def transform_backlog(line_items_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Summarize each account's line items loaded after its watermark, or all of them if it has no valid watermark."""
    watermarks_df = state_df.groupBy("state_key").agg(
        F.max(parse_iso_date(col("state_value"))).alias("mark_date")
    )
    # Pre-aggregate by load date so that even the largest account contributes only a few rows to the join.
    daily_loads_df = line_items_df.groupBy(
        "account_id", load_day().alias("load_day")
    ).agg(
        count("*").alias("line_count"),
        exact_sum().alias("cost_usd"),
        F.min("usage_date").alias("usage_date"),
    )
    return (
        daily_loads_df.join(
            watermarks_df, _account_watermark_key() == col("state_key"), "left"
        )
        .filter(col("mark_date").isNull() | (col("load_day") > col("mark_date")))
        .groupBy("account_id", "mark_date")
        .agg(
            F.sum("line_count").alias("due_lines"),
            exact_sum().alias("due_cost"),
            F.min("usage_date").alias("oldest_usage_date"),
        )
    )


def advance_watermarks(state_df: DataFrame, line_items_df: DataFrame) -> DataFrame:
    """Return the state with each account's watermark advanced to its latest load date, never moving it backward.

    ``outcome`` indicates whether each row was inserted, updated or kept.
    """
    account_groups = line_items_df.filter(col("account_id").isNotNull()).groupBy(
        "account_id"
    )
    latest_df = account_groups.agg(F.max(load_day()).alias("offered_day"))
    # Both joins below use the candidate watermarks, so materialize them to scan the line items only once.
    candidates_df = materialize(
        latest_df.select(_account_watermark_key().alias("state_key"), "offered_day"),
        "marker-offers",
    )
    candidate_date = col("offered_day")
    stored_date = parse_iso_date(col("state_value"))
    should_advance = candidate_date.isNotNull() & (
        stored_date.isNull() | (stored_date < candidate_date)
    )
    existing_df = state_df.join(candidates_df, "state_key", "left").select(
        "state_key",
        when(should_advance, candidate_date.cast("string"))
        .otherwise(col("state_value"))
        .alias("state_value"),
        when(should_advance, "updated").otherwise("kept").alias("outcome"),
    )
    inserted_df = get_rows_to_insert(candidates_df, state_df, ["state_key"]).select(
        "state_key",
        candidate_date.cast("string").alias("state_value"),
        lit("inserted").alias("outcome"),
    )
    return existing_df.unionByName(inserted_df)
