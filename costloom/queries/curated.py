"""Queries for the curated model: job state, the typed fact table, dimensions and rollups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from costloom.functions.dates import load_day
from costloom.functions.money import exact_sum, sum_or_zero
from costloom.operators import curation, markers
from costloom.operators.record_fields import with_typed_fields
from costloom.operators.relational import union_named_tables
from costloom.plans import curate, job_state, retraction
from costloom.plans.star_schema import publish_star_schema
from costloom.sources.tables import read_repartitioned_table, read_table
from costloom.sources.warehouse import Warehouse

FIRST_RUN_LOAD_DAY = date(2026, 2, 12)
BAD_DELIVERY_LOAD_DAY = date(2026, 1, 16)


def _warehouse_with_state(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    warehouse.state.replace(read_table(spark, data_dir, "job_state"))
    return warehouse


def seed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the transform watermark if it is missing and return the persisted job state."""
    warehouse = _warehouse_with_state(spark, data_dir)
    job_state.seed_state(warehouse)
    return warehouse.state.read()


def advance_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each account's watermark to its latest load date and return the persisted job state."""
    line_items = read_table(spark, data_dir, "cost_lines")
    return job_state.advance_account_watermarks(
        _warehouse_with_state(spark, data_dir), line_items
    )


def transform_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the line items loaded after each account's watermark, including how far back they date."""
    line_items = read_table(spark, data_dir, "cost_lines")
    state = read_table(spark, data_dir, "job_state")
    return markers.transform_backlog(line_items, state)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw JSON record into a typed fact row."""
    return curation.build_fact(read_repartitioned_table(spark, data_dir, "cost_raw"))


def whole_dollar_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with whole-number quantities and costs, to reconcile with a warehouse of that precision."""
    return curation.build_fact(
        read_repartitioned_table(spark, data_dir, "cost_raw"), whole_amounts=True
    )


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the curated line items."""
    return curation.fact_profile(read_table(spark, data_dir, "cost_lines")).select(
        "fact_rows"
    )


def fact_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest usage dates of the curated line items."""
    return curation.fact_profile(read_table(spark, data_dir, "cost_lines")).select(
        "min_dt", "max_dt"
    )


def curate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate the fact and dimension tables, and return a single-row profile."""
    profile = curate.rebuild_model(
        read_repartitioned_table(spark, data_dir, "cost_raw"),
        Warehouse.in_scratch(spark),
    )
    return profile.drop(
        "unexpected_rows", "expected_from", "expected_to", "date_verdict"
    )


def incremental_curate(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN_LOAD_DAY
) -> DataFrame:
    """Curate loads through ``first_run``, then the rest, and compare row counts and costs per usage date."""
    raw = read_repartitioned_table(spark, data_dir, "cost_raw")
    warehouse = Warehouse.in_scratch(spark)
    curate.curate_increment(raw, warehouse, first_run)
    before = warehouse.fact.read()
    curate.curate_increment(raw, warehouse)

    is_after = col("run") == "after"
    cost = col("cost_usd")
    snapshots = union_named_tables(
        {"before": before, "after": warehouse.fact.read()}, "run"
    )
    return snapshots.groupBy("usage_date").agg(
        count_if(is_after).alias("fact_rows"),
        (count_if(is_after) - count_if(~is_after)).alias("added_rows"),
        exact_sum(when(~is_after, cost)).alias("cost_before"),
        exact_sum(when(is_after, cost)).alias("cost_after"),
    )


def retract_files(
    spark: SparkSession, data_dir: str, bad_load_day: date = BAD_DELIVERY_LOAD_DAY
) -> DataFrame:
    """Curate all loads, retract the files loaded on ``bad_load_day``, and report the impact per usage date."""
    raw = read_repartitioned_table(spark, data_dir, "cost_raw")
    warehouse = Warehouse.in_scratch(spark)
    curate.rebuild_model(raw, warehouse)
    before = warehouse.fact.read()
    retraction.retract_files(raw.filter(load_day() == bad_load_day), warehouse)

    is_after = col("run") == "after"
    retained_rows = count_if(is_after)
    retained_cost = sum_or_zero(when(is_after, col("cost_usd")))
    snapshots = union_named_tables(
        {"before": before, "after": warehouse.fact.read()}, "run"
    )
    return snapshots.groupBy("usage_date").agg(
        (count_if(~is_after) - retained_rows).alias("removed_rows"),
        sum_or_zero(when(is_after, -col("cost_usd")).otherwise(col("cost_usd"))).alias(
            "removed_cost"
        ),
        retained_rows.alias("kept_rows"),
        retained_cost.alias("kept_cost"),
    )


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct account and vendor pairs."""
    return curation.dimension(read_table(spark, data_dir, "cost_lines"), "account")


def dim_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct services."""
    return curation.dimension(read_table(spark, data_dir, "cost_lines"), "service")


def dim_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of team, environment and app."""
    return curation.dimension(read_table(spark, data_dir, "cost_lines"), "tags")


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the account, service and tags dimensions, and return the union of their rows."""
    line_items = read_table(spark, data_dir, "cost_lines")
    return union_named_tables(
        curate.publish_dimensions(line_items, Warehouse.in_scratch(spark)), "dim_name"
    )


def merge_account_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension from billed line items, then merge in new account-vendor pairs from raw records."""
    warehouse = Warehouse.in_scratch(spark)
    curate.merge_dimension(
        read_table(spark, data_dir, "cost_lines"), warehouse, "account"
    )
    records = with_typed_fields(
        read_repartitioned_table(spark, data_dir, "cost_raw"),
        *curation.DIMENSIONS["account"]
    )
    return curate.merge_dimension(records, warehouse, "account")


def daily_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a daily rollup per attribute combination, for dashboards and long-term retention."""
    return curate.publish_rollup(
        read_table(spark, data_dir, "cost_lines"), Warehouse.in_scratch(spark)
    )


def star_schema_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema with surrogate keys and query it for spend by vendor, service and environment."""
    star = publish_star_schema(
        read_table(spark, data_dir, "cost_lines"), Warehouse.in_scratch(spark)
    )
    return star.spend("cloud_vendor", "service", "env")


def whole_dollar_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend difference per day and service caused by rounding each line item to whole dollars."""
    return curation.whole_dollar_drift(read_table(spark, data_dir, "cost_lines"))
