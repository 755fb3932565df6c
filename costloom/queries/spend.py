"""Spend reports by day, service, team, tag and resource."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from costloom.operators import reports, resources, sketches, tagging
from costloom.operators.relational import union_named_tables
from costloom.plans.reporting import refresh_reports
from costloom.sources.tables import read_table
from costloom.sources.warehouse import Warehouse

DRILLDOWN_DAY = date(2026, 1, 15)


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per day, ordered by date."""
    return reports.daily_spend(read_table(spark, data_dir, "cost_lines"))


def spend_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per service, ordered by cost descending."""
    return reports.spend_by_service(read_table(spark, data_dir, "cost_lines"))


def spend_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production spend per team, ordered by cost descending."""
    return reports.spend_by_team(read_table(spark, data_dir, "cost_lines"))


def latest_day_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per service on the latest usage date, ordered by cost descending."""
    return reports.latest_day_services(read_table(spark, data_dir, "cost_lines")).drop(
        "usage_date"
    )


def day_drilldown(
    spark: SparkSession, data_dir: str, day: date = DRILLDOWN_DAY
) -> DataFrame:
    """Return spend per service and team on ``day``, ordered by cost descending."""
    return reports.day_drilldown(read_table(spark, data_dir, "cost_lines"), day).drop(
        "usage_date"
    )


def spend_reports(
    spark: SparkSession, data_dir: str, drilldown_day: date = DRILLDOWN_DAY
) -> DataFrame:
    """Refresh the six standard reports and return their union, with each row labeled by report name."""
    lines_df = read_table(spark, data_dir, "cost_lines")
    reports_df = union_named_tables(
        refresh_reports(lines_df, Warehouse.in_scratch(spark), drilldown_day), "report"
    )
    cost = coalesce("cost_usd", "total_cost_usd")
    return reports_df.select(
        "report", "usage_date", "service", "team", cost.alias("cost_usd")
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line item counts for the last 60 calendar days, including days with no billing data."""
    return reports.date_spine(read_table(spark, data_dir, "cost_lines"))


def account_day_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled 60-day spend series for each account."""
    return reports.account_day_calendar(read_table(spark, data_dir, "cost_lines"))


def month_to_date_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running month-to-date spend and month-end projection."""
    return reports.month_to_date_spend(read_table(spark, data_dir, "cost_lines"))


def monthly_showback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's monthly spend by environment, share of the monthly total and month-over-month change."""
    return reports.monthly_showback(read_table(spark, data_dir, "cost_lines"))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard subtotals for every combination of vendor, service, region and environment."""
    return reports.spend_cube(read_table(spark, data_dir, "cost_lines"))


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend grouped by normalized team, environment and app tags."""
    return tagging.normalized_tag_spend(read_table(spark, data_dir, "cost_lines"))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend missing a team, environment or app tag, per account and vendor."""
    return tagging.tag_coverage(read_table(spark, data_dir, "cost_lines"))


def allocate_untagged_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate spend with no team tag across each account's teams, in proportion to their direct spend."""
    return tagging.allocate_untagged_cost(read_table(spark, data_dir, "cost_lines"))


def resource_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's team ownership history as validity intervals (SCD Type 2)."""
    return tagging.resource_tag_history(read_table(spark, data_dir, "cost_lines"))


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top 25 resources by cost, with their share of team spend."""
    return resources.top_resources(read_table(spark, data_dir, "cost_lines"))


def new_resource_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily spend per service, split between new and previously seen resources."""
    return resources.new_resource_spend(read_table(spark, data_dir, "cost_lines"))


def approx_heavy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters: resources that account for at least 0.1% of total charges."""
    heavy_hitters_df = resources.heavy_resources(
        read_table(spark, data_dir, "cost_lines")
    )
    return heavy_hitters_df.select(
        "resource_id", col("total_cost").cast("double").alias("estimated_cost")
    )


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's distinct resource count per day and over the trailing week."""
    return sketches.active_resources(read_table(spark, data_dir, "cost_lines"))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line item cost quantiles per service and usage type."""
    return sketches.cost_quantiles(read_table(spark, data_dir, "cost_lines"))
