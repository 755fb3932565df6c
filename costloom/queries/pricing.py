"""Queries that price usage and export it as JSON."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from costloom.functions.dates import is_in_dates, loaded_after
from costloom.operators import pricing, records
from costloom.plans import export
from costloom.sources.day_exports import DayExport
from costloom.sources.stage import Stage
from costloom.sources.tables import read_table
from costloom.sources.warehouse import Warehouse

LAST_EXPORTED_LOAD_DAY = date(2026, 2, 12)


def price_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each metered usage line at list rates."""
    return pricing.price_usage(read_table(spark, data_dir, "usage_lines"))


def reprice_with_rate_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each usage line from its vendor's effective-dated rate card, falling back to the default rate."""
    usage = read_table(spark, data_dir, "usage_lines").select(
        "usage_date",
        "account_id",
        "cloud_vendor",
        "resource_id",
        "usage_type",
        "usage_qty",
    )
    return pricing.price_with_rate_card(
        usage, read_table(spark, data_dir, "usage_rates")
    )


def adjust_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines, inflating a deterministic 3% sample of production compute and logging costs to test alerts."""
    lines = read_table(spark, data_dir, "cost_lines")
    return pricing.adjust_cost(
        lines.select(
            "usage_date", "account_id", "resource_id", "service", "env", "cost_usd"
        )
    )


def billed_vs_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare billed cost with list price per account and usage type to show discounts and overcharges."""
    return pricing.billed_vs_list(read_table(spark, data_dir, "cost_lines"))


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the month-over-month cost change per service and usage type into volume and price effects."""
    return pricing.price_volume_variance(read_table(spark, data_dir, "cost_lines"))


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage whose unit differs from the most common unit for its type, and report the affected list cost."""
    return pricing.unit_mismatches(price_usage(spark, data_dir))


def to_cost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each line item as a nested JSON export record."""
    return records.to_cost_records(read_table(spark, data_dir, "cost_lines"))


def export_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the billed lines to daily partitions, and return each partition's file count and size in bytes."""
    day_export = DayExport(Stage.in_scratch(spark))
    day_export.overwrite(records.nest_tags(read_table(spark, data_dir, "cost_lines")))
    per_day = day_export.listing().groupBy("folder_date")
    return per_day.agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("size_bytes")
    )


def price_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the usage, export it to daily partitions, and read back each partition's totals."""
    day_export = DayExport(Stage.in_scratch(spark))
    export.price_and_export(
        read_table(spark, data_dir, "usage_lines"),
        Warehouse.in_scratch(spark),
        day_export,
    )
    return export.folder_totals(day_export)


def reexport_changed_days(
    spark: SparkSession, data_dir: str, exported_through: date = LAST_EXPORTED_LOAD_DAY
) -> DataFrame:
    """Export lines loaded through ``exported_through``, then overwrite only the partitions affected by later lines."""
    lines = read_table(spark, data_dir, "cost_lines")
    day_export = DayExport(Stage.in_scratch(spark))
    is_after_cutoff = loaded_after(exported_through)
    day_export.overwrite(records.nest_tags(lines.filter(~is_after_cutoff)))
    changed_dates = export.reexport_changed_days(
        lines, lines.filter(is_after_cutoff), day_export
    )
    return export.folder_totals(day_export).select(
        "usage_date",
        "record_count",
        "total_cost",
        is_in_dates(col("usage_date"), changed_dates).alias("rewritten"),
    )
