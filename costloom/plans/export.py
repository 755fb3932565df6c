"""Export line items as JSON files, partitioned into one folder per day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from costloom.functions.dates import is_in_dates
from costloom.functions.money import exact_sum
from costloom.operators.pricing import price_usage
from costloom.operators.records import nest_tags
from costloom.operators.relational import collect_distinct_days
from costloom.schemas import COST
from costloom.sources.day_exports import DayExport
from costloom.sources.warehouse import Warehouse

PRICED_LINES = "source/priced_lines"
EXPORT_LISTING = "audit/export_listing"


def price_and_export(
    usage: DataFrame, warehouse: Warehouse, export: DayExport
) -> DataFrame:
    """Publish the priced usage, overwrite the export with it, and return the file listing.

    The rewritten files get new names, so a raw table that already ingested the old files will ingest these too.
    ``plans.restate`` then excludes the old files from the fact table.
    """
    priced_df = warehouse.publish(PRICED_LINES, price_usage(usage))
    export.overwrite(nest_tags(priced_df))
    return warehouse.publish(EXPORT_LISTING, export.listing())


def reexport_changed_days(
    lines: DataFrame, new_lines: DataFrame, export: DayExport
) -> set[date | None]:
    """Re-export the date partitions affected by ``new_lines``. ``lines`` must contain both existing and new rows.

    Returns the affected dates, with None for the null-date partition.
    """
    changed_days = collect_distinct_days(new_lines, "usage_date")
    if changed_days:
        export.overwrite_days(
            nest_tags(lines.filter(is_in_dates(col("usage_date"), changed_days)))
        )
    return changed_days


def folder_totals(export: DayExport) -> DataFrame:
    """Read the export and return the record count, team-tagged record count and total cost per folder date."""
    records_df = export.read(
        f"cost_usd {COST.simpleString()}, tags struct<team:string>"
    )
    return records_df.groupBy(col("folder_date").alias("usage_date")).agg(
        count("*").alias("record_count"),
        count("tags.team").alias("team_records"),
        exact_sum().alias("total_cost"),
    )
