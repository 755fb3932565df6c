"""Overwrite a previous export and restate the fact table without double-counting spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from costloom.operators.curation import build_fact
from costloom.operators.records import nest_tags
from costloom.plans.curate import mark_files_retracted
from costloom.plans.ingest import load_stage
from costloom.plans.load_history import LoadHistory
from costloom.plans.validation import control_totals, require_equal
from costloom.session import tuned_for_small_files
from costloom.sources import generations
from costloom.sources.day_exports import DayExport
from costloom.sources.stage import Stage
from costloom.sources.warehouse import Warehouse

# Keep splits small: each task sorts its fact rows by day, and they take about 10x their on-disk size in memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


def export_and_restate(
    line_items: DataFrame, stage_path: str, warehouse_root: str
) -> DataFrame:
    """Export line items as gzip JSON, replacing any existing export, then load them and return the new fact table.

    The raw table retains all previous exports, while the fact table contains only the current one. It is committed
    only if its row count and cost match the input, so an interrupted run can safely be retried.
    """
    spark = line_items.sparkSession
    stage = Stage(spark, stage_path)
    warehouse = Warehouse(spark, warehouse_root)
    # Every run is a full export. Files from previous runs remain until a retention policy deletes them.
    export = DayExport(stage, compressed=True)
    export.overwrite(nest_tags(line_items))
    load_stage(stage, warehouse, stage.listing(with_empty=False))

    def validate_totals(fact: DataFrame) -> None:
        require_equal(
            "fact against exported lines",
            control_totals(line_items),
            control_totals(fact),
        )

    is_current = export.holds(col("filename"))
    # Each exported file covers one day, so the raw rows are already clustered by day and need no extra shuffle.
    warehouse.fact.rebalances = False
    with tuned_for_small_files(spark, _SMALL_SPLIT_SETTINGS):
        warehouse.fact.replace(
            build_fact(warehouse.raw.read().filter(is_current)), check=validate_totals
        )

    # Retract the superseded exports so that all other curation jobs on this warehouse exclude them too.
    exported = (
        LoadHistory(warehouse)
        .loaded_files()
        .filter(generations.extract_generation_folder(col("filename")) != "")
    )
    mark_files_retracted(exported.filter(~is_current), warehouse)
    return warehouse.fact.read()
