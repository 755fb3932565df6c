"""Retract a bad delivery from the curated model using file-level lineage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from costloom.functions.dates import is_in_dates
from costloom.operators.curation import DIMENSIONS, ModelSummary, summarize_model
from costloom.operators.relational import collect_distinct_days
from costloom.plans.curate import (
    DIMENSION_FOLDER,
    mark_files_retracted,
    exclude_retracted_files,
)
from costloom.sources.scratch import materialize
from costloom.sources.warehouse import Warehouse


def retract_files(filenames: DataFrame, warehouse: Warehouse) -> None:
    """Delete fact rows with a matching ``filename``, along with any dimension rows left unreferenced.

    The raw table is unchanged. The filenames are recorded first, so later curation runs exclude them and an
    interrupted job can be completed by rerunning it. Only the affected date partitions are overwritten, atomically.
    """
    mark_files_retracted(filenames, warehouse)
    fact = warehouse.fact.read()
    files_by_day = fact.select("usage_date", "filename").distinct()
    days = collect_distinct_days(
        files_by_day.join(warehouse.withdrawn.read(), "filename", "semi"), "usage_date"
    )
    if days:
        retained_df = exclude_retracted_files(
            fact.filter(is_in_dates(col("usage_date"), days)), warehouse
        )
        warehouse.fact.replace_days(retained_df, also_days=days)

    summary = ModelSummary(
        materialize(summarize_model(warehouse.fact.read()), "model-summary")
    )
    for name in DIMENSIONS:
        members = summary.dimension(name)
        table = warehouse.table(f"{DIMENSION_FOLDER}/{name}", members.schema)
        if not table.read().subtract(members).isEmpty():
            table.replace(members)
