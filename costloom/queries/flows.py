"""End-to-end pipelines, from usage data or billing exports to spike detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from costloom.functions.dates import loaded_after
from costloom.functions.money import exact_sum
from costloom.operators.relational import union_named_tables
from costloom.operators.spikes import score_lines, spike_report
from costloom.plans.end_to_end import run_all, score_exports
from costloom.plans.export import PRICED_LINES
from costloom.plans.restate import export_and_restate
from costloom.plans.views import Views
from costloom.queries.spend import DRILLDOWN_DAY
from costloom.schemas import LINE_ITEMS
from costloom.sources.scratch import scratch_folder
from costloom.sources.stage import Stage
from costloom.sources.tables import read_repartitioned_table, read_table
from costloom.sources.warehouse import Warehouse

FIRST_RUN_LOAD_DAY = date(2026, 2, 12)

SPEND_BY_DAY_AND_ENVIRONMENT = """
SELECT 'dt=' || cost_record.usage_date AS dt_partition, cost_record.tags.env AS env, count(*) AS record_count,
    count(cost_record.tags.team) AS team_records, CAST(sum(cost_record.cost_usd) AS DECIMAL(28, 6)) AS total_cost
FROM cost_records
GROUP BY ALL
"""


def end_to_end_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full pipeline (price, export, load, curate, report, explain) and return the spikes in the fact table.

    Pass the ``root`` of an interrupted run to resume it.
    """
    usage = read_table(spark, data_dir, "usage_lines")
    warehouse = run_all(
        usage, root or scratch_folder(spark, "end-to-end"), DRILLDOWN_DAY
    )
    return spike_report(score_lines(warehouse.fact.read()), "line_count")


def exports_to_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, load and curate the billing exports, and return the spike score for each day."""
    stage = Stage.in_scratch(spark)
    stage.put(read_repartitioned_table(spark, data_dir, "export_files"))
    return score_exports(stage, Warehouse.in_scratch(spark))


def restate_from_reexport(
    spark: SparkSession, data_dir: str, first_run: date = FIRST_RUN_LOAD_DAY
) -> DataFrame:
    """Export and curate lines loaded through ``first_run``, restate with all lines, and compare daily fact totals."""
    lines = read_table(spark, data_dir, "cost_lines")
    root = scratch_folder(spark, "restatement")
    before = export_and_restate(
        lines.filter(~loaded_after(first_run)), f"{root}/stage", f"{root}/warehouse"
    )
    after = export_and_restate(lines, f"{root}/stage", f"{root}/warehouse")
    agg_exprs = []
    for run in ("before", "after"):
        in_run = col("run") == run
        agg_exprs.append(count_if(in_run).alias(f"rows_{run}"))
        agg_exprs.append(exact_sum(when(in_run, col("cost_usd"))).alias(f"cost_{run}"))
    return (
        union_named_tables({"before": before, "after": after}, "run")
        .groupBy("usage_date")
        .agg(*agg_exprs)
    )


def spend_through_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = SPEND_BY_DAY_AND_ENVIRONMENT,
    first_run: date = FIRST_RUN_LOAD_DAY,
) -> DataFrame:
    """Write lines loaded through ``first_run``, create the views, append the rest, and run ``statement``."""
    lines = read_table(spark, data_dir, "cost_lines")
    warehouse = Warehouse.in_scratch(spark)
    table = warehouse.table(PRICED_LINES, LINE_ITEMS)
    table.replace(lines.filter(~loaded_after(first_run)).select(*LINE_ITEMS.names))
    views = Views(warehouse)
    table.append(lines.filter(loaded_after(first_run)).select(*LINE_ITEMS.names))
    return views.sql(statement)
