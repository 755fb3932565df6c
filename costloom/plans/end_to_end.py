"""End-to-end pipeline entry point: set up, price, export, load, curate, report and explain."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from costloom.operators.raw_quality import faulty_records
from costloom.operators.spikes import score_lines
from costloom.plans import curate, export
from costloom.plans.explain import explain_top_anomaly
from costloom.plans.ingest import load_stage
from costloom.plans.job_state import seed_state
from costloom.plans.reporting import refresh_reports
from costloom.plans.validation import ControlTotals, control_totals, require_equal
from costloom.schemas import LINE_ITEMS
from costloom.session import run_concurrently
from costloom.sources import filesystem
from costloom.sources.day_exports import DayExport
from costloom.sources.stage import Stage
from costloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("setup", "export", "load", "curate", "report", "explain")
DAILY_SCORES = "reports/daily_scores"


def run_all(
    usage: DataFrame,
    root: str,
    drilldown_day: date,
    stop_after: str = STEPS[-1],
    resume: bool = True,
) -> Warehouse:
    """Run the pipeline on metered usage and return the run's warehouse.

    Each run has its own stage and tables under ``<root>/runs/<n>``, so a rerun cannot load duplicates of an
    earlier export. If the last run is incomplete, it resumes at its first unfinished step unless ``resume`` is False.
    """
    if stop_after not in STEPS:
        raise ValueError(
            f"stop_after must be one of {', '.join(STEPS)}, not {stop_after!r}"
        )
    spark = usage.sparkSession
    previous_runs = _run_folders(spark, root)
    should_resume = (
        resume and previous_runs and not _is_finished(spark, previous_runs[-1])
    )
    last_run_number = int(previous_runs[-1].rpartition("/")[2]) if previous_runs else 0
    run = _Run(
        usage,
        f"{root}/runs/{last_run_number if should_resume else last_run_number + 1:06d}",
        drilldown_day,
    )
    completed_steps = _finished_steps(spark, run.warehouse.root)
    for step in STEPS[: STEPS.index(stop_after) + 1]:
        if step not in completed_steps:
            log.info("%s: %s", run.warehouse.root, step)
            run.steps[step]()
            filesystem.write_marker(spark, f"{run.warehouse.root}/_steps/{step}")
    return run.warehouse


def latest_finished_run(spark: SparkSession, root: str) -> Warehouse | None:
    """Return the warehouse of the latest completed run, if any. Downstream consumers should read from it."""
    finished_runs = (
        folder
        for folder in reversed(_run_folders(spark, root))
        if _is_finished(spark, folder)
    )
    return next((Warehouse(spark, folder) for folder in finished_runs), None)


def score_exports(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Load and curate external exports, then publish and return the daily spike scores.

    Only new files are read. Their malformed and unreadable records are written to quarantine.
    """
    load_stage(stage, warehouse)
    run_concurrently(
        warehouse.spark,
        {
            "fact": lambda: curate.update_fact(warehouse),
            "faults": lambda: warehouse.table(curate.FAULTY_RECORDS).follow(
                warehouse.raw, faulty_records
            ),
        },
    )
    scored_df = score_lines(warehouse.fact.read())
    return warehouse.publish(
        DAILY_SCORES,
        scored_df.select(
            "usage_date", "line_count", "total_cost", "spike_ratio", "is_spike"
        ),
    )


def _finished_steps(spark: SparkSession, run_folder: str) -> list[str]:
    return filesystem.list_names(spark, f"{run_folder}/_steps")


def _is_finished(spark: SparkSession, run_folder: str) -> bool:
    return STEPS[-1] in _finished_steps(spark, run_folder)


def _run_folders(spark: SparkSession, root: str) -> list[str]:
    return [
        f"{root}/runs/{name}"
        for name in filesystem.list_names(spark, f"{root}/runs")
        if name.isdigit()
    ]


class _Run:
    """A single pipeline run. Steps are safe to retry and depend only on the persisted output of earlier steps."""

    def __init__(self, usage: DataFrame, folder: str, drilldown_day: date):
        self.usage = usage
        self.warehouse = warehouse = Warehouse(usage.sparkSession, folder)
        self.steps: dict[str, Callable[[], object]] = {
            "setup": lambda: seed_state(warehouse),
            "export": self._export,
            "load": self._load,
            "curate": self._curate,
            "report": lambda: refresh_reports(
                warehouse.fact.read(), warehouse, drilldown_day
            ),
            "explain": lambda: explain_top_anomaly(warehouse.fact.read(), warehouse),
        }

    @cached_property
    def _priced(self) -> ControlTotals:
        return control_totals(
            self.warehouse.table(export.PRICED_LINES, LINE_ITEMS).read()
        )

    @cached_property
    def _stage(self) -> Stage:
        return Stage(self.warehouse.spark, f"{self.warehouse.root}/stage")

    def _export(self) -> None:
        day_export = DayExport(self._stage)
        export.price_and_export(self.usage, self.warehouse, day_export)
        exported_totals = control_totals(
            export.folder_totals(day_export), "total_cost", "record_count"
        )
        require_equal("export against priced lines", self._priced, exported_totals)

    def _load(self) -> None:
        load_stage(self._stage, self.warehouse)
        require_equal(
            "raw rows against priced lines",
            self._priced.lines,
            self.warehouse.raw.read().count(),
        )

    def _curate(self) -> None:
        profile = curate.rebuild_model(
            self.warehouse.raw.read(), self.warehouse
        ).first()
        require_equal(
            "fact against priced lines",
            self._priced,
            ControlTotals(profile.fact_rows, profile.total_cost),
        )
