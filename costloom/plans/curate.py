"""Full and incremental builds of the fact table, its dimensions and the daily rollup."""

import logging
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from costloom.errors import ValidationError
from costloom.functions.dates import load_day, loaded_after
from costloom.operators.curation import (
    DIMENSIONS,
    FACT_FIELDS,
    ModelSummary,
    build_fact,
    daily_rollup,
    dimension,
    summarize_model,
)
from costloom.operators.raw_quality import (
    faulty_records,
    filter_invalid_records,
    with_validation_errors,
)
from costloom.operators.relational import get_rows_to_insert
from costloom.plans.job_state import read_watermark, store_watermark
from costloom.plans.validation import control_totals, require_equal
from costloom.schemas import FACT, RAW_LINEAGE
from costloom.session import run_concurrently
from costloom.sources.scratch import materialize
from costloom.sources.stored_table import Progress, StoredTable
from costloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIMENSION_FOLDER = "curated/dimensions"
DAILY_ROLLUP = "curated/daily_rollup"
FAULTY_RECORDS = "quarantine/records"
MODEL_PROFILE = "audit/model_profile"

# By default, usage dates are expected between the first load date minus BACKFILL and the day after the last load.
BACKFILL = timedelta(days=400)


def mark_files_retracted(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Mark each ``filename`` as retracted so that future curation runs skip its raw records."""
    new_files_df = get_rows_to_insert(
        files_df.select("filename").dropna(), warehouse.withdrawn.read(), ["filename"]
    )
    if not new_files_df.isEmpty():
        warehouse.withdrawn.append(new_files_df)


def exclude_retracted_files(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter out rows whose ``filename`` has been retracted."""
    if not warehouse.withdrawn.exists():
        return df
    return df.join(warehouse.withdrawn.read(), "filename", "anti").select(*df.columns)


def update_fact(warehouse: Warehouse) -> None:
    """Incrementally update the fact table with the raw rows loaded since the last call."""
    warehouse.fact.follow(
        warehouse.raw, lambda raw: build_fact(exclude_retracted_files(raw, warehouse))
    )


def rebuild_model(
    raw: DataFrame,
    warehouse: Warehouse,
    expected_dates: tuple[date, date] | None = None,
) -> DataFrame:
    """Rebuild the fact table and its three dimensions from raw rows, and return a single-row data profile.

    Invalid records stay in the fact table with nulls and are also written to quarantine. The profile reports a
    ``date_verdict`` and the number of ``unexpected_rows`` dated outside ``expected_from`` to ``expected_to``. That
    range is derived from the load dates unless ``expected_dates`` is given, in which case out-of-range rows fail
    the job. A row count mismatch always fails it. Failed validation leaves all tables unchanged. Each record is
    parsed once, and the fact table is scanned once.
    """
    raw = exclude_retracted_files(raw, warehouse)
    json_if_invalid = when(size("faults") > 0, col("raw_json"))
    parse = partial(
        materialize,
        with_validation_errors(raw, *FACT_FIELDS).withColumn(
            "raw_json", json_if_invalid
        ),
        "parsed",
    )
    get_load_stats = raw.agg(
        count("*").alias("rows"),
        F.min(load_day()).alias("first"),
        F.max(load_day()).alias("last"),
    ).first
    parsed_df, load_stats = run_concurrently(
        warehouse.spark, {"parse": parse, "count": get_load_stats}
    ).values()
    min_date, max_date = expected_dates or _expected_date_range(load_stats)
    tables = {FAULTY_RECORDS: filter_invalid_records(parsed_df)}

    def validate(fact_df: DataFrame) -> None:
        summary = ModelSummary(
            materialize(summarize_model(fact_df, (min_date, max_date)), "model-summary")
        )
        profile = summary.profile().toArrow()
        require_equal(
            "fact rows against raw rows",
            load_stats.rows,
            profile["fact_rows"][0].as_py(),
        )
        if unexpected_count := profile["unexpected_rows"][0].as_py():
            message = f"{unexpected_count} rows have a usage date outside {min_date} to {max_date}"
            if expected_dates:
                raise ValidationError(message)
            log.warning(message)
        tables.update(
            {
                f"{DIMENSION_FOLDER}/{name}": summary.dimension(name)
                for name in DIMENSIONS
            }
        )
        tables[MODEL_PROFILE] = warehouse.spark.createDataFrame(profile).select(
            "*",
            lit(min_date.isoformat()).cast("date").alias("expected_from"),
            lit(max_date.isoformat()).cast("date").alias("expected_to"),
            lit("unexpected_dates" if unexpected_count else "ok").alias("date_verdict"),
        )

    warehouse.fact.replace(parsed_df.select(*FACT.names), check=validate)
    write_tasks = {
        name: partial(warehouse.publish, name, df) for name, df in tables.items()
    }
    return run_concurrently(warehouse.spark, write_tasks)[MODEL_PROFILE]


def _expected_date_range(load_stats: Row) -> tuple[date, date]:
    if not load_stats.rows:
        return date.min, date.max
    one_day = timedelta(days=1)
    return (
        max(load_stats.first, date.min + BACKFILL) - BACKFILL,
        min(load_stats.last, date.max - one_day) + one_day,
    )


def quarantine_faults(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write invalid rows to quarantine with their raw text, lineage and validation errors, and return them."""
    return warehouse.publish(FAULTY_RECORDS, faulty_records(raw))


def curate_increment(
    raw: DataFrame, warehouse: Warehouse, end_date: date | None = None
) -> None:
    """Append unprocessed raw rows loaded through ``end_date`` to the fact table, and advance the watermark to it.

    ``end_date`` defaults to the latest load date. Rows are selected by load date rather than usage date, so
    late-arriving records are never missed. The last day may still be receiving loads, so each run records which of
    its rows were processed and the next run picks up the rest. A future ``end_date`` with no loads on or after it
    is rejected. If another job last wrote the fact table, it is fully rebuilt once.
    """
    if end_date is None:
        end_date = raw.agg(F.max(load_day())).first()[0]
    elif (
        end_date > datetime.now(UTC).date()
        and raw.filter(loaded_after(end_date - timedelta(days=1))).isEmpty()
    ):
        raise ValueError(f"the loads of {end_date} have not begun")
    last_run = warehouse.fact.position("increment") or 0
    watermark = (
        date.fromordinal(_processed_lineage_table(warehouse, last_run).position("day"))
        if last_run
        else None
    )
    if watermark and watermark != read_watermark(warehouse):
        # The previous run committed its rows but was interrupted before advancing the watermark.
        store_watermark(warehouse, watermark)
    if end_date is None or (watermark and watermark > end_date):
        return

    pending_df = raw.filter(~loaded_after(end_date))
    if watermark:
        remaining_df = _exclude_processed_rows(
            _filter_by_load_day(raw, watermark),
            _processed_lineage_table(warehouse, last_run).read(),
        )
        pending_df = pending_df.filter(loaded_after(watermark)).unionByName(
            remaining_df
        )
    lineage_df = _filter_by_load_day(raw, end_date).select(*RAW_LINEAGE.names)
    _processed_lineage_table(warehouse, last_run + 1).replace(
        lineage_df, Progress("day", end_date.toordinal())
    )
    write = warehouse.fact.append if watermark else warehouse.fact.replace
    write(
        build_fact(exclude_retracted_files(pending_df, warehouse)),
        Progress("increment", last_run + 1),
    )
    store_watermark(warehouse, end_date)


def _processed_lineage_table(warehouse: Warehouse, run_number: int) -> StoredTable:
    """Return the lineage table for the rows a run processed from its last load date.

    Runs alternate between two tables, so an interrupted run cannot corrupt the previous run's state.
    """
    return warehouse.table(f"curated/taken_rows/{run_number % 2}", RAW_LINEAGE)


def _filter_by_load_day(raw: DataFrame, day: date) -> DataFrame:
    return raw.filter(loaded_after(day - timedelta(days=1)) & ~loaded_after(day))


def _exclude_processed_rows(raw: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return unprocessed raw rows, using a multiset difference on lineage to preserve duplicate counts."""
    unprocessed_df = raw.select(*RAW_LINEAGE.names).exceptAll(processed_df)
    return unprocessed_df.join(raw.dropDuplicates(RAW_LINEAGE.names), RAW_LINEAGE.names)


def publish_dimensions(lines: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the account, service and tags dimensions, and return them keyed by name."""
    return warehouse.publish_all(
        DIMENSION_FOLDER, {name: dimension(lines, name) for name in DIMENSIONS}
    )


def merge_dimension(lines: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Insert new members into a dimension table, and return all members with the new ones flagged ``inserted``."""
    source_df = lines.select(*DIMENSIONS[name])
    table = warehouse.table(f"{DIMENSION_FOLDER}/{name}", source_df.schema)
    existing_df = table.read()
    table.append(get_rows_to_insert(source_df, existing_df, DIMENSIONS[name]))
    inserted_df = table.read_last_write().withColumn("inserted", lit(True))
    return existing_df.withColumn("inserted", lit(False)).unionByName(inserted_df)


def publish_rollup(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the daily rollup, partitioned by usage date, if its control totals match the line items."""

    def reconcile_totals(df: DataFrame) -> None:
        require_equal(
            "rollup against lines",
            control_totals(lines),
            control_totals(df, "total_cost", "line_count"),
        )

    return warehouse.publish(
        DAILY_ROLLUP,
        daily_rollup(lines),
        day_column="usage_date",
        check=reconcile_totals,
    )
