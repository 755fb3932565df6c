"""Queries that ingest staged files into the raw table and audit the loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lead, lit, when

from costloom.functions.dates import loaded_after
from costloom.operators import load_audit, raw_quality
from costloom.operators.record_fields import cast_field, with_typed_fields
from costloom.plans.curate import quarantine_faults
from costloom.plans.current_records import CurrentRecords
from costloom.plans.ingest import load_files, load_stage, load_files_strict
from costloom.plans.load_history import LoadHistory
from costloom.plans.raw_retention import compact_raw, monthly_file_stats
from costloom.sources.stage import Stage
from costloom.sources.tables import read_repartitioned_table, read_table
from costloom.sources.warehouse import Warehouse
from costloom.streaming.file_load import refresh

LAST_MERGED_LOAD_DAY = date(2026, 2, 12)
FIRST_PENDING_DAY = date(2026, 2, 13)


def ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the export files, stream them into an empty raw table, and return its records."""
    stage = Stage.in_scratch(spark)
    warehouse = Warehouse.in_scratch(spark)
    stage.put(read_repartitioned_table(spark, data_dir, "export_files"))
    refresh(stage, warehouse)
    return raw_quality.inspect_records(warehouse.raw.read(), "resource_id")


def ingest_mixed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load files of any layout and compression, and return one row per record or unreadable file."""
    stage = Stage.in_scratch(spark)
    warehouse = Warehouse.in_scratch(spark)
    stage.put(read_repartitioned_table(spark, data_dir, "stage_objects"))
    load_stage(stage, warehouse)

    fields = "usage_date", "resource_id", "cost_usd"
    outcome = when(col("well_formed"), "well_formed").otherwise("malformed")
    records = raw_quality.inspect_records(warehouse.raw.read(), *fields).select(
        "filename",
        "file_row",
        outcome.alias("outcome"),
        *(cast_field(name).alias(name) for name in fields)
    )
    failed = LoadHistory(warehouse).recordless.read().filter(col("fault").isNotNull())
    unreadable = failed.select(
        "filename", lit(0).alias("file_row"), lit("unreadable").alias("outcome")
    )
    return records.unionByName(unreadable, allowMissingColumns=True)


def live_stage_status(
    spark: SparkSession, data_dir: str, pending_from: date = FIRST_PENDING_DAY
) -> DataFrame:
    """Count loaded, failed and pending files per folder after loading only those modified before ``pending_from``."""
    files = read_repartitioned_table(spark, data_dir, "stage_objects")
    stage = Stage.in_scratch(spark)
    warehouse = Warehouse.in_scratch(spark)
    is_before_cutoff = col("modified_ts").cast("date") < pending_from
    stage.put(files.filter(is_before_cutoff))
    load_stage(stage, warehouse)
    stage.put(files.filter(~is_before_cutoff))
    return LoadHistory(warehouse).status(stage.listing())


def compact_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each completed load month into a few large files, and return row and file counts for every month."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.raw.replace(read_table(spark, data_dir, "cost_raw"))
    before = monthly_file_stats(warehouse.raw.read()).select(
        "load_month", col("data_files").alias("files_before")
    )
    compact_raw(warehouse)
    is_compacted = (
        lead("load_month")
        .over(Window.orderBy("load_month"))
        .isNotNull()
        .alias("compacted")
    )
    metrics = "raw_rows", "source_files", "json_bytes"
    stats = monthly_file_stats(warehouse.raw.read()).join(before, "load_month")
    return stats.select(
        "load_month",
        *metrics,
        is_compacted,
        "files_before",
        col("data_files").alias("files_after")
    )


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new files into the existing raw table, and return its row counts per file."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.raw.replace(read_table(spark, data_dir, "cost_raw"))
    existing_rows = warehouse.raw.read().withColumn("newly_loaded", lit(False))
    load_files(read_repartitioned_table(spark, data_dir, "export_files"), warehouse)
    new_rows = warehouse.raw.read_last_write().withColumn("newly_loaded", lit(True))
    per_file = existing_rows.unionByName(new_rows).groupBy("filename")
    return per_file.agg(
        count("*").alias("raw_rows"),
        F.max("file_row").alias("last_file_row"),
        bool_or("newly_loaded").alias("newly_loaded"),
    )


def ingest_whole_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file all-or-nothing, and return its rejection status and its malformed and loaded row counts."""
    files = read_repartitioned_table(spark, data_dir, "export_files")
    warehouse = Warehouse.in_scratch(spark)
    rejected_files = load_files_strict(files, warehouse)
    loaded_counts = (
        warehouse.raw.read().groupBy("filename").agg(count("*").alias("loaded_rows"))
    )
    return (
        files.select("filename")
        .join(rejected_files, "filename", "left")
        .withColumn("rejected", col("first_bad_row").isNotNull())
        .join(loaded_counts, "filename", "left")
        .fillna(0, ["malformed_records", "loaded_rows"])
    )


def upsert_reloaded_records(
    spark: SparkSession, data_dir: str, merged_through: date = LAST_MERGED_LOAD_DAY
) -> DataFrame:
    """Upsert the loads through ``merged_through``, then the later ones, and return each record's latest version."""
    raw = read_table(spark, data_dir, "cost_raw")
    current = CurrentRecords(Warehouse.in_scratch(spark))
    current.merge(raw.filter(~loaded_after(merged_through)))
    current.merge(raw.filter(loaded_after(merged_through)))
    records = with_typed_fields(current.read(), "usage_date", "cost_usd")
    return records.select(
        "filename", "file_row", "ingest_ts", "load_count", "usage_date", "cost_usd"
    )


def list_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their partition date, size and checksum."""
    return load_audit.list_exports(read_table(spark, data_dir, "export_files"))


def duplicate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged files that duplicate another file's content and would double-count spend if loaded."""
    return load_audit.find_duplicate_exports(
        read_table(spark, data_dir, "export_files")
    )


def doubled_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files reloaded into the raw table under a new name, and report the double-counted cost."""
    return load_audit.find_duplicate_raw_files(
        read_repartitioned_table(spark, data_dir, "cost_raw")
    )


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load status in one row: loaded and pending files, raw row count and backlog age."""
    return load_audit.load_status(
        list_exports(spark, data_dir), read_table(spark, data_dir, "cost_raw")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and raw row counts per file to detect missing, partial and duplicate loads."""
    files = read_table(spark, data_dir, "export_files")
    raw = read_table(spark, data_dir, "cost_raw")
    return load_audit.load_reconciliation(files, raw)


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return read_table(spark, data_dir, "cost_raw").agg(count("*").alias("raw_rows"))


def recent_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently loaded raw records."""
    return load_audit.recent_raw(read_table(spark, data_dir, "cost_raw"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag in days per vendor to estimate when a day's spend is complete."""
    return load_audit.late_arrival_profile(read_table(spark, data_dir, "cost_lines"))


def raw_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail validation for curation, and return one row per error."""
    quarantined = quarantine_faults(
        read_repartitioned_table(spark, data_dir, "cost_raw"),
        Warehouse.in_scratch(spark),
    )
    return quarantined.select(
        "ingest_ts", "filename", "file_row", explode("faults").alias("fault")
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in raw records to detect vendor fields missing from the fact table."""
    return raw_quality.schema_drift(
        read_repartitioned_table(spark, data_dir, "cost_raw")
    )


def raw_tag_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by each tag in the raw JSON, including tags not stored in the fact table."""
    return raw_quality.raw_tag_spend(
        read_repartitioned_table(spark, data_dir, "cost_raw")
    )


def misfiled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize records whose usage date differs from their partition date, grouped by both dates."""
    return raw_quality.find_misplaced_records(
        read_repartitioned_table(spark, data_dir, "cost_raw")
    )
