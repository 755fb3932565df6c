"""The input tables: one Parquet file or folder per table, all in one data folder."""

from pyspark.sql import DataFrame, SparkSession

from costloom import schemas

INPUT_SCHEMAS = {
    "usage_lines": schemas.USAGE_LINES,
    "usage_rates": schemas.RATE_CARD,
    "export_files": schemas.EXPORT_FILES,
    "cost_raw": schemas.RAW,
    "cost_lines": schemas.COST_LINES,
    "job_state": schemas.STATE,
    "cause_notes": schemas.CAUSE_NOTES,
    "stage_objects": schemas.STAGE_OBJECTS,
    "watched_spend": schemas.WATCHED_SPEND,
    "anomaly_marks": schemas.ANOMALY_MARKS,
}

_TEXT_TABLE_KEYS = {
    "export_files": ["filename"],
    "stage_objects": ["filename"],
    "cost_raw": ["filename", "file_row"],
    "cause_notes": ["note_id"],
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a text-heavy table with enough partitions to parse it in parallel.

    Text compresses so well that a table can take minutes to parse yet have only one or two input splits. Such a
    table is repartitioned across the cores. One that already has enough splits is not shuffled.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 0.75 * parallelism:
        return df
    return df.repartition(parallelism, *_TEXT_TABLE_KEYS[name])
