"""Replay an input table as a stream to backfill a streaming job from historical data."""

from pyspark.sql import DataFrame, SparkSession

from costloom.sources.scratch import scratch_folder
from costloom.sources.stage import UNLIMITED_FILE_AGE
from costloom.sources.tables import read_table, table_path


def replay_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str, num_batches: int = 3
) -> DataFrame:
    """Stream the given columns of a table in approximately ``num_batches`` micro-batches.

    The table's files are streamed directly. If there are too few, the data is first split into smaller files.
    """
    source_dir = table_path(data_dir, name)
    df = read_table(spark, data_dir, name).select(*columns)
    if len(df.inputFiles()) < num_batches:
        source_dir = scratch_folder(spark, f"replay-{name}")
        df.write.option("maxRecordsPerFile", df.count() // num_batches + 1).parquet(
            source_dir
        )
        df = spark.read.schema(df.schema).parquet(source_dir)
    files_per_batch = max(1, round(len(df.inputFiles()) / num_batches))
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(source_dir)
