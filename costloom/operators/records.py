"""Convert between rows and JSON records: nest line items for export and split files into records.

A file contains either a single JSON document or one per non-blank line. An array yields one record per element,
preserving the original text. Any other document, even a malformed one, yields a single record.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from costloom.functions.json_values import is_well_formed
from costloom.schemas import RECORD_KEYS, TAG_COLUMNS
from costloom.sources import json_files
from costloom.sources.scratch import materialize
from costloom.sources.stage import Stage, split_into_chunks


def nest_tags(line_items_df: DataFrame) -> DataFrame:
    """Convert line items to the export record schema, nesting team, env and app under ``tags``."""
    return line_items_df.withColumn("tags", struct(*TAG_COLUMNS)).select(*RECORD_KEYS)


def to_cost_records(line_items_df: DataFrame) -> DataFrame:
    """Return each line item's ``usage_date`` and its export record as compact JSON, omitting null fields."""
    record_json = to_json(struct(*RECORD_KEYS), {"ignoreNullFields": "true"})
    return nest_tags(line_items_df).select(
        "usage_date", record_json.alias("cost_record")
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Split readable files into one ``filename, file_row, raw_json`` row per record, numbered without a shuffle."""
    return _split_into_records(files_df).where(col("fault").isNull()).drop("fault")


def split_staged(stage: Stage, listing_df: DataFrame, num_tasks: int) -> DataFrame:
    """Read the listed files in ``num_tasks`` tasks, returning ``filename, file_row, fault, raw_json`` per record.

    A file that has corrupt gzip or invalid UTF-8, or does not start with JSON, yields one row with its ``fault``.
    """
    if not stage.path_for_tasks:
        return _split_into_records(
            stage.read(file.path for file in listing_df.select("path").collect())
        )
    split_fn = partial(json_files.split_stored_batches, stage.path_for_tasks)
    return (
        stage.addresses(listing_df)
        .repartition(num_tasks)
        .mapInArrow(split_fn, from_arrow_schema(json_files.FILE_RECORDS))
    )


def split_lines(lines_df: DataFrame) -> tuple[DataFrame, set[str]]:
    """Return the same rows as ``split_files`` for large files read in parallel as ``filename, block_start, line``.

    Each task numbers the records in its block, and the numbers are then offset by the record counts of preceding
    blocks, so no task holds a whole file. Also returns the names of files skipped for not being plain JSON Lines.
    """
    block_keys = ["filename", "block_start"]
    split_df = lines_df.mapInArrow(
        json_files.split_line_batches, from_arrow_schema(json_files.BLOCK_RECORDS)
    )
    # Materialize because a re-read could produce different block boundaries, for example after executor loss.
    records_df = materialize(split_df, "block-records")
    row_offset = F.sum("size").over(
        Window.partitionBy("filename").orderBy("block_start")
    ) - col("size")
    sizes_df = records_df.groupBy(*block_keys).agg(
        count("*").alias("size"), collect_set("fault").alias("faults")
    )
    blocks_df = materialize(sizes_df.withColumn("before", row_offset), "blocks")

    has_invalid_start = (col("before") == 0) & array_contains(
        "faults", json_files.NOT_JSON
    )
    invalid_df = (
        blocks_df.where(
            has_invalid_start | array_contains("faults", json_files.BAD_UTF8)
        )
        .select("filename")
        .distinct()
    )
    valid_df = records_df.join(
        blocks_df.join(invalid_df, "filename", "anti"), block_keys
    )
    file_row = (col("before") + col("file_row")).alias("file_row")
    return valid_df.select("filename", file_row, "raw_json"), {
        row.filename for row in invalid_df.collect()
    }


def find_malformed_files(files_df: DataFrame) -> DataFrame:
    """Return files containing malformed JSON, with the malformed record count and the position of the first."""
    return (
        _split_into_records(files_df)
        .where(~is_well_formed(col("raw_json")))
        .groupBy("filename")
        .agg(
            count("*").alias("malformed_records"),
            F.min("file_row").alias("first_bad_row"),
        )
    )


def _split_into_records(files_df: DataFrame) -> DataFrame:
    return split_into_chunks(files_df).mapInArrow(
        json_files.split_file_batches, from_arrow_schema(json_files.FILE_RECORDS)
    )
