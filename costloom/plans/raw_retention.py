"""Small-file compaction of the raw table for long-term retention."""

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    input_file_name,
    lit,
    octet_length,
    pmod,
    trunc,
    xxhash64,
)

from costloom.functions.dates import is_in_dates, load_day
from costloom.functions.lookup import lookup
from costloom.operators.relational import collect_distinct_days
from costloom.plans.load_history import LoadHistory
from costloom.plans.validation import require_equal
from costloom.schemas import RAW
from costloom.sources.warehouse import Warehouse

# Each output file is sorted by a single task, which needs up to twice its JSON size in memory.
JSON_BYTES_PER_FILE = 128 * 1024**2


def monthly_file_stats(raw: DataFrame) -> DataFrame:
    """Return ``raw_rows, source_files, json_bytes, data_files`` per ``load_month`` of a file-backed raw table."""
    json_bytes = coalesce(F.sum(octet_length("raw_json")), lit(0))
    return (
        raw.withColumn("data_file", input_file_name())
        .groupBy(_load_month().alias("load_month"), "filename", "data_file")
        .agg(count("*").alias("rows"), json_bytes.alias("bytes"))
        .groupBy("load_month")
        .agg(
            F.sum("rows").alias("raw_rows"),
            count_distinct("filename").alias("source_files"),
            F.sum("bytes").alias("json_bytes"),
            count_distinct("data_file").alias("data_files"),
        )
    )


def compact_raw(
    warehouse: Warehouse, json_bytes_per_file: int = JSON_BYTES_PER_FILE
) -> list[date]:
    """Compact each load month that exceeds its target file count, except the latest, and return those months.

    The new files are committed atomically, and only if they contain exactly the same rows. Downstream tables
    synced from the raw table are unaffected.
    """
    raw = warehouse.raw.read()
    stats = sorted(monthly_file_stats(raw).collect())[:-1]
    target_files = {
        month.load_month: 1 + month.json_bytes // json_bytes_per_file for month in stats
    }
    to_compact = {
        month.load_month
        for month in stats
        if month.data_files > target_files[month.load_month]
    }
    if not to_compact:
        return []
    LoadHistory(warehouse).loaded_files()

    original = raw.filter(is_in_dates(_load_month(), to_compact))
    day_column = warehouse.raw.day_column
    # Explicit partition IDs give each output file its own task. Hash partitioning could put several in one task.
    bounds = dict(
        zip(
            sorted(to_compact),
            accumulate(target_files[month] for month in sorted(to_compact)),
        )
    )
    chunk_hash = xxhash64("ingest_ts", "filename", floor(col("file_row") / 10_000))
    part_id = (
        lookup(_load_month(), bounds, 1)
        - 1
        - pmod(chunk_hash, lookup(_load_month(), target_files, 1))
    )
    shuffled = original.withColumn(day_column, _load_month()).repartitionById(
        max(bounds.values()), part_id.cast("int")
    )

    def validate_unchanged(compacted: DataFrame) -> None:
        require_equal(
            "compacted rows against the old ones",
            _fingerprint(original),
            _fingerprint(compacted),
        )

    sorted_df = shuffled.sortWithinPartitions(
        day_column, "ingest_ts", "filename", "file_row"
    )
    warehouse.raw.rearrange_days(
        sorted_df, collect_distinct_days(original, load_day()), validate_unchanged
    )
    return sorted(to_compact)


def _load_month() -> Column:
    return trunc(load_day(), "month")


def _fingerprint(raw: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum, to detect missing or modified rows."""
    return tuple(
        raw.agg(count("*"), F.sum(xxhash64(*RAW.names).cast("decimal(20,0)"))).first()
    )
