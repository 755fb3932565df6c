"""Idempotent ingestion of staged files into the raw table.

Each batch is committed atomically, and a filename already in the raw table is never reloaded. An
interrupted or repeated load therefore cannot leave a file partially loaded or duplicated.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from costloom.functions.dates import to_utc_ntz
from costloom.operators.records import (
    find_malformed_files,
    split_files,
    split_lines,
    split_staged,
)
from costloom.plans.load_history import LoadHistory
from costloom.schemas import EXPORT_FILES, RAW, RECORDLESS_FILES
from costloom.session import tuned_for_small_files
from costloom.sources import filesystem, json_files
from costloom.sources.scratch import materialize
from costloom.sources.stage import Stage
from costloom.sources.stage_writer import SUFFIXES
from costloom.sources.warehouse import Warehouse

REJECTED_FILES = "quarantine/files"
UNREADABLE_FILES = "quarantine/unreadable_files"
PENDING_FILES = "raw/pending_files"

BYTES_PER_BATCH = 256 * 1024**3
FILES_PER_BATCH = 50_000
# Files are hashed into this many buckets, so planning batches only requires collecting per-bucket totals.
FILE_GROUPS = 4096
BYTES_PER_TASK = 16 * 1024**2
FILES_PER_TASK = 2000
# JSON Lines files above this size are streamed, in parallel if uncompressed. Both paths yield the same records.
BLOCKWISE_BYTES = 128 * 1024**2
# After one task parses a file above this size, its records may be rebalanced in chunks of RECORDS_PER_RUN.
SPREAD_BYTES, RECORDS_PER_RUN = 128 * 1024, 1000
# Spark's size limit for whole-file reads.
WHOLE_FILE_BYTES = 2**31 - 2**20
# Maximum total size of the filenames broadcast for the load history lookup.
BROADCAST_NAME_BYTES = 16 * 1024**2

# Spark's text reader would decompress files with these extensions, or ignore the format they indicate.
_CODEC_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_NON_SPLITTABLE_SUFFIXES = (*_CODEC_SUFFIXES, SUFFIXES[True], SUFFIXES[False])
_HEAD_BYTES = 1024**2


def load_stage(
    stage: Stage,
    warehouse: Warehouse,
    listing: DataFrame | None = None,
    bytes_per_batch: int | None = None,
) -> None:
    """Load new files from a stage, or from a subset of its listing, regardless of layout and compression.

    Only new files are opened. An unreadable file loads no rows and is copied to quarantine with its error reason.
    """
    history = LoadHistory(warehouse)
    with tuned_for_small_files(stage.spark):
        new_files = history.pending(
            stage.listing() if listing is None else listing
        ).dropDuplicates(["filename"])
        bucket_id = pmod(xxhash64("filename"), lit(FILE_GROUPS))
        # Snapshot the list so every step of this load sees the same files, even if more arrive in the meantime.
        pending = warehouse.publish(
            PENDING_FILES, new_files.withColumn("group", bucket_id)
        )
        totals = (
            count("*").alias("files"),
            F.sum("size_bytes").alias("bytes"),
            F.max("size_bytes").alias("largest"),
        )
        buckets = sorted(pending.groupBy("group").agg(*totals).collect())
        for batch in _batch_by_size(buckets, bytes_per_batch or BYTES_PER_BATCH):
            files = pending.where(col("group").between(batch[0].group, batch[-1].group))
            _load_batch(files, batch, stage, warehouse, history)
            history.fold()


def load_files(files: DataFrame, warehouse: Warehouse) -> None:
    """Append all records from new files (one row per file), including malformed ones, with lineage and load time."""
    with tuned_for_small_files(files.sparkSession):
        _append_to_raw(split_files(unloaded_files(files, warehouse)), warehouse)


def load_files_strict(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load valid new files and quarantine, unmodified, any that contain malformed JSON.

    Returns ``filename, malformed_records, first_bad_row`` for the rejected files. They are not marked as
    loaded, so a corrected file with the same name can be loaded later.
    """
    new_files = unloaded_files(files, warehouse).select(*EXPORT_FILES.names)
    rejected = materialize(find_malformed_files(new_files), "rejected-files")
    _quarantine_files(new_files.join(rejected, "filename"), warehouse, REJECTED_FILES)
    _append_to_raw(split_files(new_files.join(rejected, "filename", "anti")), warehouse)
    return rejected


def unloaded_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows whose ``filename`` is not in the raw table."""
    if not warehouse.raw.exists():
        return files
    loaded = LoadHistory(warehouse).loaded_files()
    incoming = files.select("filename").distinct()
    if (
        incoming.agg(F.sum(octet_length("filename"))).first()[0] or 0
    ) <= BROADCAST_NAME_BYTES:
        # Matches are a subset of the incoming names. Broadcast both to avoid shuffling the history or file contents.
        loaded = broadcast(loaded.join(broadcast(incoming), "filename", "semi"))
    return files.join(loaded, "filename", "anti")


def _batch_by_size(buckets: Iterable[Row], max_bytes: int) -> Iterator[list[Row]]:
    batch, batch_bytes, file_count = [], 0, 0
    for bucket in buckets:
        if batch and (
            batch_bytes + bucket.bytes > max_bytes
            or file_count + bucket.files > FILES_PER_BATCH
        ):
            yield batch
            batch, batch_bytes, file_count = [], 0, 0
        batch.append(bucket)
        batch_bytes = batch_bytes + bucket.bytes
        file_count = file_count + bucket.files
    if batch:
        yield batch


def _load_batch(
    files: DataFrame,
    buckets: Sequence[Row],
    stage: Stage,
    warehouse: Warehouse,
    history: LoadHistory,
) -> None:
    size = col("size_bytes")
    max_size = max(bucket.largest for bucket in buckets)
    file_count = sum(bucket.files for bucket in buckets)
    total_bytes = sum(bucket.bytes for bucket in buckets)
    cores = stage.spark.sparkContext.defaultParallelism
    tasks = min(
        file_count,
        max(cores, total_bytes // BYTES_PER_TASK, file_count // FILES_PER_TASK),
    )

    # Safe to collect: the batch size limit allows only a few files this large.
    large_files = (
        files.where(size > BLOCKWISE_BYTES).collect()
        if max_size > BLOCKWISE_BYTES
        else []
    )
    large_files = [file for file in large_files if _may_be_json_lines(file, stage)]
    jsonl_dfs, fallback_names = (
        _read_json_lines(large_files, stage) if large_files else ([], set())
    )
    streamed_names = {file.filename for file in large_files} - fallback_names
    read_whole = size.between(1, WHOLE_FILE_BYTES) & ~col("filename").isin(
        *streamed_names
    )

    def parse(cond: Column) -> DataFrame:
        return (
            split_staged(stage, files.where(read_whole & cond), tasks)
            .where(col("fault").isNull())
            .drop("fault")
        )

    # A shuffle is only worthwhile for files large enough to cause a straggler task.
    cutoff = max(SPREAD_BYTES, min(total_bytes // cores, BLOCKWISE_BYTES))
    rebalanced = [_spread(parse(size > cutoff))] if max_size > cutoff else []
    _append_to_raw(
        reduce(
            lambda acc, df: acc.unionByName(df),
            jsonl_dfs + rebalanced,
            parse(size <= cutoff),
        ),
        warehouse,
    )

    recordless = files.join(
        warehouse.raw.read_last_write().where(col("file_row") == 1), "filename", "anti"
    )
    if skipped_files := recordless.collect():
        reparsed = split_staged(
            stage, recordless.where(read_whole), min(tasks, len(skipped_files))
        )
        errors = dict(reparsed.select("filename", "fault").dropna().collect())
        unreadable_paths = [
            file.path for file in skipped_files if file.filename in errors
        ]
        too_large = {
            file.filename
            for file in skipped_files
            if file.size_bytes > WHOLE_FILE_BYTES
        } - streamed_names
        errors |= dict.fromkeys(too_large, "too_large")
        rows = [
            file.asDict() | {"fault": errors.get(file.filename)}
            for file in skipped_files
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(RECORDLESS_FILES))
        statuses = stage.spark.createDataFrame(table, RECORDLESS_FILES)
        if unreadable_paths:
            contents = stage.read(unreadable_paths).select("filename", "content")
            # Safe to broadcast: the number of status rows is bounded by the batch size.
            _quarantine_files(
                contents.join(broadcast(statuses), "filename"),
                warehouse,
                UNREADABLE_FILES,
            )
        history.recordless.append(statuses.coalesce(1))


def _may_be_json_lines(file: Row, stage: Stage) -> bool:
    if file.path.endswith(".gz"):
        # The text reader buffers entire lines, and a single-line JSON array can decompress to any size.
        return json_files.looks_like_gzip_json_lines(
            filesystem.read_head(stage.spark, file.path, _HEAD_BYTES)
        )
    return not file.path.endswith(_NON_SPLITTABLE_SUFFIXES)


def _read_json_lines(
    files: Sequence[Row], stage: Stage
) -> tuple[list[DataFrame], set[str]]:
    """Return JSON Lines records and rejected filenames. Corrupt gzip fails the whole read, so bisect to isolate it."""
    try:
        records, rejected = split_lines(stage.read_lines(file.path for file in files))
        return [records], rejected
    except Py4JJavaError as error:
        if "FAILED_READ_FILE" not in str(error) or not any(
            file.path.endswith(".gz") for file in files
        ):
            raise
    if len(files) == 1:
        return [], {files[0].filename}
    (left, left_bad), (right, right_bad) = _read_json_lines(
        files[::2], stage
    ), _read_json_lines(files[1::2], stage)
    return left + right, left_bad | right_bad


def _spread(records: DataFrame) -> DataFrame:
    chunked = records.withColumn("run", floor(col("file_row") / RECORDS_PER_RUN))
    return chunked.hint("rebalance", "filename", "run").drop("run")


def _quarantine_files(files: DataFrame, warehouse: Warehouse, table_name: str) -> None:
    quarantine = warehouse.table(table_name, files.schema)
    quarantine.append(
        files.join(quarantine.read(), ["filename", "modified_ts"], "anti")
    )


def _append_to_raw(records: DataFrame, warehouse: Warehouse) -> None:
    warehouse.raw.append(
        records.withColumn("ingest_ts", to_utc_ntz(current_timestamp())).select(
            *RAW.names
        )
    )
